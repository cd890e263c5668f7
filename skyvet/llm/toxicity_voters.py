"""Lexicon and regex labelling functions that either vote "toxic" on a text or abstain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyvet.llm.linear import SparseRows
from skyvet.llm.text import Texts

# Common abusive terms in English. Terms match whole words; a trailing asterisk makes it a prefix match.
LEXICONS = {
    "stupidity": (
        "idiot*",
        "moron*",
        "stupid",
        "imbecil*",
        "cretin*",
        "dumbass*",
        "dimwit*",
        "halfwit*",
    ),
    "contempt": (
        "loser",
        "losers",
        "pathetic",
        "worthless",
        "disgusting",
        "despicable",
        "jerk",
    ),
    "dehumanising": ("scum", "scumbag*", "vermin", "subhuman*", "filth", "lowlife*"),
    "profanity": (
        "fuck*",
        "motherfuck*",
        "shit",
        "shitty",
        "bullshit",
        "asshole*",
        "bitch*",
        "bastard*",
    ),
}

# RE2 patterns for abusive English phrases, matched against the raw text.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:(?:an?|so|such an?) )?(?:dumb|ugly|useless|trash|garbage|fool|pig)\b",
    "threat": r"(?i)\b(?:will|'ll|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|drop dead|hope you die|go to hell)\b",
    "hostility": r"(?i)\b(?:shut up|i hate you|nobody (?:likes|wants) you|screw you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
}


def find_terms(
    normalized: Texts, terms: Sequence[str]
) -> tuple[SparseRows, np.ndarray]:
    """Return a sparse document-term matrix and the number of matching words per text.

    Expects the output of ``Texts.folded`` and distinct ``terms``.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_id, term in enumerate(terms):
        automaton.add_word(
            f" {term} ".removesuffix("* ").encode().decode("latin-1"), term_id
        )
    automaton.make_automaton()
    search_text = " " + normalized.data.tobytes().replace(b"\n", b" ").decode("latin-1")
    match_ends, term_ids = np.fromiter(
        automaton.iter(search_text) if terms else (), np.dtype((np.int64, 2))
    ).T
    word_indices = np.searchsorted(normalized.word_spans[0], match_ends) - 1
    match_counts = np.bincount(
        normalized.word_text[np.unique(word_indices)], minlength=len(normalized)
    )
    return (
        SparseRows.of_pairs(
            normalized.word_text[word_indices], term_ids, len(normalized)
        ),
        match_counts,
    )


@dataclass(frozen=True)
class LabellingFunctions:
    """Labelling functions defined by named lexicons of lowercase terms and named regex patterns."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """Labelling function names, in the column order of the vote matrix."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        """Sorted distinct terms across all lexicons."""
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def read(
        self, texts: Texts, extra_terms: Sequence[str] = ()
    ) -> tuple[np.ndarray, SparseRows, np.ndarray]:
        """Return one row of votes per text, plus ``find_terms`` results for the lexicon terms, then ``extra_terms``."""
        terms = [*self.terms, *extra_terms]
        doc_terms, match_counts = find_terms(texts.folded(), terms)
        lexicon_masks = [np.isin(terms, lexicon) for lexicon in self.lexicons.values()]
        votes = [
            np.bincount(doc_terms.rows[mask[doc_terms.columns]], minlength=len(texts))
            > 0
            for mask in lexicon_masks
        ]
        votes += [
            pc.match_substring_regex(texts.values.view(pa.string()), regex)
            for regex in self.patterns.values()
        ]
        return np.stack(votes, axis=1), doc_terms, match_counts
