"""A toxicity classifier trained with weak supervision.

1. The labelling functions (voters) are fixed lexicons and patterns, plus lexicons mined from labelled texts to
   cover other languages and local slang.
2. They are applied to every text in the corpus. A label model estimates their accuracies and correlations from
   the vote pattern counts.
3. A logistic regression on words, stems and votes is fitted to the label model's posteriors. It also learns
   terms that no labelling function covers.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyvet.llm.label_model import LabelModel
from skyvet.llm.linear import LogisticModel, SparseRows
from skyvet.llm.near_copies import deduplicate_texts
from skyvet.llm.tables import checkpoint_small
from skyvet.llm.text import Texts, map_text, text_batches
from skyvet.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    LabellingFunctions,
    find_terms,
)

THRESHOLD = 0.5
MAX_DOCUMENTS = 8_000
# The label model is fitted on one row per vote pattern, so this limit bounds the rows collected to the driver.
MAX_VOTERS = 20

_STEM_LENGTHS = (4, 5, 6, 7)
_MATCH_COUNTS = (2, 3, 4, 6)
_MAX_MINED_LEXICONS = 8
_LEXICON_PRECISION = 0.85
_REG_PARAM = 0.1


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text")


def _sample_representatives(
    docs: DataFrame, representatives: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` representatives by hash, returning ``key``, ``text`` and ``label``."""
    sampled = F.broadcast(representatives.orderBy("key").limit(limit))
    return (
        docs.select(F.xxhash64("text").alias("key"), "text")
        .join(sampled, "key")
        .dropDuplicates(["key"])
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the label sum and document count of each word and stem, per batch of texts and labels."""
    for batch in batches:
        for texts, labels in text_batches(batch):
            terms = []
            for text in texts.folded().values.to_pylist():
                words = {word.decode() for word in set(text.split())}
                terms.append(
                    [
                        *words,
                        *{
                            f"{word[:n]}*"
                            for n in _STEM_LENGTHS
                            for word in words
                            if len(word) >= n
                        },
                    ]
                )
            terms = pa.array(terms, pa.list_(pa.string()))
            term_labels = pa.table(
                {
                    "term": terms.flatten(),
                    "label": labels.take(terms.value_parent_indices()),
                }
            )
            term_stats = term_labels.group_by("term", use_threads=False).aggregate(
                [("label", "sum"), ("label", "count")]
            )
            yield from term_stats.select(
                ["term", "label_sum", "label_count"]
            ).to_batches()


def _rank_predictive_terms(sample: DataFrame) -> list[str]:
    """Return the terms that predict a high ``label``, in descending order of binomial log-likelihood ratio."""
    base_rate = sample.agg(F.avg("label")).first()[0] or 0
    if not 0 < base_rate < 1:
        return []
    counts = (
        sample.select(_valid_utf8_text().cast("binary").alias("text"), "label")
        .mapInArrow(_count_terms, "term string, label_sum double, label_count long")
        .groupBy("term")
        .agg(
            F.sum("label_sum").cast("float").alias("toxic"),
            F.sum("label_count").alias("texts"),
        )
    )
    n_toxic = F.col("toxic")
    n_clean = F.expr("texts - toxic")
    toxic_rate = F.expr("toxic / texts")
    log_likelihood_ratio = n_toxic * F.log(toxic_rate / base_rate) + F.coalesce(
        n_clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    predictive_terms = counts.filter(
        (n_toxic > 1.5) & (toxic_rate > (1 + base_rate) / 2)
    )
    table = predictive_terms.select(
        "term", log_likelihood_ratio.alias("evidence")
    ).toArrow()
    return table.sort_by([("evidence", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def _mine_lexicons(labelled: DataFrame) -> dict[str, list[str]]:
    """Greedily build disjoint lexicons of high-precision terms, each covering as many toxic texts as possible.

    A term is added to a lexicon only if enough of its toxic texts are not yet covered by that lexicon. As a result,
    a passage shared by toxic texts contributes at most one of its many rare words to each lexicon.
    """
    terms = _rank_predictive_terms(labelled)
    term_ids = map_text(
        lambda texts: find_terms(texts.folded(), terms)[0].to_lists(),
        "array<long>",
        _valid_utf8_text(),
    )
    table = labelled.select("label", term_ids.alias("terms")).toArrow()
    doc_terms = SparseRows.of_lists(table["terms"].combine_chunks())
    is_toxic = table["label"].to_numpy() >= 0.5
    # Given the corpus's base rate, this many texts containing a term are unlikely to all be toxic by chance.
    min_support = max(
        3,
        np.log(1e-4) / np.log(np.clip(is_toxic.sum() / max(len(table), 1), 1e-4, 0.9)),
    )
    lexicons = {}
    covered = np.zeros((_MAX_MINED_LEXICONS, len(table)), bool)
    inverted_index = SparseRows.of_pairs(doc_terms.columns, doc_terms.rows, len(terms))
    for term, postings in zip(terms, inverted_index.to_lists()):
        rows = postings.values.to_numpy()
        toxic_rows = rows[is_toxic[rows]]
        if len(toxic_rows) >= max(min_support, _LEXICON_PRECISION * len(rows)):
            for lexicon_index in np.flatnonzero(
                (~covered[:, toxic_rows]).mean(axis=1) >= 0.3
            )[:1]:
                lexicons.setdefault(f"mined_{lexicon_index + 1}", []).append(term)
                covered[lexicon_index, toxic_rows] = True
    return lexicons


def _fit_label_model(
    docs: DataFrame, representatives: DataFrame, voters: LabellingFunctions
) -> LabelModel:
    """Fit the label model to the vote pattern counts of all ``representatives``."""
    voter_bits = 1 << np.arange(len(voters.names))
    vote_bitmask = map_text(
        lambda texts: pa.array(voters.read(texts)[0] @ voter_bits),
        "long",
        _valid_utf8_text(),
    )
    pattern_counts = (
        docs.select(F.xxhash64("text").alias("key"), vote_bitmask.alias("votes"))
        .distinct()
        .join(representatives, "key")
        .groupBy("votes", F.round("label").alias("label"))
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    vote_matrix = pattern_counts["votes"].to_numpy()[:, None] & voter_bits > 0
    return LabelModel.fit(
        vote_matrix,
        pattern_counts["count"].to_numpy(),
        pattern_counts["label"].to_numpy(),
    )


def _extract_features(
    texts: Texts, voters: LabellingFunctions, extra_terms: Sequence[str]
) -> SparseRows:
    """Build sparse binary features from votes, match count thresholds and matched terms.

    Match counts are included because one ambiguous word is weaker evidence than several.
    """
    votes, doc_terms, match_counts = voters.read(texts, extra_terms)
    flags = np.hstack([votes, match_counts[:, None] >= _MATCH_COUNTS])
    rows, columns = np.nonzero(flags)
    columns = np.append(columns, doc_terms.columns + flags.shape[1])
    return SparseRows.of_pairs(np.append(rows, doc_terms.rows), columns, len(texts))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, its feature definitions and the label model, with accuracies in ``voters.names`` order."""

    voters: LabellingFunctions
    label_model: LabelModel
    further_terms: Sequence[str]
    classifier: LogisticModel

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic."""

        def score_batch(texts: Texts) -> pa.Array:
            return pa.array(
                self.classifier.probabilities(
                    _extract_features(texts, self.voters, self.further_terms)
                )[1]
            )

        return map_text(score_batch, "double", F.make_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_documents: int = MAX_DOCUMENTS,
) -> ToxicityModel:
    """Train on a corpus and ``labels`` (``doc_id``, ``label``), where 1 means toxic. ``labels`` may be empty.

    Lexicons are mined from at most ``max_documents`` distinct labelled texts, and the classifier is fitted on at most
    as many texts, labelled or not. The label model uses vote counts from the whole corpus. All three steps count each
    group of exact or near duplicates once. A model trained on an empty table scores every text 0.5.
    """
    if not 0 < len(lexicons) + len(patterns) <= MAX_VOTERS - _MAX_MINED_LEXICONS:
        raise ValueError(
            f"Give between 1 and {MAX_VOTERS - _MAX_MINED_LEXICONS} lexicons and patterns."
        )
    representatives = checkpoint_small(deduplicate_texts(docs, labels))
    mined_lexicons = _mine_lexicons(
        checkpoint_small(
            _sample_representatives(
                docs, representatives.filter("label is not null"), max_documents
            )
        )
    )
    voters = LabellingFunctions({**lexicons, **mined_lexicons}, patterns)
    label_model = _fit_label_model(docs, representatives, voters)

    posterior = map_text(
        lambda texts: pa.array(label_model.posterior(voters.read(texts)[0])),
        "double",
        _valid_utf8_text(),
    )
    sample = _sample_representatives(docs, representatives, max_documents)
    sample = checkpoint_small(sample.withColumn("label", posterior))
    extra_terms = sorted(set(_rank_predictive_terms(sample)) - set(voters.terms))
    features = map_text(
        lambda texts: _extract_features(texts, voters, extra_terms).to_lists(),
        "array<long>",
        _valid_utf8_text(),
    )
    table = (
        sample.select("key", "label", features.alias("features"))
        .toArrow()
        .sort_by("key")
    )
    feature_matrix = SparseRows.of_lists(table["features"].combine_chunks())
    soft_labels = table["label"].to_numpy()
    n_features = (
        len(voters.names) + len(_MATCH_COUNTS) + len(voters.terms) + len(extra_terms)
    )
    classifier = LogisticModel.fit(
        feature_matrix, n_features, np.stack([1 - soft_labels, soft_labels]), _REG_PARAM
    )
    return ToxicityModel(voters, label_model, extra_terms, classifier)


def classify_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Scores are not normalized by length, so a long clean text does not dilute an insult. A null or empty text scores
    the same as any text without predictive terms. Duplicates get identical scores, no shuffle is needed, and empty
    input returns no rows.
    """
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
