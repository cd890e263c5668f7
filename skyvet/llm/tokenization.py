"""Byte-level BPE tokenizer loading, and batch encoding that tokenizes each distinct word only once."""

import codecs
import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyvet.llm.text import Texts, binary_array, list_array, offsets

# Larger batches gain more from word deduplication; this size limits a task's arrays to about 100 MB.
TOKENIZER_BATCH_BYTES = 8 << 20
# A per-task token ID cache of this size gives the same performance with much smaller batches.
CACHE_BYTES = 12 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves and other bytes to code points from U+0100 up.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_CHARACTERS = "".join(
    chr(byte if byte in _PRINTABLE else 256 + _NON_PRINTABLE.index(byte))
    for byte in range(256)
)

# Supported pre-tokenization: the byte-level regex on raw text, or this pattern on lowercased text.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_UNCASED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CASED_PREPROCESSING = (None, {**_BYTE_LEVEL, "use_regex": True})
_UNCASED_PREPROCESSING = (
    {"type": "Sequence", "normalizers": _UNCASED_NORMALIZERS},
    {
        "type": "Sequence",
        "pretokenizers": [_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
)

_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def _split_at_word_boundaries(texts: Texts) -> pa.ListArray:
    """Split texts into fragments at unambiguous word boundaries.

    Splits at whitespace after a visible character, at a period or comma after a letter, and on both sides of a
    newline that precedes a letter.
    """
    data = texts.data
    is_visible = data - np.uint8(0x21) <= 0x7E - 0x21
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Every character with lead byte 0xC3 is a letter, except the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & texts.is_space[1:] | is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    line_starts = np.flatnonzero((data[:-1] == 0x0A) & is_letter[1:]) + 1
    is_boundary[line_starts - 1] = is_boundary[line_starts] = is_boundary[
        texts.bounds
    ] = True
    terminators = texts.bounds[1:] - 1
    fragment_bounds = np.flatnonzero(np.delete(is_boundary, terminators))
    list_offsets = np.searchsorted(
        fragment_bounds, texts.bounds - np.arange(len(texts) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, binary_array(np.delete(data, terminators), fragment_bounds)
    )


def _flat_map_distinct(
    lists: pa.ListArray, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``func`` over each list, evaluating each distinct item only once."""
    items = lists.flatten().dictionary_encode()
    results = func(items.dictionary).take(items.indices)
    bounds = results.offsets.take(offsets(lists.value_lengths().to_numpy()))
    return pa.ListArray.from_arrays(bounds, results.flatten())


def _interleave(
    mask: pa.Array, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original order."""
    np_mask = mask.to_numpy(zero_copy_only=False)
    indices = (
        np.where(np_mask, np.cumsum(np_mask), len(true_values) + np.cumsum(~np_mask))
        - 1
    )
    return pa.concat_arrays([true_values, false_values]).take(indices)


class _BatchLRUCache:
    """LRU cache of at most ``max_bytes`` for a vectorized function. Items within a call must be distinct."""

    def __init__(self, function: Callable[[pa.Array], pa.ListArray], max_bytes: int):
        self.function = function
        self.max_bytes = max_bytes
        self.items = pa.array([], pa.binary())
        self.results = pa.array([], pa.list_(pa.int32()))

    def __call__(self, items: pa.Array) -> pa.ListArray:
        batch_indices = pc.index_in(self.items, items).fill_null(-1).to_numpy()
        cache_indices = np.full(len(items), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_miss = pa.array(cache_indices < 0)
        computed = (
            self.function(items.filter(is_miss))
            if is_miss.true_count
            else self.results[:0]
        )
        results = _interleave(
            is_miss, computed, self.results.take(cache_indices[cache_indices >= 0])
        )

        self.items = pa.concat_arrays([items, self.items.filter(batch_indices < 0)])
        self.results = pa.concat_arrays(
            [results, self.results.filter(batch_indices < 0)]
        )
        sizes = (
            pc.binary_length(self.items).to_numpy()
            + 4 * self.results.value_lengths().to_numpy()
        )
        n_retained = np.searchsorted(np.cumsum(sizes), self.max_bytes, "right")
        self.items, self.results = self.items[:n_retained], self.results[:n_retained]
        return results


class TokenizerFile:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

    The file is read on the driver and serialized with the tasks. Its truncation and padding settings are ignored.
    """

    def __init__(self, content: str):
        self.content = content

    def __reduce__(self):
        return TokenizerFile, (self.content,)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Load ``name`` from ``directory`` (default: ``$TOKENIZER_DIR``), rejecting unsupported settings."""
        tokenizer = cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        spec = tokenizer.spec
        unsupported_model = any(
            spec["model"].get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        unsupported_tokens = any(
            re.search(r"[\s.,]|^\w+$", token["content"])
            or any(
                token[flag]
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            for token in spec["added_tokens"]
        )
        supported_preprocessing = (spec["normalizer"], spec["pre_tokenizer"]) in (
            _CASED_PREPROCESSING,
            _UNCASED_PREPROCESSING,
        )
        supported_decoder = (
            spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel"
        )
        if (
            spec["model"]["type"] != "BPE"
            or unsupported_model
            or unsupported_tokens
            or not supported_preprocessing
            or not supported_decoder
        ):
            raise ValueError(
                f"{name} is not a byte-level BPE tokenizer of a supported kind."
            )
        return tokenizer

    @cached_property
    def spec(self) -> dict:
        """The parsed tokenizer JSON."""
        return json.loads(self.content)

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``."""
        return Tokenizer.from_str(self.content)

    @cached_property
    def special_ids(self) -> dict[str, int]:
        """Mapping of special tokens to IDs. Any literal occurrence in a text is encoded as that ID."""
        return {
            token.content: token_id
            for token_id, token in self.library.get_added_tokens_decoder().items()
        }

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        alternation = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        return re.compile(f"({alternation})")

    def _split(self, fragment: str) -> list[str]:
        """Pre-tokenize a fragment with the library. Special tokens get a leading space, which no ordinary word has."""
        words, normalizer = [], self.library.normalizer
        for index, part in enumerate(self._special_pattern.split(fragment)):
            if index % 2:
                words.append(f" {part}")
            else:
                part = normalizer.normalize_str(part) if normalizer else part
                words += [
                    word
                    for word, _ in self.library.pre_tokenizer.pre_tokenize_str(part)
                ]
        return words

    def _words(self, fragments: pa.Array) -> pa.ListArray:
        """Pre-tokenize each fragment. Most are a single word of Latin letters and take a vectorized fast path."""
        is_latin_word = pc.match_substring_regex(
            fragments.view(pa.string()), _LATIN_WORD_PATTERN
        )
        latin_words = fragments.filter(is_latin_word).view(pa.string())
        if self.library.normalizer:
            latin_words = pc.utf8_lower(pc.ascii_ltrim(latin_words, " "))
        byte_level_text = codecs.charmap_decode(
            Texts(latin_words).data, "strict", BYTE_CHARACTERS
        )[0]
        fast_path_words = list_array(
            pc.split_pattern(byte_level_text, BYTE_CHARACTERS[0x0A]).values,
            np.ones(len(latin_words), int),
        )
        remaining = fragments.filter(pc.invert(is_latin_word)).to_pylist()
        fallback_words = pa.array(
            [self._split(fragment.decode(errors="replace")) for fragment in remaining],
            fast_path_words.type,
        )
        return _interleave(is_latin_word, fast_path_words, fallback_words)

    def encode(
        self,
        texts: Texts,
        encode_words: Callable[[pa.Array], pa.ListArray] | None = None,
    ) -> pa.ListArray:
        """Encode each text as token IDs, without adding special tokens.

        ``encode_words`` maps distinct words in the byte-level alphabet to token IDs. Defaults to the library's model.
        """
        return _flat_map_distinct(
            _split_at_word_boundaries(texts),
            lambda fragments: self._encode_fragments(fragments, encode_words),
        )

    def encoder(
        self, cache_bytes: int = CACHE_BYTES
    ) -> Callable[[Texts], pa.ListArray]:
        """Return a per-task ``encode`` function that caches recently seen fragments across batches."""
        cached_encode = _BatchLRUCache(self._encode_fragments, cache_bytes)
        return lambda texts: _flat_map_distinct(
            _split_at_word_boundaries(texts), cached_encode
        )

    def _encode_fragments(
        self,
        fragments: pa.Array,
        encode_words: Callable[[pa.Array], pa.ListArray] | None = None,
    ) -> pa.ListArray:
        def convert_to_ids(words: pa.Array) -> pa.ListArray:
            is_special = pc.starts_with(words, " ")
            ordinary_ids = (encode_words or self._encode_by_library)(
                words.filter(pc.invert(is_special))
            )
            special_ids = [
                [self.special_ids[word[1:]]]
                for word in words.filter(is_special).to_pylist()
            ]
            return _interleave(
                is_special, pa.array(special_ids, ordinary_ids.type), ordinary_ids
            )

        return _flat_map_distinct(self._words(fragments), convert_to_ids)

    def _encode_by_library(self, words: pa.Array) -> pa.ListArray:
        tokenize = self.library.model.tokenize
        ids = []
        bounds = [0]
        for word in words.to_pylist():
            ids += [token.id for token in tokenize(word)]
            bounds.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())
        )
