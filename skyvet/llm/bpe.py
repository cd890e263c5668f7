"""Trie-based byte-pair encoding (BPE), and decoding.

Removing the last token of an encoding gives the encoding of the remaining prefix. A word's encoding is therefore
determined by the last token of each prefix, and words with a common prefix share that work. Each task builds a trie
of its distinct words and computes the last token of each node depth-first. No shuffle is required.

Token ids are packed into one binary value as little-endian uint32, the format that data loaders expect.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvet.llm.text import (
    Texts,
    binary_array,
    list_array,
    map_text,
    struct_array,
    with_struct_fields,
)
from skyvet.llm.tokenization import (
    BYTE_CHARACTERS,
    TOKENIZER_BATCH_BYTES,
    TokenizerFile,
)

# Maximum words per trie, to bound memory. Words are sorted first, so almost all prefix sharing is preserved.
_TRIE_WORDS = 10_000


class Merges:
    """BPE merge table. Tokens are ranked in creation order, so a lower rank means an earlier merge."""

    def __init__(self, model: dict):
        self.suffix = model["end_of_word_suffix"] or ""
        symbols = list(
            dict.fromkeys(
                [
                    *BYTE_CHARACTERS,
                    *(symbol + self.suffix for symbol in BYTE_CHARACTERS),
                ]
            )
        )
        self.symbols = {symbol: token for token, symbol in enumerate(symbols)}
        self.length = [1] * len(symbols)
        self.right_part = [None] * len(symbols)
        self.merges_onto: dict[int, dict[int, int]] = {}
        ranks = dict(self.symbols)
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} must make a new token of two earlier ones."
                )
            self.merges_onto.setdefault(ranks[right], {})[ranks[left]] = ranks[
                left + right
            ] = len(ranks)
            self.length.append(self.length[ranks[left]] + self.length[ranks[right]])
            self.right_part.append(ranks[right])
        self.ids = np.array([model["vocab"][token] for token in ranks], np.int32)

    def last_token(self, last_tokens: list[int], depth: int, symbol: str) -> int:
        """Return the last token of the prefix of length ``depth``, given ``last_tokens`` for all shorter prefixes.

        The text before a token merges as it would in isolation, so the candidate left neighbours lie on the right
        spine of its last token's merge tree. The token merges with the earliest candidate that has a matching rule
        ranked before the merge that would otherwise consume that candidate.
        """
        token = self.symbols[symbol]
        sentinel_rank = len(self.length)
        right_part = self.right_part
        token_start = depth - 1
        while token_start and (merges := self.merges_onto.get(token)):
            left = last_tokens[token_start]
            parent_rank = sentinel_rank
            merged = None
            while left is not None:
                if left in merges and merges[left] < parent_rank:
                    merged = merges[left]
                left, parent_rank = right_part[left], left
            if merged is None:
                break
            token = merged
            token_start = depth - self.length[merged]
        return token

    def _trie(self, words: list[str]) -> dict:
        """Build a trie of nested dicts keyed by symbol. A terminal node stores its word's index under ``None``."""
        root: dict = {}
        for word_idx, word in enumerate(words):
            node = root
            for symbol in (*word[:-1], word[-1] + self.suffix):
                if symbol not in node:
                    node[symbol] = {}
                node = node[symbol]
            node[None] = word_idx
        return root

    def _walk(self, words: list[str]) -> pa.ListArray:
        last_tokens = [0] * (max(map(len, words)) + 1)
        token_lengths = self.length
        get_last_token = self.last_token
        word_indices = []
        offsets = [0]
        reversed_tokens = []
        stack = [(1, symbol, child) for symbol, child in self._trie(words).items()]
        while stack:
            depth, symbol, node = stack.pop()
            last_tokens[depth] = get_last_token(last_tokens, depth, symbol)
            for symbol, child in node.items():
                if symbol is not None:
                    stack.append((depth + 1, symbol, child))
                    continue
                prefix_len = depth
                while prefix_len:
                    reversed_tokens.append(last_tokens[prefix_len])
                    prefix_len -= token_lengths[last_tokens[prefix_len]]
                word_indices.append(child)
                offsets.append(len(reversed_tokens))
        encodings = list_array(self.ids[reversed_tokens[::-1]], np.diff(offsets)[::-1])
        return encodings.take(np.argsort(word_indices[::-1]))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be distinct and non-empty."""
        sort_idx = pc.sort_indices(words).to_numpy()
        chunks = (
            words.take(sort_idx[start : start + _TRIE_WORDS])
            for start in range(0, len(words), _TRIE_WORDS)
        )
        encoded = pa.chunked_array(
            [self._walk(chunk.to_pylist()) for chunk in chunks], pa.list_(pa.int32())
        )
        return encoded.combine_chunks().take(np.argsort(sort_idx))


class _Codec:
    """Encoder and decoder for one tokenizer. Lookup tables are built lazily in each task."""

    def __init__(self, tokenizer: TokenizerFile):
        self.tokenizer = tokenizer

    @cached_property
    def merges(self) -> Merges:
        return Merges(self.tokenizer.spec["model"])

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Decoded bytes indexed by token id, with a trailing null for out-of-vocabulary ids."""
        spec = self.tokenizer.spec
        char_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(BYTE_CHARACTERS)
        }
        id_to_bytes = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if spec["decoder"]
                else token.encode()
            )
            for token, token_id in spec["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
        return pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def encode(self, texts: Texts) -> pa.ListArray:
        return self.tokenizer.encode(texts, self.merges.encode_words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self.token_bytes.take(
            np.minimum(ids.flatten().to_numpy(), len(self.token_bytes) - 1)
        )
        offsets = ids.offsets.to_numpy()
        if tokens.null_count:
            offsets = offsets - np.searchsorted(
                pc.indices_nonzero(tokens.is_null()), offsets
            ).astype(np.int32)
        separator = b"" if self.tokenizer.spec["decoder"] else b" "
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
        )
        return pa.array(
            (text.as_py().decode(errors="replace") for text in joined),
            pa.string(),
            size=len(joined),
        )


def encode_documents(
    docs: DataFrame, tokenizer: TokenizerFile, round_trip: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` columns, matching the tokenizer library's output without added special tokens.

    If ``round_trip`` is set, also add ``decoded`` in the same pass, as ``decode_documents`` would. Existing columns
    with these names are overwritten. Rows are encoded independently and without truncation. Null or empty text
    produces no tokens, and empty input produces no rows.
    """
    codec = _Codec(tokenizer)

    def encode(texts: Texts) -> pa.Array:
        ids = codec.encode(texts)
        packed_ids = binary_array(
            ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )
        decoded = {"decoded": codec.decode(ids)} if round_trip else {}
        return struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()), ids=packed_ids, **decoded
        )

    return_type = "n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return with_struct_fields(
        docs,
        map_text(encode, return_type, F.col("text"), batch_bytes=TOKENIZER_BATCH_BYTES),
    )


def decode_documents(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add or overwrite ``decoded`` by decoding ``ids`` as the tokenizer library does, keeping special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Unknown ids are skipped, invalid UTF-8 bytes
    become replacement characters, and null or empty ids decode to an empty string.
    """
    codec = _Codec(tokenizer)

    def decode(packed_ids: Texts) -> pa.Array:
        ids = [np.frombuffer(row, "<u4") for row in packed_ids.values.to_pylist()]
        return codec.decode(pa.array(ids, pa.list_(pa.uint32())))

    return encoded_df.withColumn("decoded", map_text(decode, "string", F.col("ids")))
