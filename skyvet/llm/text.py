"""Vectorized text processing within a task: words, lines and n-gram hashes as NumPy arrays.

A word is a maximal run of bytes other than ASCII whitespace (space, and tab through carriage return).
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target bytes of text per batch. A longer text forms its own batch.
BATCH_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 48

_ASCII_PUNCTUATION_TO_SPACES = bytes(
    b if b >= 0x80 or b == 0x0A or chr(b).isalnum() else 0x20 for b in range(256)
)
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Texts:
    """A batch of newline-terminated texts in one contiguous UTF-8 buffer. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        self.values = texts.cast(pa.binary()).fill_null(b"")
        terminated = pc.binary_join_element_wise(self.values, b"", b"\n")
        self.bounds = offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.bounds[-1])

    def __len__(self) -> int:
        return len(self.values)

    def folded(self) -> "Texts":
        """Return a lowercased copy with punctuation replaced by spaces and line breaks kept. Requires valid UTF-8."""
        lowercased = pc.replace_substring_regex(
            pc.utf8_lower(self.values.view(pa.string())),
            _UNICODE_PUNCTUATION_PATTERN,
            " ",
        )
        return Texts(
            pa.array(
                [
                    text.translate(_ASCII_PUNCTUATION_TO_SPACES)
                    for text in lowercased.view(pa.binary()).to_pylist()
                ]
            )
        )

    @cached_property
    def is_space(self) -> np.ndarray:
        """Boolean mask of whitespace bytes."""
        return (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start (inclusive) and stop (exclusive) byte offsets of each word."""
        transitions = np.flatnonzero(np.diff(self.is_space, prepend=True))
        return transitions[0::2].copy(), transitions[1::2].copy()

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Word offset of each text, followed by the total word count."""
        return np.searchsorted(self.word_spans[0], self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        """Word count of each text."""
        return np.diff(self.word_bounds)

    @cached_property
    def word_text(self) -> np.ndarray:
        """Index of the text containing each word."""
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def words_left(self) -> np.ndarray:
        """Number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.word_bounds[1:], self.n_words) - np.arange(
            self.word_bounds[-1]
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """64-bit hash of each word's bytes."""
        return span_hashes(self.data, *self.word_spans)

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """Byte offset of each line, followed by the total byte count."""
        return np.append(0, np.flatnonzero(self.data == 0x0A) + 1)

    @cached_property
    def line_text(self) -> np.ndarray:
        """Index of the text containing each line."""
        return np.searchsorted(self.bounds, self.line_bounds[:-1], "right") - 1

    @cached_property
    def line_words(self) -> np.ndarray:
        """Word count of each line."""
        return np.diff(np.searchsorted(self.word_spans[0], self.line_bounds))

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets, including the end offset."""
        starts, stops = self.word_spans
        keep_mask = ~self.is_space
        keep_mask[stops] = True
        data = self.data[keep_mask]
        bounds = offsets(stops - starts + 1)
        data[bounds[1:] - 1] = 0x20
        return data, bounds

    def is_repeated_line(self) -> np.ndarray:
        """Return a mask of non-blank lines that duplicate an earlier line in the same text."""
        keys = span_hashes(
            self.data, self.line_bounds[:-1], self.line_bounds[1:]
        ) + self.line_text.astype(np.uint64)
        is_duplicate = self.line_words > 0
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of words covered by an n-gram of ``width`` words that occurs more than once in its text."""
        starts = np.flatnonzero(self.words_left >= width)
        keys = (
            window_hashes(self.word_hashes, width) + self.word_text.astype(np.uint64)
        )[starts]
        order = np.argsort(keys)
        ties = np.flatnonzero(np.diff(keys[order]) == 0)
        duplicate_starts = starts[order[np.append(ties, ties + 1)]]
        return interval_mask(
            duplicate_starts, duplicate_starts + width, len(self.word_text)
        )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Hashing of short spans is vectorized, eight bytes per step."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = stops - starts
    hashes = _mix(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        bytes_left = lengths[pending] - offset
        hashes[pending] = _mix(
            hashes[pending] * _HASH_MULTIPLIER
            + (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
        )
        pending = pending[bytes_left > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[a:b])
        for a, b in zip(starts[pending].tolist(), stops[pending].tolist())
    ]
    return _mix(hashes)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce the window of ``width`` values starting at each position, by doubling. Windows wrap around at the end."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values, np.roll(values, -step))
        current_width = current_width + step
    return values


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of ``width`` words. Callers must drop those that cross a text boundary."""
    return sliding_reduce(
        word_hashes, width, lambda left, right: _mix(left * _HASH_MULTIPLIER + right)
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``data`` at ``bounds``, which are element offsets rather than byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(bounds, np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def list_array(values, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def text_batches(
    batch: pa.RecordBatch, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple]:
    """Yield ``(Texts, *other_columns)`` chunks of about ``batch_bytes``. The first column must be the text."""
    sizes = pc.binary_length(batch.column(0)).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // batch_bytes, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        text, *other_columns = batch[start:stop].columns
        yield Texts(text), *other_columns
    # Release unused memory so that reused workers don't carry one job's peak allocation into the next.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_text(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *other_columns: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of ``Texts`` and ``other_columns``, returning one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in text_batches(
                pa.RecordBatch.from_struct_array(batch), batch_bytes
            ):
                yield func(*chunk)

    inputs = [
        column.alias(f"input_{index}")
        for index, column in enumerate([text.cast("binary"), *other_columns])
    ]
    return F.arrow_udf(apply, return_type)(F.struct(*inputs))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add or replace a column for each field of ``struct``. Spark evaluates the struct only once."""
    return df.withColumns(
        {name: struct[name] for name in df.select(struct).schema[0].dataType.names}
    )
