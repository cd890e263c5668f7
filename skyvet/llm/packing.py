"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

Each partition keeps a bounded number of open windows (bins). A piece goes into the window with the tightest fit. If it
fits none and the limit is reached, the fullest window is emitted. Windows still open at the end of each partition are
then merged. Only those windows are shuffled, and each sequence is emitted as a single row.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyvet.llm.tables import store
from skyvet.llm.text import text_batches
from skyvet.llm.tokenization import TokenizerFile

SEQUENCE_LENGTH = 1024
MAX_OPEN_WINDOWS = 64
MAX_PADDING = 8

_ID_BYTES = 4
_BATCH_BYTES = 2 << 20
# A sequence id is the partition id shifted left by this many bits, plus a per-partition counter.
_PARTITION_SHIFT = 32
# Number of partitions whose remaining open windows are merged by one task.
_MERGED_PARTITIONS = 4
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "open": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        return self._replace(
            start=self.start + start, ids=self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        )


@dataclass
class Window:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


@dataclass
class Packer:
    """A best-fit packer holding one task's open windows, sorted by ascending remaining capacity."""

    sequence_length: int
    open_windows: int
    max_padding: int
    windows: list[Window] = field(default_factory=list)

    def place(self, piece: Piece) -> Iterator[Window]:
        """Place a piece of at most ``sequence_length`` tokens and yield any windows closed as a result."""
        while (
            best_fit := bisect_left(self.windows, piece.length, key=attrgetter("room"))
        ) == len(self.windows):
            if (
                len(self.windows) < self.open_windows
                or piece.length == self.sequence_length
            ):
                self.windows.append(Window(self.sequence_length))
                continue
            fullest = self.windows.pop(0)
            if (remaining_capacity := fullest.room) > self.max_padding:
                fullest.add(piece.part(0, remaining_capacity))
                piece = piece.part(remaining_capacity, piece.length)
            yield fullest
        window = self.windows.pop(best_fit)
        window.add(piece)
        if window.room:
            insort(self.windows, window, key=attrgetter("room"))
        else:
            yield window

    def drain(self) -> Iterator[Window]:
        """Flush all windows, redistributing the emptiest window's pieces among the others until one is left."""
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            self.open_windows = len(self.windows)
            for piece in emptiest.pieces:
                yield from self.place(piece)
        if self.windows:
            yield self.windows.pop()


def _to_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], is_open: bool
) -> Iterator[pa.RecordBatch]:
    def to_row(window: Window, sequence_id: int) -> tuple:
        offsets = accumulate((piece.length for piece in window.pieces), initial=0)
        piece_metadata = [
            (p.doc_id, p.start, p.length, p.doc_tokens, offset)
            for p, offset in zip(window.pieces, offsets)
        ]
        return (
            sequence_id,
            b"".join(piece.ids for piece in window.pieces),
            piece_metadata,
            is_open,
        )

    for rows in batched(map(to_row, windows, sequence_ids), 500):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_SEQUENCE_SCHEMA
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
    open_windows: int = MAX_OPEN_WINDOWS,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Tokenize each text, append ``separator_id`` and pack the token ids. Each token belongs to exactly one piece.

    A document is split at multiples of ``sequence_length``. Otherwise it is split only to fill a window that would
    need more than ``max_padding`` padding tokens, so at most one sequence per four partitions exceeds that limit.

    Returns one row per sequence: ``sequence_id``, its unpadded ``ids`` (little-endian unsigned 32-bit), and its
    ``pieces`` in order. Each piece has a ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``offset`` (in the sequence, contiguous from 0), for building cross-document attention masks.
    Sequence ids are unique but not consecutive, and the layout depends on the partitioning of ``docs``. Ties between
    equally full windows go to the one that reached that size first.

    A null or empty text produces only the separator. Duplicate rows and rows with a null id are packed as usual.
    Other columns are dropped, and empty input returns no rows.
    """
    if min(sequence_length, open_windows) < 1:
        raise ValueError("sequence_length and open_windows must be at least 1.")

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = tokenizer.encoder()
        for batch in batches:
            for texts, doc_ids in text_batches(batch, _BATCH_BYTES):
                for doc_id, encoded in zip(doc_ids.to_pylist(), encode(texts)):
                    token_ids = np.append(
                        encoded.values.to_numpy(), separator_id
                    ).astype("<u4")
                    document = Piece(doc_id, 0, len(token_ids), token_ids.tobytes())
                    for start in range(0, len(token_ids), sequence_length):
                        yield document.part(start, start + sequence_length)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(sequence_length, open_windows, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() << _PARTITION_SHIFT)
        closed_windows = (
            window
            for piece in tokenize_and_split(batches)
            for window in packer.place(piece)
        )
        yield from _to_batches(closed_windows, sequence_ids, is_open=False)
        yield from _to_batches(packer.windows, sequence_ids, is_open=True)

    def merge_open_windows(pieces: pa.Table) -> pa.Table:
        packer = Packer(sequence_length, open_windows, max_padding)
        sorted_pieces = pieces.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        windows = [
            window
            for row in sorted_pieces.select(Piece._fields).to_pylist()
            for window in packer.place(Piece(**row))
        ]
        # Open windows were numbered last in their partitions, so counting up from the highest id cannot collide.
        sequence_ids = count(max(sorted_pieces["sequence_id"].to_pylist()))
        return pa.Table.from_batches(
            _to_batches([*windows, *packer.drain()], sequence_ids, is_open=False),
            _SEQUENCE_SCHEMA,
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    packed_df = store(
        docs.select(
            F.col("text").cast("binary"), F.col("doc_id").cast("long")
        ).mapInArrow(pack_partition, schema)
    )
    merge_group = F.floor(
        F.shiftright("sequence_id", _PARTITION_SHIFT) / _MERGED_PARTITIONS
    )
    merged_df = (
        explode_pieces(packed_df.where("open"))
        .withColumn("group", merge_group)
        .groupBy("group")
        .applyInArrow(merge_open_windows, schema)
    )
    return packed_df.where("not open").unionByName(merged_df).drop("open")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pieces`` into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    byte_offset, byte_length = (
        (F.col(name) * _ID_BYTES).cast("int") for name in ("offset", "length")
    )
    exploded_df = sequences.select("sequence_id", "ids", F.inline("pieces"))
    token_ids = F.substring("ids", byte_offset + 1, byte_length).alias("ids")
    return exploded_df.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", token_ids
    )


def pack_documents(
    docs: DataFrame, tokenizer: TokenizerFile, **kwargs: int
) -> DataFrame:
    """Pack documents and return one row per piece. See ``pack_sequences`` for ``kwargs`` and edge cases."""
    return explode_pieces(pack_sequences(docs, tokenizer, **kwargs))


def pad_sequences(
    sequences: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Right-pad ``ids`` to ``sequence_length`` without truncating, and add ``n_tokens``, the unpadded token count."""
    byte_length = F.greatest(F.length("ids"), F.lit(sequence_length * _ID_BYTES))
    padded = F.rpad("ids", byte_length, F.lit(padding_id.to_bytes(_ID_BYTES, "little")))
    return sequences.withColumns(
        {"ids": padded, "n_tokens": (F.length("ids") / _ID_BYTES).cast("long")}
    )
