"""Packing documents into training sequences of a fixed token length.

Bounded-space online best-fit: each task keeps a fixed number of open sequences. A piece
goes to the open sequence that it fills best; a new one is opened if none has room, and
the fullest one is closed first when too many are open. A bitset with one bit per amount
of free space finds both in one step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqlens.llm.common import text_of
from souqlens.llm.tokens import PieceEncoder


def token_pieces(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids, cut into pieces of at most `length`.

    `end_id` ends each document and counts as one of its ids, so an empty or missing text
    is one piece of one id. Only longer documents are cut: the first piece takes what is
    over, all others are full. Returns the id, `piece`, `start`, `length` and `ids_crc32`
    (of the ids as little-endian unsigned 32-bit numbers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary, end_id)
        for batch in batches:
            row, piece, start, size, crc = [], [], [], [], []
            for first, ids, starts in encoder.groups(batch):
                for i, (begin, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist()), first):
                    at, n = begin, (end - begin) % length or length
                    for k in range(-(-(end - begin) // length)):
                        row.append(i)
                        piece.append(k)
                        start.append(at - begin)
                        size.append(min(n, end - at))
                        crc.append(zlib.crc32(ids[at:at + n].astype("<u4").tobytes()))
                        at, n = at + n, length
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                names=[id_col, "piece", "start", "length", "ids_crc32"],
            )

    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


class OpenSequences:
    """At most `limit` open sequences of `length` tokens, found by their free space."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]
        self.spaces = 0  # bit s is set if an open sequence has s tokens of free space
        self.open = self.opened = 0

    def _take(self, at_least: int) -> tuple[int, int]:
        """The number and the free space of the fullest open sequence with that room."""
        fitting = self.spaces >> at_least
        space = at_least + (fitting & -fitting).bit_length() - 1
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return number, space

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of `size` tokens, and the piece's place in it."""
        if self.spaces >> size:
            number, space = self._take(size)
        else:
            number, space = self.opened, self.length
            self.opened += 1
        left = space - size
        if left:
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take(1)
        return number, self.length - space


def pack(pieces: DataFrame, length: int = 2048, open_sequences: int = 1 << 16) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces that have a `length` column.

    Pieces are dealt to tasks at random and each task packs its own, in a random order, so
    that copies of a document rarely share a sequence. No piece may be longer than `length`.
    """
    names = pieces.columns

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        bins = OpenSequences(length, open_sequences)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([first + n for n, _ in placed], pa.int64()), pa.array([at for _, at in placed], pa.int64())],
                names=[*names, "sequence_id", "offset"],
            )

    # Equal pieces differ in their row number, so they are spread as well.
    order = F.xxhash64(*names, F.monotonically_increasing_id()).alias("order of packing")
    dealt = pieces.select("*", order).repartition("order of packing").sortWithinPartitions("order of packing")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.mapInArrow(fill, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 0, open_sequences: int = 1 << 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs whole documents into as few sequences of `length` tokens as best-fit finds.

    Returns one row per piece (see `token_pieces`) with its `sequence_id` and `offset`;
    each sequence is filled without gaps from 0. Missing and repeated ids are kept as they
    are; an empty table gives an empty result.
    """
    return pack(token_pieces(docs, vocabulary, length, end_id, id_col, text_col), length, open_sequences)
