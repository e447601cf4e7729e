"""Token ids in training order, as binary shards.

All texts are encoded and cut into sequences of one length. A keyed permutation gives each
sequence its place in the training order. Shard files hold equal numbers of sequences of
equal size, in that order, so a training run reads files from front to back and resumes at
any place by a computed offset.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqlens.llm.common import stored, text_of
from souqlens.llm.hashing import mixed
from souqlens.llm.tokens import PieceEncoder

ROUNDS = 6


def shuffled_places(places: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A permutation of 0 to n - 1 that the seed decides, for any of its places.

    A Feistel network permutes the next larger power of four; a result outside the range
    is put in again until it falls inside.
    """
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in range(ROUNDS):
            key = mixed(np.array([(seed * ROUNDS + k + 1) % 2**64], dtype=np.uint64))
            left, right = right, left ^ (mixed(right + key) & low)
        return (left << half) | right

    out = once(places.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= np.uint64(n))):
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def sequences(docs: DataFrame, vocabulary: str, length: int, end_id: int, text_col: str = "text") -> DataFrame:
    """`part`, `number` in it, and `ids`: `length` little-endian 16-bit ids, compressed.

    Each task puts its texts one after the other, `end_id` after each, and cuts the row of
    ids into sequences; only a task's last one is filled up with `end_id`.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=1).compress
        part, number, rest = TaskContext.get().partitionId(), 0, np.empty(0, dtype="<u2")

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            found = [pack(s.tobytes()) for s in ids.reshape(-1, length)]
            number += len(found)
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(found), pa.int32()), pa.array(range(number - len(found), number), pa.int64()), pa.array(found, pa.binary())],
                names=["part", "number", "ids"],
            )

        encoder = PieceEncoder(vocabulary, end_id)
        for batch in batches:
            for _, ids, _ in encoder.groups(batch):
                if len(ids) and ids.max() > 0xFFFF:
                    raise ValueError("the vocabulary has ids beyond 16 bits")
                joined = np.append(rest, ids.astype("<u2"))
                full = len(joined) // length * length
                yield rows(joined[:full])
                rest = joined[full:]
        if len(rest):
            yield rows(np.append(rest, np.full(-len(rest) % length, end_id, dtype="<u2")))

    return docs.select(text_of(text_col).alias("text")).mapInArrow(cut, "part int, number long, ids binary")


def write_shards(docs: DataFrame, folder: str, vocabulary: str, length: int = 2048, per_shard: int = 4096, end_id: int = 0, seed: int = 1, text_col: str = "text") -> DataFrame:
    """Writes all texts as shards to `folder`, a URI that every executor can write to.

    Returns one row per file: `shard`, `path`, `first_place`, `n_sequences`, `n_bytes` and
    `crc32`. Place p of the training order is in shard p // per_shard, at byte
    (p % per_shard) * length * 2. Missing and empty texts are one `end_id`; an empty table
    gives no files. A file appears under its name only when it is complete, so a task that
    runs twice does no harm.
    """
    made = stored(sequences(docs, vocabulary, length, end_id, text_col), "sequences")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = made.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # One row per task that wrote sequences.
    offsets = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    total = made.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = shuffled_places(np.asarray(batch.column("number")), total, seed)
            yield pa.RecordBatch.from_arrays([pa.array(places // per_shard), pa.array(places), batch.column("ids")], names=["shard", "place", "ids"])

    numbered = made.join(F.broadcast(offsets), "part").select((F.col("number") + F.col("offset")).alias("number"), "ids")
    placed = numbered.mapInArrow(place, "shard long, place long, ids binary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow import fs

        unpack = zstandard.ZstdDecompressor().decompress
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shard, stream, size, check, first = None, None, 0, 0, 0

        def finish() -> pa.RecordBatch:
            stream.close()
            path = f"{root}/shard-{shard:08d}.bin"
            store.move(unfinished, path)
            row = {"shard": shard, "path": path, "first_place": first, "n_sequences": size // (2 * length), "n_bytes": size, "crc32": check}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for number, at, ids in zip(*(batch.column(c).to_pylist() for c in ("shard", "place", "ids"))):
                if number != shard:
                    if stream:
                        yield finish()
                    shard, size, check, first = number, 0, 0, at
                    unfinished = f"{root}/unfinished-{uuid.uuid4().hex}"
                    stream = store.open_output_stream(unfinished)
                data = unpack(ids)
                stream.write(data)
                size, check = size + len(data), zlib.crc32(data, check)
        if stream:
            yield finish()

    n_shards = max(1, -(-total // per_shard))
    ranges = placed.repartitionByRange(n_shards, "shard").sortWithinPartitions("place")
    files = ranges.mapInArrow(write, "shard long, path string, first_place long, n_sequences long, n_bytes long, crc32 long")
    return stored(files, "shard-list")
