"""Passages that a corpus holds more than once, found to the byte.

Two places hold the same string of `length` bytes exactly when the suffixes that start
there agree in their first `length` bytes. Such strings are found by grouping hashes, from
coarse to fine; suffixes are never put in order:

1. Strings are grouped by their anchor: the half-length substring with the least hash.
   Neighbouring strings mostly share an anchor, so a run of them is one row. A run whose
   anchor is found nowhere else is done: all its strings are unique.
2. Runs of one anchor are grouped by a hash of the whole run. Where it is found again, all
   its strings are repeated, and it is done as well.
3. What is left are runs that agree only in part, at the edges of repeated passages.
   Their strings are grouped one by one, by a hash of their full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqlens.llm.common import split_by_keys, stored, text_of
from souqlens.llm.hashing import Substrings, text_groups

PLACE_BITS = np.uint64(31)


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in each window of `width` neighbours."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor, in all texts: the text's number, the
    first start in it, the number of strings, and hashes of the anchor and the whole run."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    part = length // 2
    if len(data) < length:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    strings = Substrings(data)
    parts = strings.hashes(slice(0, len(data) - part + 1), slice(part, len(data) + 1), part)
    # The place stands in the low bits, so the least value names the first of equal parts.
    placed = (parts >> PLACE_BITS << PLACE_BITS) | np.arange(len(parts), dtype=np.uint64)
    anchors = (least_in_windows(placed, length - part + 1) & np.uint64(2**31 - 1)).astype(np.int64)
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[:len(anchors)] == owner[length - 1:]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(anchors)))
    first, count = first[inside[first]], count[inside[first]]
    whole = count + length - 1
    text = owner[first]
    starts = np.cumsum(sizes) - sizes
    return text, first - starts[text], count, parts[anchors[first]].view(np.int64), strings.hashes(first, first + whole, whole).view(np.int64)


def _runs_of(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_groups(batch):
                text, first, count, anchor, whole = runs(texts, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(text + row)), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(whole)],
                    names=["key", "first", "count", "anchor", "whole"],
                )

    return docs.mapInArrow(find, "key long, first int, count int, anchor long, whole long")


def _single_strings(docs: DataFrame, length: int) -> DataFrame:
    """One row per string of the runs in column `parts`: `key` (NULL where the run is known
    to be repeated), `first` of the run, `start` and `string`, a hash."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("parts")
            for row, texts in text_groups(batch):
                strings = Substrings(np.frombuffer(b"".join(texts), dtype=np.uint8))
                lists = parts.slice(row, len(texts))
                sizes = np.asarray(lists.value_lengths())
                first, count, repeated = (np.asarray(x) for x in lists.flatten().flatten())
                begins = np.cumsum([0, *map(len, texts)])[:-1]
                text = np.repeat(np.arange(len(texts)), sizes)
                run = np.repeat(np.arange(len(first)), count)
                start = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                at = start + begins[text[run]]
                keys = np.asarray(batch.column("key").slice(row, len(texts)))[text[run]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=repeated[run]), pa.array(first[run].astype(np.int32)), pa.array(start.astype(np.int32)), pa.array(strings.hashes(at, at + length, length).view(np.int64))],
                    names=["key", "first", "start", "string"],
                )

    return docs.select("key", "text", "parts").mapInArrow(split, "key long, first int, start int, string long")


def _cut(text: bytes, covers: list[tuple[int, int]]) -> tuple[list[dict], bytes]:
    """Merges stretches (start, end) in order; returns them and the text without them."""
    removed: list[dict] = []
    for start, end in sorted(covers):
        if removed and start <= removed[-1]["end"]:
            removed[-1]["end"] = max(end, removed[-1]["end"])
        else:
            removed.append({"start": start, "end": end})
    edges = [0, *(x for r in removed for x in (r["start"], r["end"])), len(text)]
    return removed, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every byte that lies in a string of `length` bytes which the corpus holds
    anywhere else, the same text included.

    Texts are taken as UTF-8 bytes, missing ones as empty. Returns one row per row: the
    id, `n_bytes`, `removed` (stretches of bytes, in order, apart from each other) and
    `kept_bytes`. What is repeated is judged on the texts as they come, so no copy of a
    repeated string stays. Repeated rows are copies of each other; missing ids are kept.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = text_of(text_col)
    keyed = docs.select(F.xxhash64(F.col(id_col), text).alias("key"), F.col(id_col).alias("id"), text.alias("text"))

    # All runs of an anchor meet in one place, so both groupings share one shuffle.
    found = _runs_of(keyed.select("key", "text"), length).repartition("anchor")
    same_run = Window.partitionBy("anchor", "whole")
    same_anchor = Window.partitionBy("anchor")
    in_order = same_run.orderBy("key", "first")
    graded = (
        found.withColumn("n", F.row_number().over(in_order)).withColumn("copies", F.count(F.lit(1)).over(same_run))
        .withColumn("mixed", F.min("whole").over(same_anchor) != F.max("whole").over(same_anchor))
        .select("key", "first", "count", (F.col("copies") > 1).alias("repeated"), (F.col("mixed") & (F.col("n") == 1)).alias("split"))
    )
    graded = stored(graded.where("repeated or split"), "runs")
    touched, untouched = split_by_keys(keyed, "key", graded.select("key"))

    parts = graded.where("split").groupBy("key").agg(F.collect_list(F.struct("first", "count", "repeated")).alias("parts"))
    strings = _single_strings(touched.join(parts, "key"), length)
    again = strings.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("string"))).where("copies > 1 and key is not null")
    # Strings of one run overlap, so the outer ones cover all between them.
    edges = again.groupBy("key", "first").agg(F.min("start").alias("start"), (F.max("start") + length).alias("end"))
    covers = edges.select("key", "start", "end").unionByName(
        graded.where("repeated").select("key", F.col("first").alias("start"), (F.col("first") + F.col("count") + length - 1).alias("end"))
    )
    covers = covers.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("covers"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, stretches in zip(batch.column("text"), batch.column("covers").to_pylist()):
                text = text.as_buffer().to_pybytes()
                gone, rest = _cut(text, [(c["start"], c["end"]) for c in stretches or ()])
                sizes.append(len(text))
                removed.append(gone)
                kept.append(rest)
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())], names=["id", "n_bytes", "removed", "kept_bytes"])

    joined = touched.join(covers, "key", "left").select("id", "text", "covers")
    whole = untouched.select("id", "text", F.lit(None).cast(covers.schema["covers"].dataType).alias("covers"))
    result = joined.unionByName(whole).mapInArrow(cut, f"id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept_bytes binary")
    return result.withColumnRenamed("id", id_col)
