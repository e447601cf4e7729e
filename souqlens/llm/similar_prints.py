"""Similar documents by 64-bit fingerprints (SimHash) that differ in a few bits only.

Fingerprints are joined with themselves in a binary trie. Two nodes are visited together;
the bits in which everything below them differs add up, and the pair is dropped when there
are too many. Pairs that are already connected are dropped too, so a large group of copies
is connected by few links.

To spread the trie over tasks, there is one for each of several stretches of bits, with
that stretch on top. If fingerprints may differ in k bits, they agree in one of k + 1
stretches, so in that trie they lie below the same top node, and each top node is joined
on its own. One with very many fingerprints is cut into blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqlens.llm.common import stored, text_of, work_tables
from souqlens.llm.near_copies import components

WORDS = 4
SEED = 42
BITS = 64
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(range(256)).lower()
WORDS_AT_ONCE = 1 << 16
# Pairs of nodes that are compared at once.
PAIRS = 1 << 16


# ---------------------------------------------------------------- fingerprints


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of every four words in a row; of all words if there are fewer."""
    from xxhash import xxh64_intdigest

    words = (m[0] for m in WORD.finditer(text.translate(LOWER)))
    before: list[bytes] = []
    few = True
    while new := list(islice(words, WORDS_AT_ONCE)):
        known = before + new
        if len(known) >= WORDS:
            few = False
            shingles = map(b" ".join, zip(*(known[k:] for k in range(WORDS))))
            yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
        before = known[1 - WORDS:]
    if few and before:
        yield np.array([xxh64_intdigest(b" ".join(before), SEED)], dtype=np.uint64)


def fingerprint(text: bytes) -> int:
    """The bits that are set in more than half of the text's hashes; 0 without words."""
    ones, n = np.zeros(BITS, dtype=np.uint64), 0
    for hashes in shingle_hashes(text):
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id` and `fingerprint` (its 64 bits as a signed number) of every document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_buffer().to_pybytes()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], names=["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).mapInArrow(digest, f"id {kind}, fingerprint long")


# ---------------------------------------------------------------- the trie


class Trie:
    """Binary tries over sorted distinct numbers; nodes with one child are left out.

    `first` and `last` are the rows of the numbers below a node, `depth` the leading bits
    that they share, and `left` its left child (-1 for a single number); the right child
    comes next. Children come after their parents. There is one trie for each top node,
    given by its first and last row.
    """

    def __init__(self, numbers: np.ndarray, first: np.ndarray, last: np.ndarray):
        levels, size = [], 0
        while len(first):
            depth = BITS - _bit_length(numbers[first] ^ numbers[last])
            inner = np.flatnonzero(first != last)
            left = np.full(len(first), -1)
            size += len(first)
            left[inner] = size + 2 * np.arange(len(inner))
            levels.append((first, last, depth, left))
            low, high = first[inner], last[inner]
            # The right child begins at the first number with the next bit set.
            rest = (BITS - 1 - depth[inner]).astype(np.uint64)
            middle = _first_at_least(numbers, low, high, numbers[high] >> rest << rest)
            first, last = np.column_stack((low, middle)).ravel(), np.column_stack((middle - 1, high)).ravel()
        self.first, self.last, self.depth, self.left = (np.concatenate(x) for x in zip(*levels))


def _bit_length(numbers: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        numbers = numbers | numbers >> np.uint64(shift)
    return np.bitwise_count(numbers).astype(np.int64)


def _first_at_least(numbers: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The first row from `low` to `high` with a number of at least `least`; `high` has one."""
    while (low < high).any():
        middle = (low + high) // 2
        below = (numbers[middle] < least) & (low < high)
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    return low


def _connected(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each row is connected with, after adding links from `a` to `b`."""
    while len(apart := np.flatnonzero(root[a] != root[b])):
        a, b = a[apart], b[apart]
        root[np.maximum(root[a], root[b])] = np.minimum(root[a], root[b])
        while (root != (further := root[root])).any():
            root = further
    return root


def trie_links(numbers: np.ndarray, tops: np.ndarray, component: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between components that have numbers at most `max_bits` bits apart.

    `tops` names the top node of each number; only numbers of one top node are compared,
    and these must share their first bits. Links are as few as connect the components.
    """
    order = np.lexsort((numbers, tops))
    numbers, tops, component = numbers[order], tops[order], component[order]
    starts = np.flatnonzero(np.append(True, tops[1:] != tops[:-1]))
    trie = Trie(numbers, starts, np.append(starts[1:], len(numbers)) - 1)
    _, examples, known = np.unique(component, return_index=True, return_inverse=True)
    before = examples[known]
    root = before.copy()

    def one_component(nodes: np.ndarray) -> np.ndarray:
        return changes[trie.first[nodes]] == changes[trie.last[nodes]]

    inner = np.flatnonzero(trie.left >= 0)
    # From the bottom up, so that close numbers are connected before distant ones are met.
    for end in range(len(inner), 0, -PAIRS):
        parents = inner[max(0, end - PAIRS):end]
        changes = np.append(0, np.cumsum(root[1:] != root[:-1]))
        waiting = [(trie.left[parents], trie.left[parents] + 1)]
        while waiting:
            a, b = waiting.pop()
            if len(a) > PAIRS:
                waiting += [(a[PAIRS:], b[PAIRS:])]
                a, b = a[:PAIRS], b[:PAIRS]
            shared = np.minimum(trie.depth[a], trie.depth[b])
            differing = np.bitwise_count((numbers[trie.first[a]] ^ numbers[trie.first[b]]) >> (BITS - shared).astype(np.uint64))
            done = (root[trie.first[a]] == root[trie.first[b]]) & one_component(a) & one_component(b)
            open_pairs = (differing <= max_bits) & ~done
            a, b = a[open_pairs], b[open_pairs]
            # The node with fewer shared bits is opened next.
            turned = trie.depth[a] > trie.depth[b]
            a, b = np.where(turned, b, a), np.where(turned, a, b)
            single = trie.left[a] < 0
            if single.any():
                root = _connected(root, trie.first[a[single]], trie.first[b[single]])
                changes = np.append(0, np.cumsum(root[1:] != root[:-1]))
            a, b = a[~single], b[~single]
            if len(a):
                waiting.append((np.append(trie.left[a], trie.left[a] + 1), np.append(b, b)))
    joined = np.unique(before[root != before])
    return component[joined], component[root[joined]]


# ---------------------------------------------------------------- the join


def _links(dealt: DataFrame, max_bits: int, most_rows: int) -> DataFrame:
    """Links (`a`, `b`) between components. `dealt`: `trie`, `top`, `block`, `number` and
    `component`; rows that agree in the first three are compared."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.empty((5, 0), dtype=np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            tops = np.append(0, np.cumsum((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)))
            ends = trie_links(rows[3].view(np.uint64), tops, rows[4], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], names=["a", "b"])

        for batch in batches:
            waiting = np.append(waiting, np.stack([np.asarray(c) for c in batch.columns]), axis=1)
            if waiting.shape[1] >= most_rows:
                # Rows of the last top node may still follow.
                last = np.flatnonzero((waiting[:3] != waiting[:3, -1:]).any(axis=0))
                if len(last):
                    yield found(waiting[:, :last[-1] + 1].copy())
                    waiting = waiting[:, last[-1] + 1:].copy()
        if waiting.shape[1]:
            yield found(waiting)

    names = ["trie", "top", "block"]
    rows = dealt.select(*[F.col(c).cast("long") for c in names], "number", "component")
    return rows.repartition(*names).sortWithinPartitions(*names).mapInArrow(find, "a long, b long")


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """`parts` with the components that all links so far connect."""
    found = components(links).select(F.col("set_id").alias("fingerprint"), F.col("component").alias("joined"))
    return parts.drop("component").join(found, "fingerprint", "left").withColumn("component", F.coalesce("joined", "fingerprint")).drop("joined")


def similar_fingerprints(prints: DataFrame, max_bits: int = 4, most_rows: int = 1 << 18) -> DataFrame:
    """`fingerprint` and `component`, the least fingerprint it is connected with, for the
    distinct fingerprints of `prints`. Links join those at most `max_bits` (3 to 15) bits
    apart. A task holds at most about twice `most_rows` fingerprints at a time."""
    bits = BITS // (max_bits + 1)
    number = F.col("fingerprint")
    turned = [
        F.struct(F.lit(k).alias("trie"), (F.shiftleft(number, k * bits).bitwiseOR(F.shiftrightunsigned(number, BITS - k * bits)) if k else number).alias("number"))
        for k in range(max_bits + 1)
    ]
    placed = prints.select("fingerprint", F.inline(F.array(*turned)))
    placed = placed.select("*", F.shiftrightunsigned("number", BITS - bits).alias("top"), number.alias("component"))

    # There are at most (max_bits + 1) * 2**bits top nodes, whatever the data.
    top = ["trie", "top"]
    large = stored(placed.groupBy(*top).count().where(F.col("count") > most_rows), "large-nodes")
    hashed = F.xxhash64("trie", "fingerprint")
    blocks = F.coalesce(F.ceil(F.col("count") / most_rows), F.lit(1))
    dealt = placed.join(F.broadcast(large), top, "left").withColumn("block", F.pmod(hashed, blocks))
    links = stored(_links(dealt, max_bits, most_rows), "fingerprint-links")
    if not large.isEmpty():
        links = stored(links.unionByName(_links(_across_blocks(_joined(placed.join(F.broadcast(large), top), links), most_rows), max_bits, most_rows)), "fingerprint-links")
    return _joined(prints.select("fingerprint"), links)


def _across_blocks(members: DataFrame, most_rows: int) -> DataFrame:
    """The fingerprints of large top nodes, dealt so that any two of different components
    meet: those outside a node's largest component meet all others, block by block."""
    top = ["trie", "top"]
    sizes = members.groupBy(*top, "component").agg(F.count(F.lit(1)).alias("n"))
    half = F.lit(most_rows / 2)
    plan = sizes.groupBy(*top).agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.ceil(F.sum("n") / half).alias("blocks"), F.ceil((F.sum("n") - F.max("n")) / half).alias("outer_blocks"),
    ).where("outer_blocks > 0")
    hashed = F.xxhash64(F.lit(1), "fingerprint")
    placed = members.join(F.broadcast(plan), top).withColumn("of_all", F.pmod(hashed, "blocks"))
    placed = placed.withColumn("outer", F.when(F.col("component") != F.col("largest"), F.pmod(F.xxhash64(F.lit(2), "fingerprint"), "outer_blocks")))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = [*top, "number", "component"]
    outer = placed.where("outer is not null").select(*columns, "outer", "blocks", numbers("blocks").alias("inner"))
    # A fingerprint is in each block once.
    others = placed.select(*columns, "of_all", "blocks", F.col("outer").alias("own"), numbers("outer_blocks").alias("outer")).where("own is null or own != outer")
    return outer.unionByName(others.withColumnRenamed("of_all", "inner").drop("own")).withColumn("block", F.col("outer") * F.col("blocks") + F.col("inner"))


def similar_documents(docs: DataFrame, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its fingerprint and the group of similar documents.

    Fingerprints come from the hashes of every four words in a row, with A to Z as lower
    case. Documents whose fingerprints are at most `max_bits` bits apart are linked, and
    groups are everything connected by links. Missing texts and texts without words have
    fingerprint 0 and are linked like others. Returns the id, `fingerprint` (16 hex
    digits) and `component_id`, the smallest id of the group. Missing ids count as larger
    than all others; a group without any id has none.
    """
    with work_tables(docs.sparkSession):
        rows = stored(fingerprints(docs, id_col, text_col), "fingerprints")
        prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "first-ids")
        groups = stored(similar_fingerprints(prints).join(prints, "fingerprint"), "similar-fingerprints")
        least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
        named = groups.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id")
        found = stored(rows.join(named, "fingerprint"), "similar-documents", lasting=True)
    return found.select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
