"""Near copies of documents: groups whose sets of five-word shingles overlap strongly.

Documents with equal sets are one class from the start. MinHash signatures are cut into
bands, and classes that agree in a band are candidates. Candidate pairs are compared by
batches of their signatures; a pair is dropped once it is very unlikely to be similar
enough. Pairs that survive are confirmed on their full shingle sets.

A large group of near copies would have very many pairs. Shingles that no other candidate
has bound how similar a class can be to any other, which rules out most pairs unseen. Of
the rest only connections matter, so classes are first compared with the hub of each band
bucket, the member that most others resemble; afterwards only members still apart from the
hub's component look for partners, a block of them against a block of others at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqlens.llm.common import split_by_keys, stored, text_of, work_tables
from souqlens.llm.hashing import BASE, Substrings, mixed, text_groups

WORDS = 5
HASHES = 128
BAND = 4
BATCH = 32
# Shingles and signature values in a block of classes that are compared at once.
BLOCK = 1 << 16
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTORS = np.random.default_rng(20252).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text; empty without words.

    A shingle is five words in a row, or all words of a text that has fewer.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = SPACES[joined]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    words = Substrings(LOWER[joined]).hashes(starts, ends, ends - starts)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.searchsorted(starts, np.append(0, text_ends))
    grams = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for k in range(WORDS):
        grams = grams * np.uint64(BASE) + words[k:k + len(grams)]
    grams = mixed(grams)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= WORDS:
            yield np.unique(grams[a:b - WORDS + 1])
        elif b > a:
            yield mixed(np.array([reduce(lambda h, w: (h * BASE + int(w)) % 2**64, words[a:b], int(b - a))], dtype=np.uint64))
        else:
            yield np.empty(0, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    parts = [shingles[i:i + 1024] for i in range(0, len(shingles), 1024)]
    least = reduce(np.minimum, ((FACTORS[:, None] * part).min(axis=1) for part in parts))
    return (least >> np.uint64(32)).astype(np.uint32)


def set_name(shingles: np.ndarray) -> bytes | None:
    """Equal for equal sets, and None for an empty one."""
    if not len(shingles):
        return None
    return shingles.sum().tobytes() + mixed(shingles ^ np.uint64(BASE)).sum().tobytes()


def signed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `text_key`, `n_shingles`, `set_id` (NULL for an empty set) and `signature`."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch):
                sets = list(shingle_sets(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k).slice(first, len(texts)) for k in (0, 1)),
                        pa.array([len(s) for s in sets], pa.int64()), pa.array([set_name(s) for s in sets], pa.binary()),
                        pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    names=["id", "text_key", "n_shingles", "set_id", "signature"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    text = text_of(text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    return texts.mapInArrow(sign, f"id {kind}, text_key long, n_shingles long, set_id binary, signature binary")


def full_sets(texts: DataFrame) -> DataFrame:
    """`set_id` and `shingles` of a `text` column without empty sets."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, group in text_groups(batch):
                sets = list(shingle_sets(group))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_name(s) for s in sets], pa.binary()), pa.ListArray.from_arrays(pa.array(ends), values)],
                    names=["set_id", "shingles"],
                )

    return texts.select("text").mapInArrow(collect, "set_id binary, shingles array<long>")


def least_matches(similarity: float, miss: float) -> list[int]:
    """For 1, 2, ... compared batches, how many equal signature values keep a pair going.

    With a uniform prior, m equal values of n give the similarity the distribution
    Beta(m + 1, n - m + 1). A pair goes on while the chance that it is at least
    `similarity` is at least `miss`.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * similarity**k * (1 - similarity) ** (n + 1 - k) for k in range(m + 1))

    return [next(m for m in range(n + 1) if chance(m, n) >= miss) for n in range(BATCH, HASHES + 1, BATCH)]


def likely(pairs: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs (`a`, `b`, `sig_a`, `sig_b`) that no batch of their signatures rules out."""
    least = least_matches(similarity, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32).reshape(-1, HASHES) for c in ("sig_a", "sig_b")]
            alive, equal = np.arange(len(batch)), np.zeros(len(batch), dtype=int)
            for k, needed in enumerate(least):
                part = slice(k * BATCH, (k + 1) * BATCH)
                equal[alive] += (values[0][alive, part] == values[1][alive, part]).sum(axis=1)
                alive = alive[equal[alive] >= needed]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return pairs.select("a", "b", "sig_a", "sig_b").mapInArrow(compare, "a binary, b binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose full sets reach the similarity. `sets`: `set_id`, `shingles`."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for row, (x, y) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    keep.append(row)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    joined = (
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b")), "b")
    )
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(verify, "a binary, b binary")


def _links_of_blocks(left: pa.StructArray, right: pa.StructArray, percent: int, least: list[int]) -> Iterator[tuple[bytes, bytes]]:
    """Links between classes of two blocks that are in different components; one for each
    class on the left and component on the right, as more connect nothing new."""
    ids, groups, common, signatures, sets = right.flatten()
    groups, common, sizes = np.array(groups.to_pylist()), np.asarray(common), np.asarray(sets.value_lengths())
    signatures = np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
    shingles, starts = np.asarray(sets.flatten()).view(np.uint64), np.cumsum(sizes) - sizes
    for own_id, group, own_common, own_signature, own in zip(*left.flatten()):
        own = own.values.to_numpy().view(np.uint64)  # sets are sorted as unsigned numbers
        equal = signatures == np.frombuffer(own_signature.as_py(), dtype=np.uint32)
        most = np.minimum(common, own_common.as_py())
        alive = (groups != group.as_py()) & equal.reshape(-1, HASHES // BAND, BAND).all(axis=2).any(axis=1)
        alive &= 100 * most >= percent * (sizes + len(own) - most)
        alive &= (equal.reshape(-1, len(least), BATCH).sum(axis=2).cumsum(axis=1) >= least).all(axis=1)
        if alive.any():
            found = own[np.minimum(np.searchsorted(own, shingles), len(own) - 1)] == shingles
            both = np.add.reduceat(found, starts, dtype=np.int64)
            linked = np.flatnonzero(alive & (100 * both >= percent * (sizes + len(own) - both)))
            for k in linked[np.unique(groups[linked], return_index=True)[1]]:
                yield own_id.as_py(), ids[int(k)].as_py()


def links_between(near: DataFrame, able: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (`a`, `b`) that connect components.

    `near` has the classes of each area (`area`, `set_id`, `component`): those that share a
    band with a hub of the component that the area is named after. Classes of other
    components are compared with all of the area. Both are dealt to blocks of bounded
    size, so that an area of any size is spread over tasks and no pair becomes a row.
    """
    least = least_matches(percent / 100, miss)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                if found := list(_links_of_blocks(left.values, right.values, percent, least)):
                    yield pa.RecordBatch.from_arrays([pa.array(ends, pa.binary()) for ends in zip(*found)], names=["a", "b"])

    apart = F.col("area") != F.col("component")
    weighed = near.join(able.select("set_id", "common", "signature", (F.col("size") + HASHES).alias("weight")), "set_id")
    blocks_of = lambda part: F.coalesce(F.ceil(F.sum(F.when(part, F.col("weight"))) / BLOCK), F.lit(0))
    areas = stored(weighed.groupBy("area").agg(blocks_of(apart).alias("others"), blocks_of(~apart).alias("own")).where("others > 0"), "area-sizes")
    # The blocks of other components come first.
    dealt = F.xxhash64("set_id")
    block = F.when(apart, F.pmod(dealt, F.col("others"))).otherwise(F.col("others") + F.pmod(dealt, F.col("own")))
    member = F.struct("set_id", "component", "common", "signature", "shingles")
    blocks = weighed.join(areas, "area").withColumn("block", block).join(sets, "set_id").groupBy("area", "block").agg(F.collect_list(member).alias("members"))
    blocks = stored(blocks, "blocks")
    pairs = areas.select("area", "others", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).alias("i"))
    pairs = pairs.select("area", "i", F.explode(F.sequence("i", F.col("others") + F.col("own") - 1)).alias("j"))
    for end, side in (("i", "left"), ("j", "right")):
        pairs = pairs.join(blocks.select("area", F.col("block").alias(end), F.col("members").alias(side)), ["area", end])
    return stored(pairs.select("left", "right").mapInArrow(link, "a binary, b binary"), "links")


def components(links: DataFrame) -> DataFrame:
    """`set_id` and `component`, the least `set_id` it is connected with, for all ends of links.

    Labels spread along links and then jump to the label of their label, so the number
    of rounds grows with the logarithm of the longest chain; ends when no label changes.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.select(F.col("a").alias("set_id")).distinct().withColumn("component", F.col("set_id")), "labels")
    while True:
        near = both.join(labels.select(F.col("set_id").alias("b"), "component"), "b").groupBy(F.col("a").alias("set_id")).agg(F.min("component").alias("near"))
        spread = labels.join(near, "set_id").select("set_id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        spread = stored(spread, "labels")
        ahead = spread.select(F.col("set_id").alias("component"), F.col("component").alias("next"))
        jumped = stored(spread.join(ahead, "component").select("set_id", "old", F.col("next").alias("component")), "labels")
        labels = jumped.select("set_id", "component")
        if jumped.where("old != component").isEmpty():
            return labels


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """`groups` (`set_id`, `component`) after joining the components that links connect."""
    for end in "ab":
        links = links.join(groups.select(F.col("set_id").alias(end), F.col("component").alias(f"group_{end}")), end)
    apart = links.where("group_a != group_b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    larger = components(apart).select(F.col("set_id").alias("component"), F.col("component").alias("larger"))
    return stored(groups.join(larger, "component", "left").select("set_id", F.coalesce("larger", "component").alias("component")), "components")


def bands(signature: Column) -> Column:
    """One hash per band of a signature, different for each band."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)),
        lambda k: F.xxhash64(k, F.substring(signature, k * BAND * 4 + 1, F.lit(BAND * 4))),
    )


def near_copies(docs: DataFrame, percent: int = 75, miss: float = 1e-6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of near copies that it belongs to.

    Two documents are linked when the intersection of their shingle sets is at least
    `percent` of the union; groups are everything connected by links. Returns the id,
    `n_shingles`, `component_id` (the smallest id of the group) and `kept` (it has that id).
    Letters A to Z count as lower case. Missing texts and texts without words are linked
    with nothing. A missing id is larger than any other; rows without an id that have no
    linked row with one are all kept, and so are rows that repeat the kept id.

    `miss` bounds the chance at which a pair is dropped before its full sets are compared.
    """
    with work_tables(docs.sparkSession):
        return stored(_near_copies(docs, percent, miss, id_col, text_col), "near-copies", lasting=True)


def _near_copies(docs: DataFrame, percent: int, miss: float, id_col: str, text_col: str) -> DataFrame:
    rows = stored(signed(docs, id_col, text_col), "signatures")
    classes = rows.where("set_id is not null").groupBy("set_id").agg(
        F.first("signature").alias("signature"), F.first("n_shingles").alias("size"), F.min("text_key").alias("text_key"),
    )
    placed = stored(classes.withColumn("band", F.explode(bands(F.col("signature")))).select("set_id", "text_key", "band"), "bands")
    shared = placed.join(placed.groupBy("band").count().where("count > 1"), "band")

    # Full sets of the candidates, and how many shingles of each no other candidate has.
    wanted = shared.groupBy("set_id").agg(F.min("text_key").alias("text_key"), F.sum("count").alias("weight"))
    wanted = stored(wanted, "candidates")
    text = text_of(text_col)
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text")).join(wanted.select("text_key"), "text_key", "left_semi")
    sets = stored(full_sets(texts.dropDuplicates(["text_key"])), "shingle-sets")
    alone = (
        sets.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("set_id")).where("n = 1")
        .groupBy("set_id").agg(F.count(F.lit(1)).alias("alone"))
    )
    common = F.col("size") - F.coalesce("alone", F.lit(0))
    able = classes.join(wanted.select("set_id", "weight"), "set_id").join(alone, "set_id", "left").withColumn("common", common)
    able = stored(able.where(100 * F.col("common") >= percent * F.col("size")).select("set_id", "signature", "size", "common", "weight"), "able")
    member = F.struct("set_id", "size", "common")
    members = stored(placed.join(able.select("set_id", "size", "common", "weight"), "set_id").select("band", "weight", member.alias("m")), "members")

    def possible(a: Column, b: Column) -> Column:
        both = F.least(a["common"], b["common"])
        return 100 * both >= percent * (a["size"] + b["size"] - both)

    def linked(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        for end in "ab":
            ends = ends.join(able.select(F.col("set_id").alias(end), F.col("signature").alias(f"sig_{end}")), end)
        return stored(confirmed(likely(ends, percent / 100, miss), sets, percent), "links")

    hubs = members.groupBy("band").agg(F.max(F.struct("weight", "m")).alias("top")).select("band", F.col("top.weight").alias("hub_weight"), F.col("top.m").alias("hub"))
    near_hub = members.join(hubs, "band").where((F.col("m.set_id") != F.col("hub.set_id")) & possible(F.col("m"), F.col("hub")))
    # One hub each connects most of a large group; all members of a bucket are only tried
    # between components that are still apart.
    best = near_hub.groupBy(F.col("m.set_id").alias("a")).agg(F.max(F.struct("hub_weight", "hub.set_id"))["set_id"].alias("b"))
    groups = merged(able.select("set_id", F.col("set_id").alias("component")), linked(best))

    hub_groups = hubs.select("band", F.col("hub.set_id").alias("set_id")).join(groups, "set_id").select("band", F.col("component").alias("area"))
    grouped = members.select("band", F.col("m.set_id").alias("set_id")).join(groups, "set_id").join(hub_groups, "band")
    near = stored(grouped.select("area", "set_id", "component").distinct(), "areas")
    groups = merged(groups, links_between(near, able, sets, percent, miss))

    named = rows.join(groups, "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))
    least = named.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    least = stored(least, "first-ids")
    return named.join(least, "group", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, less all but the first of each group of near
    copies. Rows of one id are told apart by their text; rows equal in both are one document,
    and one of them stays. Rows with neither an id nor a word are all kept."""
    key = F.xxhash64(F.col(id_col), F.col(text_col)).alias("key")
    own = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), key)
    found = near_copies(docs.select(own.alias("id"), F.col(text_col).alias("text")), percent, id_col="id", text_col="text")
    # Rows of one key have the same text, so they are kept or dropped together.
    copied = found.groupBy("id.key").agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("not kept or rows > 1")
    copied = stored(copied.select("key", "kept"), "copied-keys")
    nameless = F.col(id_col).isNull() & ~text_of(text_col).rlike(r"[^\x20\x09-\x0D]")
    rows = docs.where(~nameless).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key)
    maybe, sure = split_by_keys(rows, "key", copied)
    # Each task first keeps one row per key, so a key with many rows doesn't fill one task.
    left = maybe.dropDuplicates(["key"]).join(copied.where("not kept"), "key", "left_anti")
    return left.select("row.*").unionByName(sure.select("row.*")).unionByName(docs.where(nameless))
