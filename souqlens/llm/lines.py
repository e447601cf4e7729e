"""Repeated and nearly repeated lines across documents, as an exact set-similarity join.

A line is the set of its five-word shingles. Shingles are put in one global order, the
rare ones first. Two lines can only be similar if they share a shingle among the first few
of both, so only those are joined; where the shared one stands, and how long both lines
are, rules out most pairs before their sets are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqlens.llm.common import bind, split_by_keys, stored, text_of, windows_of, words_of, work_tables

WORDS = 5
# Shingles are counted in this many groups; the order by count only decides how many
# pairs are tried.
COUNTERS = 1 << 18
LEVELS = 1 << 8


def shingles(words: Column) -> Column:
    """The set of hashed shingles; a line of fewer words is one shingle.

    Lines are compared by these hashes alone, so they have 64 bits: with 32, unrelated short
    lines of a large corpus would often be taken for equal.
    """
    return F.array_distinct(F.when(F.size(words) >= WORDS, windows_of(words, WORDS, F.xxhash64)).otherwise(F.array(F.xxhash64(words))))


def worded_lines(texts: DataFrame) -> DataFrame:
    """The lines that have a word: `key` and `id` of the document, `at` in it and `words`."""
    lines = texts.select("key", "id", F.posexplode(F.split("text", "\n")).alias("at", "text"))
    # Blank lines go before anything is computed from the words.
    return lines.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("key", "id", "at", words_of(F.col("text")).alias("words"))


def shingle_levels(texts: DataFrame) -> Column:
    """How common the shingles of each counter are, as an array of levels up to `LEVELS` / 2.

    An eighth of a power of two is one level, so passages that many lines share stand out
    from the single shingles that fall on the same counter.
    """
    counter = F.pmod("shingle", F.lit(COUNTERS)).cast("int").alias("counter")
    counts = worded_lines(texts).select(F.explode(shingles(F.col("words"))).alias("shingle")).groupBy(counter).agg(F.count(F.lit(1)).alias("n"))
    level = F.least(F.floor(8 * F.log2("n")).cast("int"), F.lit(LEVELS - 1)) - LEVELS // 2
    levels = [-LEVELS // 2] * COUNTERS
    for of, found in counts.select("counter", level).collect():  # one row per counter
        levels[of] = found
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def by_rarity(found: Column, levels: Column) -> Column:
    """Shingles in the global order: by the level of their counter, then by their hash. The
    level takes the place of the hash's last bits. These values only find pairs to compare,
    so it does no harm if two shingles share one."""
    return F.sort_array(F.transform(found, lambda s: (
        F.get(levels, F.pmod(s, F.lit(COUNTERS)).cast("int")) * F.lit(2**64 // LEVELS) + F.shiftrightunsigned(s, LEVELS.bit_length() - 1)
    )))


def lines_of(texts: DataFrame, levels: Column, percent: int) -> DataFrame:
    """Lines with a word: `key` and `id` of the document, `at` in it, `line` (equal for equal
    words in a row), `size` (its shingles) and the `first` of them: a line that is similar
    shares at least `percent` of them, so one of the first few."""
    few = lambda s: F.size(s) - F.floor((percent * F.size(s) + 99) / 100).cast("int") + 1
    first = lambda s: F.struct(F.size(s).alias("size"), F.slice(s, 1, few(s)).alias("first"))
    ordered = by_rarity(shingles(F.col("words")), levels)
    made = worded_lines(texts).select("key", "id", "at", F.xxhash64("words").alias("line"), bind(ordered, first).alias("s"))
    return made.select("key", "id", "at", "line", "s.size", "s.first")


def place_of() -> Column:
    """The place of a line in the corpus."""
    return F.struct(F.col("id").isNull().alias("no_id"), "id", "key", "at")


def sets_of(lines: DataFrame, firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """`line` and its full set of `shingles`, made from the text of its first place."""
    spot = F.xxhash64("key", "at").alias("spot")
    wanted = firsts.select("line", "place.key", "place.at").join(lines.distinct(), "line").select("line", "key", spot)
    wanted = stored(wanted, "compared-lines")
    held, _ = split_by_keys(texts.select("key", "text"), "key", wanted)
    cut = held.select("key", F.posexplode(F.split("text", "\n")).alias("at", "text")).select("text", spot)
    found, _ = split_by_keys(cut, "spot", wanted.select("spot"))
    # Equal spots have equal texts.
    found = found.join(wanted.select("line", "spot"), "spot").dropDuplicates(["line"])
    return stored(found.select("line", shingles(words_of(F.col("text"))).alias("shingles")), "line-sets")


def _similar(pairs: DataFrame, firsts: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """`line` of the pairs (`line`, `other`) whose sets reach the similarity."""
    sets = sets_of(pairs.select("line").unionByName(pairs.select(F.col("other").alias("line"))), firsts, texts)
    joined = pairs.join(sets, "line").join(sets.select(F.col("line").alias("other"), F.col("shingles").alias("others")), "other")
    both = F.size(F.array_intersect("shingles", "others"))
    return joined.where(100 * both >= percent * (F.size("shingles") + F.size("others") - both)).select("line").distinct()


def near_repeats(lines: DataFrame, firsts: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The `line`s that are similar to another line with an earlier first place."""
    tokens = lines.select("line", "size", F.posexplode("first").alias("at", "token"))
    same = Window.partitionBy("token")
    shared = tokens.withColumn("other_line", F.min("line").over(same) != F.max("line").over(same)).where("other_line")
    shared = stored(shared.select("token", "line", "size", "at").distinct().join(firsts.select("line", "place"), "line"), "shared-shingles")

    a, b = F.struct("place", "line", "size", "at").alias("a"), F.struct("place", "line", "size", "at").alias("b")

    def possible(x: Column, y: Column) -> Column:
        both = F.least(x["size"] - x["at"], y["size"] - y["at"])
        return (x["place"] > y["place"]) & ((100 + percent) * both >= percent * (x["size"] + y["size"]))

    names = [F.col("a.line").alias("line"), F.col("b.line").alias("other")]
    # Most lines of a large group are similar to its earliest one; only the others need
    # to be compared with all that came before them.
    earliest = shared.groupBy("token").agg(F.min(F.struct("place", "line", "size", "at")).alias("b"))
    tried = stored(shared.select("token", a).join(earliest, "token").where(possible(F.col("a"), F.col("b"))).select(*names).distinct(), "line-pairs")

    found = stored(_similar(tried, firsts, texts, percent), "near-lines")
    rest = shared.join(found, "line", "left_anti").select("token", a).join(shared.select("token", b), "token")
    rest = stored(rest.where(possible(F.col("a"), F.col("b"))).select(*names).distinct(), "line-pairs")
    return stored(found.unionByName(_similar(rest, firsts, texts, percent)), "near-lines")


def drop_repeated_lines(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without lines that repeat, or nearly repeat, an earlier line.

    Lines come in the order of the documents' ids (missing ids last) and then of their
    place in the text. A line goes if the intersection of its shingle set with that of any
    earlier line is at least `percent` of their union. Lines without a word stay. All
    columns are returned as they were, but for the text. A missing text stays missing.
    Rows equal in id and text cannot be put in order and are treated alike.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"))
    texts = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    with work_tables(docs.sparkSession):
        lines = stored(lines_of(texts, shingle_levels(texts), percent), "lines")
        firsts = lines.groupBy("line").agg(F.min(place_of()).alias("place"), F.count(F.lit(1)).alias("copies"))
        firsts = stored(firsts, "first-lines")
        near = near_repeats(lines, firsts, texts, percent)
        gone = firsts.join(near.withColumn("near", F.lit(True)), "line", "left").where("copies > 1 or near")
        gone = lines.select("key", "at", "line", place_of().alias("own")).join(gone, "line").where("near or own != place")
        gone = stored(gone.groupBy("key").agg(F.array_distinct(F.collect_list("at")).alias("gone")), "removed-lines", lasting=True)

    touched, untouched = split_by_keys(keyed, "key", gone.select("key"))
    text = F.col(f"row.`{text_col}`")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    cut = touched.join(gone, "key", "left").select(F.when(F.col("gone").isNull(), text).otherwise(left).alias("cut"), "row")
    columns = [F.col("cut").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return cut.select(*columns).unionByName(untouched.select("row.*"))
