"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.session import new_work_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"


def text_of(column: str = "text") -> Column:
    """The text, with a missing text read as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order: its longest stretches without white space."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def windows_of(words: Column, size: int, hashed) -> Column:
    """`hashed` of every `size` words in a row; there must be that many."""
    # Words are hashed once and then read by their place, as taking a slice of an array
    # copies all of it.
    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - size), lambda i: hashed(*[F.get(h, i + k) for k in range(size)]),
    ))


def bind(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


_temporary: ContextVar[list[str] | None] = ContextVar("temporary tables", default=None)


def stored(df: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """`df` written to the shared folder and read back: later steps neither recompute it
    nor depend on any executor that made it. See `work_tables` for `lasting`."""
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, purpose)
    if not lasting and (paths := _temporary.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes all tables that are `stored` inside it at its end, except lasting ones."""
    paths: list[str] = []
    before = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(before)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shared_uri(spark: SparkSession, path: str) -> str:
    """The full URI of a path; one without a scheme lies in the default file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


# A filter has 64-bit words; a hash sets two bits of one word.
FILTER_WORDS = 1 << 18


def filter_word(hashed: Column, words: int) -> Column:
    return F.pmod(hashed, F.lit(words))


def filter_bits(hashed: Column) -> Column:
    """The two bit numbers of a hash."""
    return F.array(*[F.shiftrightunsigned(hashed, n).bitwiseAND(F.lit(63)).cast("int") for n in (52, 58)])


def filter_mask(hashed: Column) -> Column:
    one = F.lit(1).cast("long")
    first, second = (F.call_function("shiftleft", one, filter_bits(hashed)[n]) for n in (0, 1))
    return first.bitwiseOR(second)


def split_by_keys(df: DataFrame, key: str, keys: DataFrame, words: int = FILTER_WORDS) -> tuple[DataFrame, DataFrame]:
    """Rows whose `key` (a long hash) may be in `keys`, and rows whose key is not.

    The keys are summed up in a filter of at most 16 bytes times `words`, which is
    broadcast, so that rows without a partner need not be shuffled. With very many keys
    more rows land in the first part; the second never holds a key of `keys`.
    """
    hashed = F.xxhash64("hash")
    bits = keys.select(F.col(key).alias("hash")).groupBy(filter_word(hashed, words).alias("filter_word")).agg(F.bit_or(filter_mask(hashed)).alias("filter_bits"))
    own = F.xxhash64(key)
    tested = df.withColumn("filter_word", filter_word(own, words)).join(F.broadcast(bits), "filter_word", "left")
    found = F.coalesce(F.col("filter_bits").bitwiseAND(filter_mask(own)) == filter_mask(own), F.lit(False))
    return tuple(tested.where(part).drop("filter_word", "filter_bits") for part in (found, ~found))
