"""Secrets in texts: passwords, keys and other random strings.

Known formats are found with patterns. Other random strings are found with two character
Markov models, one of random strings and one of ordinary words and identifiers: a string is
reported when its likelihood ratio speaks clearly for the first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqlens.llm.common import bind, text_of

# Kind, pattern, the group whose length counts, and the least length.
FORMATS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
# Strings that the models judge, and the codes of the characters in them.
STRING = r"[A-Za-z0-9+/_=-]{16,}"
FIRST_CODE, N_CODES = 43, 80
SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>"


def _found(text: Column, pattern: str, group: int) -> Column:
    """Start, end and the group's text of each match, in code points from 0."""
    matches = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("spans"))

    def add(seen: Column, m: Column) -> Column:
        start = seen["at"] + F.length(m["gap"])
        end = start + F.length(m["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(matches, lambda m: m["whole"].isNotNull()), none, add, lambda seen: seen["spans"])


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches whose group is long enough."""
    # A text without a long enough match is told apart by one search that builds nothing.
    possible = pattern[:-1] + f"{{{least},}}" if not pattern.endswith(")") else pattern[:-2] + f"{{{least},}})"
    if kind == "access":
        possible = rf"AKIA[A-Z0-9]{{{least - 4},}}"
    kept = F.filter(_found(text, pattern, group), lambda s: F.length(s["value"]) >= least)
    spans = F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("kind_order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"),
    ))
    return F.when(text.rlike(possible), spans).otherwise(F.expr(f"cast(array() as {SPAN})")).cast(SPAN)


def known_formats(text: Column) -> Column:
    """All matches of the known formats, by start and then in the order of FORMATS."""
    return F.sort_array(F.concat(*[_spans(text, n, *form) for n, form in enumerate(FORMATS)]))


def _identifiers(text: Column) -> Column:
    """Identifiers made of the text's words, three in each: CamelCase, snake_case, CONSTANTS
    and /paths in turn, then a word before a ruled line, and joined numbers as in dates.
    Prose has few of its own, but code, logs and forms are full of them."""
    words = F.regexp_extract_all(text, F.lit("[A-Za-z]{3,12}"), F.lit(0))

    def made(w: Column, i: Column) -> Column:
        three = F.transform(F.slice(w, i + 1, 3), lambda x: F.lower(x))
        turn = F.floor(i / 3).cast("int")
        style = turn % 6
        mark = F.get(F.array(*[F.lit(c) for c in "_-=/+"]), F.floor(turn / 6).cast("int") % 5)
        numbers = F.transform(three, lambda x: F.pmod(F.xxhash64(x), F.pow(F.lit(10), F.length(x) % 4 + 1).cast("long")).cast("string"))
        snake = F.array_join(three, "_")
        return (
            F.when(style == 0, F.array_join(F.transform(three, lambda x: F.initcap(x)), ""))
            .when(style == 1, snake)
            .when(style == 2, F.upper(snake))
            .when(style == 3, F.concat(F.lit("/"), F.array_join(three, "/")))
            .when(style == 4, F.concat(three[0], F.repeat(mark, F.lit(8))))
            .otherwise(F.concat(numbers[0], mark, numbers[1], mark, numbers[2]))
        )

    none = F.array().cast("array<string>")
    return bind(words, lambda w: F.when(F.size(w) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(w) - 3, F.lit(3)), lambda i: made(w, i),
    )).otherwise(none))


def labelled_strings(docs: DataFrame, max_docs: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Samples for the models: `value` and `random` (is it a random string?).

    Random ones are the values of known formats that hold a digit, ordinary ones are the
    words of eight letters or more and identifiers made of words. They come from at most
    `max_docs` documents, the first in the order of a hash of their id.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    ids = rows.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(max_docs)
    texts = rows.join(F.broadcast(ids), "id", "left_semi").select("text")
    values = F.filter(F.transform(known_formats(F.col("text")), lambda s: s["value"]), lambda v: v.rlike("[0-9]"))
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{8,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    samples = F.concat(
        F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(True).alias("random"))),
        F.transform(F.concat(words, _identifiers(F.col("text"))), lambda w: F.struct(w.alias("value"), F.lit(False).alias("random"))),
    )
    return texts.select(F.explode(samples).alias("s")).select("s.value", "s.random")


def _steps(value: Column) -> Column:
    """The steps from each character to the next as numbers from 0 to N_CODES squared."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST_CODE)
    return bind(codes, lambda c: F.zip_with(
        F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c) - 1), lambda a, b: a * N_CODES + b,
    ))


def train_models(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """The log-likelihood ratio of each step, from samples with `value` and `random`.

    Both models are Markov chains over the characters of STRING with additive smoothing;
    without samples of a kind, its model is uniform.
    """
    usable = samples.where(F.col("value").rlike(r"^[A-Za-z0-9+/_.=-]{2,}\z"))
    counts = usable.select("random", F.explode(_steps(F.col("value"))).alias("step")).groupBy("random", "step").count().collect()
    alphabet = 66
    totals: dict[tuple[bool, int], int] = {}
    seen: dict[tuple[bool, int], int] = {}
    for row in counts:
        seen[row["random"], row["step"]] = row["count"]
        state = (row["random"], row["step"] // N_CODES)
        totals[state] = totals.get(state, 0) + row["count"]

    def log_share(random: bool, step: int) -> float:
        return math.log((seen.get((random, step), 0) + smoothing) / (totals.get((random, step // N_CODES), 0) + smoothing * alphabet))

    return [log_share(True, step) - log_share(False, step) for step in range(N_CODES * N_CODES)]


def random_strings(text: Column, ratios: list[float], min_ratio: float, min_mean: float) -> Column:
    """Strings whose log-likelihood ratio is `min_ratio` or more, and `min_mean` or more a
    step, as a few rare steps add up in a long identifier."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    score = lambda value: F.aggregate(_steps(value), F.lit(0.0), lambda total, step: total + F.get(table, step))
    least = lambda value: F.greatest(F.lit(min_ratio), min_mean * (F.length(value) - 1))
    order, kind = len(FORMATS), "random"
    spans = F.transform(F.filter(_found(text, STRING, 0), lambda s: score(s["value"]) >= least(s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("kind_order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"),
    ))
    return F.when(text.rlike(STRING), spans).otherwise(F.expr(f"cast(array() as {SPAN})")).cast(SPAN)


def find_secrets(docs: DataFrame, ratios: list[float], min_ratio: float = 12.0, id_col: str = "doc_id", text_col: str = "text", min_mean: float = 1.5) -> DataFrame:
    """The id, `known` (spans of known formats) and `random` (other random strings).

    A span has its start and end in code points, its kind and its value. Random strings
    that overlap a known one are left out. A missing text has no spans; rows with missing
    or repeated ids are returned as they are.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    found = rows.select("id", F.struct(known_formats(text).alias("known"), random_strings(text, ratios, min_ratio, min_mean).alias("random")).alias("f"))
    apart = bind(F.col("f"), lambda f: F.filter(f["random"], lambda s: ~F.exists(f["known"], lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))
    return found.select(F.col("id").alias(id_col), F.col("f.known").alias("known"), apart.alias("random"))
