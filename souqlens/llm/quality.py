"""Quality rules for texts: a decision list learned from labelled documents.

Plain statistics of each text are computed with Spark expressions. From labelled
documents, sequential covering learns an ordered list of rules, each a conjunction of
thresholds such as "symbol_share >= 0.2 and n_words < 300". The list becomes one Spark
CASE expression over the statistics.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqlens.llm.common import SPACE, bind, text_of, windows_of, words_of

WINDOW = 8
FEATURES = ["n_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "digit_share"]


class Condition(NamedTuple):
    """`feature >= threshold` if `above`, else `feature < threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, row) -> bool:
        return (row[self.feature] >= self.threshold) == self.above


Rule = tuple[Condition, ...]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that the text holds twice or more."""
    hashes = windows_of(words, WINDOW, F.xxhash64)

    def covered(ordered: Column) -> Column:
        same = lambda k, x: F.coalesce(F.get(ordered, k)["hash"] == x["hash"], F.lit(False))
        starts = F.array_sort(F.transform(F.filter(ordered, lambda x, k: same(k - 1, x) | same(k + 1, x)), lambda x: x["at"]))
        none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, none, lambda seen, at: F.struct(
            (at + WINDOW).alias("end"), (seen["n"] + at + WINDOW - F.greatest(at, seen["end"])).cast("long").alias("n"),
        ), lambda seen: seen["n"])

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), bind(placed, covered)).otherwise(F.lit(0).cast("long"))

    return F.when(F.size(words) >= WINDOW, bind(hashes, count)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of each whole text; a missing text has no words.

    Counts: `n_words`, `word_chars` (code points in words), `n_symbols` (of #*$%&|<>),
    `n_dup_lines` (lines with a word that equal an earlier line) and `n_repeat_words`.
    Ratios for the learned rules: the other names in FEATURES, 0 for a text without words.
    """
    text = text_of(text_col)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = bind(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).alias("n_repeat_words"),
    ))
    rows = docs.select(
        F.col(id_col).alias("id"),
        counted.alias("w"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^0-9]+", "")).cast("long").alias("n_digits"),
        bind(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("l"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))
    return rows.select(
        F.col("id").alias(id_col), "w.n_words", "w.word_chars", "n_symbols", F.col("l.dup").alias("n_dup_lines"), "w.n_repeat_words",
        share("w.word_chars", "w.n_words").alias("word_length"), share("n_symbols", "w.word_chars").alias("symbol_share"),
        share("l.dup", "l.all").alias("dup_line_share"), share("w.n_repeat_words", "w.n_words").alias("repeat_share"),
        share("n_digits", "w.word_chars").alias("digit_share"),
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> list[dict]:
    """Statistics and label (`bad`: the label is 0) of at most `max_rows` labelled
    documents, the first in the order of a hash of their id. Missing labels are skipped."""
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    stats = text_statistics(texts.select(F.struct("id", "label").alias("key"), "text"), "key", "text")
    rows = stats.select("key.id", (F.col("key.label") == 0).alias("bad"), *FEATURES).collect()
    return [row.asDict() for row in sorted(rows)]


def _precision(rule: Rule, rows: list[dict]) -> tuple[int, int]:
    """How many bad and how many good rows the rule covers."""
    covered = [row["bad"] for row in rows if all(c.holds(row) for c in rule)]
    return sum(covered), len(covered) - sum(covered)


def _grow(rows: list[dict], thresholds: dict[str, list[float]], max_conditions: int) -> Rule:
    """Adds the condition with the highest information gain until no good row is covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        bad = sum(row["bad"] for row in rows)
        good = len(rows) - bad
        if not good or not bad:
            break
        before, best, gain = math.log2(bad / len(rows)), None, 0.0
        for feature, cuts in thresholds.items():
            # Rows below each cut, counted in one pass over the sorted values.
            ordered = sorted((row[feature], row["bad"]) for row in rows)
            at = low_bad = 0
            for cut in cuts:
                while at < len(ordered) and ordered[at][0] < cut:
                    low_bad += ordered[at][1]
                    at += 1
                for above, p, n in ((False, low_bad, at), (True, bad - low_bad, len(ordered) - at)):
                    if p and (found := p * (math.log2(p / n) - before)) > gain:
                        best, gain = Condition(feature, above, cut), found
        if best is None:
            break
        rule += (best,)
        rows = [row for row in rows if best.holds(row)]
    return rule


def _prune(rule: Rule, rows: list[dict]) -> Rule:
    """Drops final conditions as long as the rule does no worse on rows it has not seen."""
    def worth(r: Rule) -> float:
        bad, good = _precision(r, rows)
        return (bad - good) / (bad + good) if bad + good else -1.0

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(rows: list[dict], min_precision: float = 0.95, min_covered: int = 5, max_rules: int = 12, max_conditions: int = 4, cuts: int = 64) -> list[Rule]:
    """An ordered list of rules for bad texts, by sequential covering.

    Two thirds of the rows grow each rule and the others prune it. A rule is kept if,
    among all rows that earlier rules leave over, it covers `min_covered` or more bad ones
    and is right for `min_precision` of what it covers; rows it covers are then set aside.
    Without bad or good rows the list is empty.
    """
    thresholds = {}
    for feature in FEATURES:
        values = sorted({row[feature] for row in rows})
        thresholds[feature] = sorted({values[len(values) * k // cuts] for k in range(1, cuts)}) if values else []
    rules: list[Rule] = []
    while len(rules) < max_rules and any(row["bad"] for row in rows):
        rule = _prune(_grow([r for i, r in enumerate(rows) if i % 3], thresholds, max_conditions), rows[::3])
        bad, good = _precision(rule, rows)
        if not rule or bad < min_covered or bad < min_precision * (bad + good):
            break
        rules.append(rule)
        rows = [row for row in rows if not all(c.holds(row) for c in rule)]
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that a row of statistics meets, else 0."""
    found = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        tests = [F.col(c.feature) >= c.threshold if c.above else F.col(c.feature) < c.threshold for c in rule]
        found = F.when(reduce(and_, tests), number).otherwise(found)
    return found


def judge_quality(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`text_statistics` with `rule`, the number of the rule that a text breaks (0: none).

    Rows are returned as they come, with missing and repeated ids; other columns of `docs`
    are not read.
    """
    return text_statistics(docs, id_col, text_col).withColumn("rule", first_rule(rules))
