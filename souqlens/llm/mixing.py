"""Mixing sources to target weights.

Documents belong to the leaves of a tree, such as domain, language and source. A token
budget flows down the tree by the weights of the branches. What a branch cannot use goes
to its siblings first and only then, through the parent, to the parent's siblings. Each
leaf then gives whole passes over its documents and the first part of one more, in an
order that a seed decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqlens.llm.common import SPACE, stored, text_of

Path = tuple


def n_tokens(text_col: str = "text") -> Column:
    """The words of a text, or 1 if it has none."""
    gaps = F.length(F.regexp_replace(F.trim(F.regexp_replace(text_of(text_col), SPACE + "+", " ")), "[^ ]+", ""))
    return (gaps + 1).cast("long")


def _children(node: Path, supply: dict[Path, float]) -> list[Path]:
    return list(dict.fromkeys(path[:len(node) + 1] for path in supply if path[:len(node)] == node))


def _total(node: Path, supply: dict[Path, float]) -> float:
    return sum(tokens for path, tokens in supply.items() if path[:len(node)] == node)


def share_out(budget: float, supply: dict[Path, int], weights: dict[Path, float], max_epochs: float, node: Path = ()) -> dict[Path, float]:
    """The tokens that each leaf gives of a budget.

    `supply` has the tokens of each leaf, keyed by its path. `weights` has the weight of
    any node against its siblings; one that is not named weighs as much as it holds,
    in relation to its siblings. A leaf gives at most `max_epochs` times its supply.
    """
    if node in supply:
        return {node: min(budget, max_epochs * supply[node])}
    open_nodes = _children(node, supply)
    held = _total(node, supply) or 1
    weight = {n: weights.get(n, _total(n, supply) / held) for n in open_nodes}
    given: dict[Path, float] = {}
    while open_nodes:
        whole = sum(weight[n] for n in open_nodes)
        part = {n: budget * weight[n] / whole if whole else 0.0 for n in open_nodes}
        full = [n for n in open_nodes if part[n] > max_epochs * _total(n, supply)]
        for n in full or open_nodes:
            given[n] = max_epochs * _total(n, supply) if full else part[n]
            budget -= given[n]
        open_nodes = [n for n in open_nodes if n not in given]
    return {leaf: tokens for n, part in given.items() for leaf, tokens in share_out(part, supply, weights, max_epochs, n).items()}


def least_keeping_all(supply: dict[Path, int], weights: dict[Path, float]) -> float:
    """The smallest budget at which every leaf with a weight gives all it holds."""
    need = 0.0
    for leaf, tokens in supply.items():
        share = 1.0
        for depth in range(len(leaf)):
            held = _total(leaf[:depth], supply) or 1
            among = {n: weights.get(n, _total(n, supply) / held) for n in _children(leaf[:depth], supply)}
            share *= among[leaf[:depth + 1]] / (sum(among.values()) or 1)
        need = max(need, tokens / share if share else 0.0)
    return need


def mix(docs: DataFrame, levels: list[str | Column], weights: dict[Path, float], total_tokens: float | None = None, max_epochs: float = 4, seed: int = 1, epoch_col: str | None = "epoch", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents in the proportions of `weights`, once per pass that includes them.

    `levels` are the columns that make up the tree, from the top; a missing value is a
    branch of its own. See `share_out` for the weights. Without `total_tokens` the budget
    is the smallest one that keeps every document at least once, as far as `max_epochs`
    allows. Tokens are counted as words. The document that crosses a leaf's budget is
    still taken whole.

    Returns all columns and, unless it is None, `epoch_col`: the pass (from 0). If there is
    such a column already, the new one gets underscores at its end until its name is free.
    Rows equal in id and text are treated alike. The leaves must be few enough for one process; documents may be many.
    """
    while epoch_col and epoch_col.lower() in [c.lower() for c in docs.columns]:
        epoch_col += "_"
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"level_{n}") for n, c in enumerate(levels)]).alias("leaf"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), n_tokens(text_col).alias("tokens"),
    )
    slim = stored(rows.select("leaf", "key", "tokens"), "leaf-tokens")
    supply = {tuple(row["leaf"]): row["tokens"] for row in slim.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}
    budget = least_keeping_all(supply, weights) if total_tokens is None else total_tokens
    shares = []
    for leaf, tokens in share_out(budget, supply, weights, max_epochs).items():
        passes = int((tokens + 0.5) // supply[leaf])
        shares.append((leaf, passes, max(0.0, tokens - passes * supply[leaf])))
    plan = F.broadcast(docs.sparkSession.createDataFrame(shares, f"leaf {slim.schema['leaf'].dataType.simpleString()}, passes int, rest double"))

    # The last pass ends at one place in the leaf's order. Sums over stretches of the order
    # tell in which stretch; only that one is looked at document by document.
    order = F.xxhash64(F.lit(seed), "passes", "key").alias("order")
    stretch = F.shiftright("order", 52).alias("stretch")
    placed = slim.join(plan, "leaf").where("rest >= 0.5").select("leaf", "tokens", "rest", order).select("*", stretch)
    in_leaf = Window.partitionBy("leaf").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("leaf", "stretch").agg(F.sum("tokens").alias("sum"))
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(in_leaf.orderBy("stretch")), F.lit(0)))
    inside = placed.join(F.broadcast(sums), ["leaf", "stretch"]).where("before < rest and before + sum >= rest")
    seen = F.col("before") + F.coalesce(F.sum("tokens").over(in_leaf.orderBy("order")), F.lit(0))
    ends = inside.withColumn("seen", seen).where("seen < rest").groupBy("leaf").agg(F.max("order").alias("end"))

    rows = rows.select("row", "leaf", "key").join(plan, "leaf").select("row", "leaf", "passes", order).join(F.broadcast(ends), "leaf", "left")
    times = F.col("passes") + F.coalesce(F.col("order") <= F.col("end"), F.lit(False)).cast("int")
    rows = rows.where(times > 0).select("row", F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"))
    return rows.select("row.*", *([F.col("epoch").alias(epoch_col)] if epoch_col else []))
