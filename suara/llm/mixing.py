"""Choosing documents so that a tree of domains, languages and sources meets target weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suara.llm.frames import cut

WORD = r"[^\x20\x09-\x0D]+"

#: Each leaf's order is cut into 2 to this power ranges to find where a prefix ends.
RANGE_BITS = 12

Weights = Mapping[str, Mapping[str, float]]


def count_words(text_col: str) -> Column:
    """Words of a text, counted by Spark; null has none."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def share_budget(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, within ``capacity``.

    A child that cannot use its share takes its capacity; what it leaves goes to its
    siblings by weight. Children fill up in the order of capacity per weight, so running
    sums give the level (budget per weight) at which those not full share what is left.
    """
    family = Window.partitionBy(*(parent or [F.lit(0)]))
    order = family.orderBy(F.col("capacity") / F.col("weight"), name)
    before = F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("level", (F.col("budget") - F.coalesce(before, F.lit(0))) / weight_left)
    full = F.col("capacity") <= F.col("level") * F.col("weight")
    # The level falls from the first child that is not full onward; the first one's holds.
    level = F.max(F.when(~full, F.col("level"))).over(family)
    return nodes.withColumn("budget", F.when(full, F.col("capacity")).otherwise(level * F.col("weight"))).drop("level")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Weights, total: float) -> DataFrame:
    """The ``levels`` and ``budget`` of every leaf; ``leaves`` has the levels and ``capacity``.

    ``weights[level][name]`` is a node's weight among its siblings (default 1). The total
    goes down the tree level by level. A node's capacity is that of all leaves below it, so
    siblings make up for a shortage first, and it leaves their parent only when the parent
    as a whole is short.
    """
    budgets = None
    for depth, level in enumerate(levels):
        path, parent = levels[: depth + 1], levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").cast("double").alias("capacity"))
        given = weights.get(level, {})
        if any(w <= 0 for w in given.values()):
            raise ValueError(f"weights of {level} must be above 0")
        weight = F.lit(1.0)
        for name, value in given.items():
            weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
        nodes = nodes.withColumn("weight", weight)
        nodes = nodes.join(budgets, parent) if parent else nodes.withColumn("budget", F.lit(float(total)))
        budgets = share_budget(nodes, parent, level).select(*path, "budget")
    return budgets


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, str],
    weights: Weights,
    total_tokens: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Documents chosen so that the tokens of each branch match its weight.

    ``levels`` maps the tree's levels, top first, to SQL expressions over the input; a null is
    the branch ``unknown``. ``weights`` are as in :func:`leaf_budgets`. ``total_tokens``
    (default: as many as the input has) is split over the leaves, each of which can give
    its tokens up to ``max_epochs`` times. Every epoch has its own seeded order of a leaf's
    documents; whole epochs are used first, then the shortest prefix of the next one that
    reaches the budget, so a leaf exceeds its budget by less than one document.

    Returns the input's columns, the levels, ``n_tokens`` (words) and ``epoch``, once for
    every epoch in which a row is used; an input column with one of these names is
    replaced. Documents without words cannot count toward a budget and are left out.
    Repeated rows share a place in the order and stay or go together.
    """
    added = {c.lower() for c in [*levels, "n_tokens", "epoch"]}
    # Within the plan the levels have names that none of its columns has.
    names = [f"_level_{i}" for i in range(len(levels))]
    weights = {name: weights.get(level, {}) for name, level in zip(names, levels)}
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    marked = docs.select(
        F.struct(*own).alias("row"),
        *[F.coalesce(F.expr(e).cast("string"), F.lit("unknown")).alias(n) for n, e in zip(names, levels.values())],
        count_words(text_col).alias("n_tokens"),
        F.xxhash64(F.col(id_col).cast("string"), F.col(text_col)).alias("key"),
    ).where("n_tokens > 0")
    slim = cut(marked.drop("row"))
    leaves = slim.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    if total_tokens is None:
        total_tokens = slim.agg(F.sum("n_tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves.withColumn("capacity", F.col("tokens") * max_epochs), names, weights, total_tokens)
    budget = F.round("budget").cast("long")
    plan = cut(
        leaves.join(budgets, names).select(
            *names, F.floor(budget / F.col("tokens")).alias("whole"), (budget % F.col("tokens")).alias("rest")
        )
    )

    # The prefix of the last epoch: whole hash ranges up to the one in which the budget
    # ends, and in that range the documents one by one. No task sees a whole leaf.
    place = F.xxhash64(F.lit(seed), F.col("whole"), F.col("key"))
    dealt = slim.join(plan, names).withColumn("place", place)
    dealt = dealt.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    sums = dealt.groupBy(*names, "range", "rest").agg(F.sum("n_tokens").alias("size"))
    upto = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("size").over(upto), F.lit(0)))
    ends = sums.where("before < rest and before + size >= rest").select(*names, F.col("range").alias("last"), "before")
    running = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    edge = dealt.join(ends, names).where("range = last")
    edge = edge.withColumn("sofar", F.col("before") + F.coalesce(F.sum("n_tokens").over(running), F.lit(0)))
    stop = edge.where("sofar < rest").groupBy(*names).agg(F.max("place").alias("stop"))

    chosen = marked.join(cut(plan.join(stop, names, "left")), names)
    uses = F.col("whole") + F.coalesce(place <= F.col("stop"), F.lit(False)).cast("int")
    named = [F.col(name).alias(level) for name, level in zip(names, levels)]
    epochs = F.explode(F.sequence(F.lit(0), (uses - 1).cast("int"))).alias("epoch")
    return chosen.where(uses > 0).select("row.*", *named, "n_tokens", epochs)
