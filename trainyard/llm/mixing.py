"""Mixing sources to target weights, with a token budget that flows down a tree.

The tree has one level for each way of grouping, such as domain, language and source. Only sizes
and ids are ever sorted; the documents themselves just meet one row of the plan for their leaf.
Everything is computed with built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from trainyard.llm.texts import column
from trainyard.operators.joins import join_lookup
from trainyard.scratch import materialize, materialize_with_totals


@dataclass(frozen=True)
class Level:
    """Splits a budget by the values of a column, in proportion to their ``weights``.

    Values that are not listed, and null, weigh ``default``. A weight of 0 leaves a branch out.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, value: Column) -> Column:
        pairs = [
            lit(part)
            for name, weight in self.weights.items()
            for part in (name, weight)
        ]
        listed = try_element_at(create_map(*pairs).cast("map<string,double>"), value)
        return coalesce(listed, lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """What to draw: ``total_tokens``, or else ``share`` times the tokens of the corpus.

    No document is used more than ``max_epochs`` times, rounded up.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.total_tokens or 0, self.share, self.max_epochs) < 0
        ):
            raise ValueError(
                "a mixture needs a level, and no negative budget or epochs"
            )


def word_count(text: Column | str) -> Column:
    """The words between ASCII white space, as a stand-in for tokens. A null text has none."""
    return regexp_count(coalesce(text, lit("")), lit(r"\S+")).cast("long")


def plan_budgets(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """One row per leaf: its values, ``documents``, available ``tokens`` and token ``budget``."""
    leaves = _allocate_leaf_budgets(
        docs.select(*_leaf_keys(mixture), _sizes(tokens)), mixture
    )
    keys = zip(_key_names(mixture), mixture.levels)
    named = [col(key).alias(level.column) for key, level in keys]
    return leaves.select(*named, "documents", "tokens", "budget")


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    tokens: Column | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """The rows of ``docs``, once for each time that they are drawn, with that ``epoch`` from 0.

    Each node shares its budget among its children by weight. What a child cannot supply goes to its
    siblings, and reaches other branches only when all of them are exhausted too. A leaf then reads
    its documents epoch after epoch, each in its own seeded order, and stops with the document that
    reaches its budget. If the corpus is too small, all of it is used ``max_epochs`` times.

    ``tokens`` gives a row's size, by default the words of ``text``; null and negative sizes count
    as 0. Null is a value of a level like any other. Rows of a leaf that share an id, null too, are
    drawn together, and other ties go by id or name. A column named ``epoch`` is replaced, and all
    others are kept. A table or leaf without tokens gives no rows. Partitioning changes nothing.
    """
    keys = _key_names(mixture)
    document = column(id_col).alias("id")
    sizes = materialize(docs.select(*_leaf_keys(mixture), document, _sizes(tokens)))
    leaves = _allocate_leaf_budgets(sizes, mixture).filter(col("budget") > 0)
    rest = col("budget") % col("tokens")
    leaves = materialize(
        leaves.select(
            *keys, "documents", expr("budget div tokens as epochs"), rest.alias("rest")
        )
    )
    plan = join_lookup(leaves, _find_sampling_cutoffs(sizes, leaves, mixture), keys)
    rows = docs.select(*_leaf_keys(mixture), document, struct("*").alias("row"))
    rows = join_lookup(rows, plan, keys)
    in_prefix = coalesce(_turn(mixture.seed) <= col("last"), lit(False))
    copies = col("epochs") + in_prefix.cast("long")
    epochs = when(copies > 0, sequence(lit(0), copies.cast("int") - 1))
    drawn = rows.select("row", explode(epochs).alias("epoch"))
    carried = [
        col("row")[name].alias(name) for name in docs.columns if name.lower() != "epoch"
    ]
    return drawn.select(*carried, "epoch")


def _key_names(mixture: Mixture) -> list[str]:
    return [f"level_{depth}" for depth in range(len(mixture.levels))]


def _leaf_keys(mixture: Mixture) -> list[Column]:
    keys = zip(_key_names(mixture), mixture.levels)
    return [column(level.column).cast("string").alias(key) for key, level in keys]


def _sizes(tokens: Column | None) -> Column:
    size = word_count("text") if tokens is None else tokens.cast("long")
    return greatest(size, lit(0)).alias("tokens")


def _allocate_leaf_budgets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Sum what each subtree can supply, then hand the budget down level by level."""
    keys = _key_names(mixture)
    weights = [level.weight(col(key)) for key, level in zip(keys, mixture.levels)]
    sums = count("*").alias("documents"), F.sum("tokens").alias("tokens")
    supply = floor(col("tokens") * mixture.max_epochs)
    leaves = sizes.groupBy(*keys).agg(*sums)
    leaves = leaves.withColumn(
        "supply", supply * (array_min(array(*weights)) > 0).cast("long")
    )
    leaves, corpus = materialize_with_totals(leaves, tokens=F.sum("tokens"))
    total = mixture.total_tokens
    if total is None:
        total = round(mixture.share * (corpus["tokens"] or 0))
    nodes = None
    for depth, weight in enumerate(weights):
        parent, path = keys[:depth], keys[: depth + 1]
        totals = [F.sum(name).alias(name) for name in ("documents", "tokens", "supply")]
        children = leaves.groupBy(*path).agg(*totals).withColumn("weight", weight)
        if nodes is None:
            children = children.withColumn("shared", lit(total).cast("long"))
        else:
            budgets = nodes.select(*parent, col("budget").alias("shared"))
            children = join_lookup(children, budgets, parent)
        nodes = _allocate_sibling_budgets(children, parent, path[-1])
    return nodes


def _allocate_sibling_budgets(
    children: DataFrame, parent: Sequence[str], name: str
) -> DataFrame:
    """Give each child ``min(supply, rate * weight)``, at the rate that uses up what is ``shared``.

    In the order in which children run out, each one proposes the rate that would hold if exactly
    those before it did. The true rate is the greatest. Odd tokens go to the largest remainders.
    """
    supply, weight = col("supply"), col("weight")
    siblings = Window.partitionBy(*parent, "shared")
    by_exhaustion = siblings.orderBy(try_divide(supply, weight), name)
    exhausted = F.sum(supply).over(by_exhaustion) - supply
    in_reverse = siblings.orderBy(try_divide(supply, weight).desc(), desc(name))
    proposed = try_divide(col("shared") - exhausted, F.sum(weight).over(in_reverse))
    children = children.withColumn("rate", proposed)
    children = children.withColumn(
        "exact", least(supply, F.max("rate").over(siblings) * weight)
    )
    whole = floor("exact")
    odd_tokens = col("shared") - F.sum(whole).over(siblings)
    place = row_number().over(
        siblings.orderBy(whole >= supply, whole - col("exact"), name)
    )
    rounded = whole + (place <= odd_tokens).cast("long")
    return children.withColumn("budget", least(supply, rounded))


def _turn(seed: int) -> Column:
    """A row's place in the order of its leaf's last, incomplete epoch."""
    return struct(xxhash64(lit(seed), "epochs", "id").alias("draw"), "id")


def _find_sampling_cutoffs(
    sizes: DataFrame, leaves: DataFrame, mixture: Mixture
) -> DataFrame:
    """The turn with which each leaf reaches the ``rest`` of its budget.

    A leaf of n rows is cut into sqrt(n) ranges of draws. Running sums over the ranges find the one
    in which the budget ends, and only that one is sorted, so no window holds a whole leaf.
    """
    keys = _key_names(mixture)
    rows = join_lookup(sizes, leaves, keys).filter(col("rest") > 0)
    rows = rows.withColumn("last", _turn(mixture.seed))
    rows = rows.withColumn(
        "range", floor(col("last.draw") / 2.0**64 * sqrt("documents"))
    )

    def where_rest_ends(parts: DataFrame, order: str) -> DataFrame:
        parts = parts.groupBy(*keys, order, "rest").agg(F.sum("tokens").alias("tokens"))
        before = F.sum("tokens").over(Window.partitionBy(*keys).orderBy(order)) - col(
            "tokens"
        )
        parts = parts.withColumn("missing", col("rest") - before)
        return parts.filter(col("missing").between(1, col("tokens"))).drop(
            "rest", "tokens"
        )

    final = join_lookup(rows, where_rest_ends(rows, "range"), [*keys, "range"]).dropna(
        subset="missing"
    )
    return where_rest_ends(final.withColumn("rest", col("missing")), "last").drop(
        "missing"
    )
