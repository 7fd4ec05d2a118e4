"""Sample a corpus to match target token weights by source, language and topic simultaneously.

Spark sums the tokens in each cell (combination of values). Iterative proportional fitting, or
raking (Deming and Stephan, 1940), then adjusts the cell weights until every margin is met.
Documents are sampled without replacement, using their cell's weight as the probability.

Weights, targets and cells are DataFrames, so columns may have any cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmill.functions.ids import temp_column_name
from deckmill.llm.expressions import draw
from deckmill.operators.joins import skew_join
from deckmill.sources.files import Scratch, materialize

TOLERANCE = 1e-9
# Cap the raking iterations, since conflicting margins may never converge.
MAX_ITERATIONS = 2000
# Rake up to this many cells on the driver to avoid Spark jobs per iteration; distribute above it.
MAX_LOCAL_CELLS = 200_000

# Catch-all level for values not listed in a margin.
_OTHER_LEVEL = "*"


@dataclass(frozen=True)
class Margin:
    """Relative target weights for the values of one column, compared as strings.

    The key None matches nulls. Unlisted values share the weight `others` in proportion to their
    token counts, so they are excluded if it is zero. `weights` may also be a DataFrame with one row
    per `value` and its `weight`; values missing from it are excluded.
    """

    column: str
    weights: Mapping[str | None, float] | DataFrame
    others: float = 0.0

    def __post_init__(self) -> None:
        if isinstance(self.weights, DataFrame):
            if self.others:
                raise ValueError(
                    f"a table of weights for {self.column} leaves none to others"
                )
        elif not all(
            0 <= weight < np.inf for weight in [self.others, *self.weights.values()]
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    @classmethod
    def tempered(
        cls, docs: DataFrame, column: str, exponent: float, named: int | None = None
    ) -> Margin:
        """Weight each value by its total `n_tokens` ** `exponent`: 0 is uniform, 1 proportional.

        If `named` is set, only that many top values get their own weight and the rest are pooled.
        """
        totals = (
            docs.groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.sum(_token_count()).alias("tokens"))
            .filter("tokens > 0")
            .withColumn("weight", F.pow("tokens", exponent))
        )
        if named is None:
            return cls(column, totals.select("value", "weight"))
        top_rows = totals.orderBy(F.desc("tokens"), "value").take(named)
        weights = {row.value: row.weight for row in top_rows}
        other_totals = totals.filter(cls("value", weights).level() == _OTHER_LEVEL)
        return cls(column, weights, other_totals.agg(F.sum("weight")).first()[0] or 0.0)

    def level(self) -> Column:
        """Return each row's level key: `=<value>`, empty for null, or `*` for unlisted values."""
        key = _level_key(self.column)
        if isinstance(self.weights, DataFrame):
            return key
        return F.when(key.isin(list(self._named())), key).otherwise(_OTHER_LEVEL)

    def levels(self, spark: SparkSession) -> DataFrame:
        """Return a (`level`, `weight`) row for each level with a positive weight."""
        if isinstance(self.weights, DataFrame):
            weights_df = self.weights.select(
                _level_key("value"), F.col("weight").cast("double")
            )
        else:
            weights = self._named() | {_OTHER_LEVEL: self.others}
            columns = {
                "level": list(weights),
                "weight": np.array(list(weights.values()), float),
            }
            weights_df = spark.createDataFrame(pa.table(columns))
        return weights_df.toDF("level", "weight").filter("weight > 0")

    def _named(self) -> dict[str, float]:
        return {
            "" if value is None else f"={value}": w for value, w in self.weights.items()
        }


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities for each cell (a combination of one level per margin).

    `targets` and `expected` each return one DataFrame of `tokens` by `level` per margin. They
    differ only when no sample can satisfy all margins; the first margin then takes priority.
    """

    margins: Sequence[Margin]
    cells: DataFrame

    @property
    def targets(self) -> list[DataFrame]:
        return [
            self._by_level(i, F.max(f"target_{i}")) for i in range(len(self.margins))
        ]

    @property
    def expected(self) -> list[DataFrame]:
        tokens = F.expr("sum(tokens * probability)")
        return [self._by_level(i, tokens) for i in range(len(self.margins))]

    def draw(
        self,
        docs: DataFrame,
        id_cols: Sequence[str] = ("doc_id", "text"),
        seed: int = 0,
    ) -> DataFrame:
        """Add each row's sampling `probability` and a `sampled` flag.

        The random draw depends only on `seed` and `id_cols`, even if null, so duplicate rows get
        the same result. Rows in cells not seen during fitting have probability 0. Rows are shuffled
        only if the cell table is too large to broadcast.
        """
        cell_key = temp_column_name()
        prob_col = temp_column_name()
        levels = F.array(*(f"level_{i}" for i in range(len(self.margins))))
        cell_probs = self.cells.select(levels, "probability").toDF(cell_key, prob_col)
        probability = F.coalesce(prob_col, F.lit(0.0))
        sampled = draw(seed, *id_cols) < probability
        return (
            docs.withColumn(
                cell_key, F.array(*(margin.level() for margin in self.margins))
            )
            .join(cell_probs, cell_key, "left")
            .withColumns({"probability": probability, "sampled": sampled})
            .drop(cell_key, prob_col)
        )

    def _by_level(self, margin_idx: int, tokens: Column) -> DataFrame:
        return (
            self.cells.groupBy(f"level_{margin_idx}")
            .agg(tokens)
            .toDF("level", "tokens")
        )


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    local_cells: int = MAX_LOCAL_CELLS,
) -> Mixture:
    """Fit sampling probabilities that select `token_share` of the total `n_tokens`.

    `docs` may be pre-aggregated by the margin columns. A value with too few tokens for its weight
    is fully sampled, and the shortfall is redistributed to the others by weight. Null and negative
    token counts are treated as 0, and rows are not deduplicated. Empty input gives an empty mixture
    that samples nothing. `local_cells` selects local or distributed raking; the result is the same.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "a mixture needs a margin, and a share of the tokens from above 0 to 1"
        )
    spark = docs.sparkSession
    keys = [f"level_{i}" for i in range(len(margins))]
    with Scratch(spark, "cells") as scratch:
        counts = docs.select(
            *(margin.level() for margin in margins), _token_count()
        ).toDF(*keys, "own")
        cells = scratch.hold(
            counts.groupBy(keys).agg(F.expr("double(sum(own)) AS tokens"))
        )
        n_cells, n_tokens = cells.selectExpr(
            "count(*)", "coalesce(sum(tokens), 0)"
        ).first()

        for i, (key, margin) in enumerate(zip(keys, margins)):
            cells = skew_join(
                cells, margin.levels(spark).toDF(key, f"weight_{i}"), [key]
            )
        eligible_cells = scratch.hold(cells)

        cells = eligible_cells.select(*keys, "tokens")
        for i, key in enumerate(keys):
            levels = eligible_cells.groupBy(key).agg(
                F.max(f"weight_{i}"), F.sum("tokens")
            )
            levels = scratch.hold(levels.toDF("level", "weight", "available"))
            targets = _allocate_budget(token_share * n_tokens, levels).toDF(
                key, f"target_{i}", f"whole_{i}"
            )
            cells = skew_join(cells, targets, [key])

        rake = _rake_in_memory if n_cells <= local_cells else _rake_distributed
        return Mixture(margins, rake(cells, len(margins)))


def _token_count() -> Column:
    return F.greatest("n_tokens", F.lit(0))


def _level_key(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _allocate_budget(budget: float, levels: DataFrame) -> DataFrame:
    """Allocate a token budget in proportion to weight, capped at each level's available tokens.

    Return each level, its target, and whether it is saturated (all of its tokens are allocated).
    """
    available = F.col("available")
    weight = F.col("weight")
    rate, prev_n_saturated = 0.0, None
    while True:
        is_saturated = available <= rate * weight
        n_saturated, allocated, remaining_weight = levels.select(
            F.count_if(is_saturated),
            F.sum(F.when(is_saturated, available).otherwise(0.0)),
            F.sum(F.when(~is_saturated, weight)),
        ).first()
        if n_saturated == prev_n_saturated or not remaining_weight:
            target = F.least(available, rate * weight)
            return levels.select("level", target, is_saturated & (available > 0))
        if not np.isfinite(remaining_weight):
            raise ValueError("the weights of a margin must be finite")
        rate = max(rate, (budget - allocated) / remaining_weight)
        prev_n_saturated = n_saturated


def _rake_in_memory(cells: DataFrame, n_margins: int) -> DataFrame:
    """Add `probability` by scaling the cell weights to each margin in turn until convergence.

    Weights above 1 count as 1. Weights in a saturated level are raised to 1 directly, because
    scaling would only approach it asymptotically.
    """
    table = cells.toArrow().sort_by(
        [(f"level_{i}", "ascending") for i in range(n_margins)]
    )
    margins = [
        (
            table[f"level_{i}"].combine_chunks().dictionary_encode().indices.to_numpy(),
            table[f"target_{i}"].to_numpy(),
            table[f"whole_{i}"].to_numpy(),
        )
        for i in reversed(range(n_margins))
    ]
    tokens = table["tokens"].to_numpy()
    weights = np.ones(len(table))
    for _ in range(MAX_ITERATIONS):
        previous = weights
        for levels, target, is_saturated in margins:
            expected = np.bincount(levels, tokens * np.minimum(weights, 1))[levels]
            factors = np.divide(
                target, expected, out=np.ones(len(table)), where=expected > 0
            )
            scaled = np.minimum(weights * factors, 1 / TOLERANCE)
            weights = np.where(is_saturated, np.maximum(weights, 1), scaled)
        if (
            np.abs(weights - previous) <= TOLERANCE * np.maximum(previous, TOLERANCE)
        ).all():
            break
    table = table.append_column("probability", pa.array(np.minimum(weights, 1)))
    return materialize(cells.sparkSession.createDataFrame(table).coalesce(1), "mixture")


def _rake_distributed(cells: DataFrame, n_margins: int) -> DataFrame:
    """Run the `_rake_in_memory` algorithm in Spark, keeping only the latest intermediate table."""
    cells = cells.withColumn("weight", F.lit(1.0))
    not_converged = (
        f"abs(weight - earlier) > {TOLERANCE}D * greatest(earlier, {TOLERANCE}D)"
    )
    with ExitStack() as stack:
        for _ in range(MAX_ITERATIONS):
            cells = cells.withColumn("earlier", F.col("weight"))
            for i in reversed(range(n_margins)):
                with stack.pop_all():
                    scratch = stack.enter_context(Scratch(cells.sparkSession, "raking"))
                    cells = scratch.hold(_scale_to_margin(cells, i))
            if cells.filter(not_converged).isEmpty():
                break
        raked = cells.withColumn("probability", F.least("weight", F.lit(1.0)))
        return materialize(raked.drop("weight", "earlier"), "mixture")


def _scale_to_margin(cells: DataFrame, margin_idx: int) -> DataFrame:
    key = f"level_{margin_idx}"
    expected = cells.groupBy(key).agg(
        F.expr("sum(tokens * least(weight, 1)) AS reached")
    )
    scaled = f"least(weight * if(reached > 0, target_{margin_idx} / reached, 1), {1 / TOLERANCE}D)"
    weight = F.expr(f"if(whole_{margin_idx}, greatest(weight, 1), {scaled})")
    return (
        skew_join(cells, expected, [key]).withColumn("weight", weight).drop("reached")
    )
