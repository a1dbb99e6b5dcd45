"""Grouping operators: top-1 per group, per-group rates and quartile fences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under ``order`` (a deterministic total order).

    Written as ``row_number() == 1`` so that Catalyst plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task keeps only its
    local first row per key, so a key holding a large share of the rows does
    not ship all of them to one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def group_rates(
    df: DataFrame,
    key: str,
    outcome: str,
    min_n: int,
    cases: str = "cases",
    treated: str = "treated",
    share: str = "share",
) -> DataFrame:
    """Cases, outcome count and share per group, for groups with at least ``min_n`` cases.

    Rows with a null key are left out.  The aggregation is partial on the map
    side, so the shuffle carries one row per key and map task.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(cases), F.sum(outcome).cast("bigint").alias(treated))
        .filter(F.col(cases) >= min_n)
        .withColumn(share, ratio(F.col(treated), F.col(cases)))
    )


def quartile_fences(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Exact quartiles (linear interpolation, position 1 + (n-1)p), IQR and Tukey fences.

    One row, all null for an empty input.  ``percentile`` keeps a map of
    distinct values to counts, so its memory grows with the number of distinct
    values (here one per district), not with the rows.
    """
    q = F.percentile(F.col(col).cast("double"), [0.25, 0.75])
    return (
        df.agg(q.alias("_q"))
        .select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower_fence", F.col("q1") - F.lit(k) * F.col("iqr"))
        .withColumn("upper_fence", F.col("q3") + F.lit(k) * F.col("iqr"))
    )
