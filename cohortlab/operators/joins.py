"""Join operators: interval joins on event dates and checked lookup joins.

Registry events (operations, radiotherapy series) are child rows of a tumour
and are always reduced to one row per tumour before they meet the wide cohort.
Lookups (district attributes, deprivation) are checked for repeated keys so a
join can never multiply patients, and are broadcast only after their row count
has been checked against a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def events_in_window(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor: str,
    at: str,
    lo: int,
    hi: int,
    days: str = "days",
) -> DataFrame:
    """Equi-join events to their anchor row and keep ``lo <= at - anchor <= hi`` days.

    A null date on either side drops the event.  The day predicate is applied
    right after the equi-join, inside the same generated code.
    """
    joined = anchors.join(events.filter(F.col(at).isNotNull()), key, "inner")
    d = F.datediff(F.col(at), F.col(anchor))
    return joined.withColumn(days, d).filter(F.col(days).between(lo, hi))


def first_event_in_window(
    cohort: DataFrame,
    events: DataFrame,
    key: str,
    anchor: str,
    at: str,
    lo: int | Column,
    hi: int | Column,
    day_col: str,
    flag_col: str | None = None,
) -> DataFrame:
    """Forward as-of join: the first event day within the window, kept for every cohort row.

    Events are first reduced to the distinct dates of each key, which the
    calendar bounds, with map-side partial aggregation: a key that holds a
    large share of all events reaches the shuffle as one small row per task.
    The cohort is then joined once; its rows without an event in the window
    get a null day and flag 0.
    """
    dates = events.filter(F.col(at).isNotNull()).groupBy(key).agg(F.collect_set(at).alias("_dates"))
    days = F.transform("_dates", lambda d: F.datediff(d, F.col(anchor)))
    first = F.array_min(F.filter(days, lambda d: d.between(lo, hi)))
    out = cohort.join(dates, key, "left").withColumn(day_col, first).drop("_dates")
    if flag_col is not None:
        out = out.withColumn(flag_col, F.when(F.col(day_col).isNotNull(), 1).otherwise(0))
    return out


def require_unique_keys(dim: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Pass ``dim`` through, failing the job if any key occurs on more than one row.

    The check is part of the plan (a filter that raises), so it runs wherever
    the lookup is used and needs no separate pass.  Null keys are never
    joined and are not checked.
    """
    w = Window.partitionBy(*keys)
    label = F.concat_ws(", ", *[F.col(k).cast("string") for k in keys])
    ok = F.when(
        F.col("_key_rows") > 1,
        F.raise_error(F.concat(F.lit(f"repeated key in lookup '{name}': "), label)),
    ).otherwise(F.lit(True))
    has_null = None
    for k in keys:
        c = F.col(k).isNull()
        has_null = c if has_null is None else (has_null | c)
    return (
        dim.withColumn("_key_rows", F.count(F.lit(1)).over(w))
        .filter(has_null | ok)
        .drop("_key_rows")
    )


def bounded_broadcast(dim: DataFrame, bound_rows: int, max_rows: int) -> DataFrame:
    """Mark ``dim`` for broadcast when its proven row bound is at most ``max_rows``.

    ``bound_rows`` is an upper bound on the rows of ``dim`` known before the
    join runs, typically the row count of the source lookup file (a filtered,
    deduplicated or first-per-key lookup never has more rows than its source;
    Parquet answers that count from file metadata).  Beyond the bound no hint
    is given and the planner falls back to a shuffle join, which adaptive
    execution may still turn into a broadcast once real sizes are known.
    """
    return F.broadcast(dim) if bound_rows <= max_rows else dim


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str] | Column,
    bound_rows: int,
    max_rows: int,
    how: str = "left",
) -> DataFrame:
    """Left-join a lookup whose keys are unique, broadcasting it when its size bound allows."""
    return df.join(bounded_broadcast(dim, bound_rows, max_rows), on, how)
