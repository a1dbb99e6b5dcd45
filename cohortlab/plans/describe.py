"""Descriptive statistics of the analytic cohort by radiotherapy receipt.

Every summary starts from one long table of ``(group, variable, value)``
rows made with ``unpivot``, so a single aggregation covers all variables.
Each row is counted in its own group and in ``Overall`` by exploding a
two-element array rather than scanning the cohort twice.  Exact quantiles use
``percentile``, whose buffer holds one entry per distinct value: the numeric
variables here are day counts, whole years and district-level rates, so the
buffer stays small however many patients there are.

Only the categorical SMD needs matrix algebra; it runs per variable in
``applyInPandas`` on the handful of level proportions of that variable.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .model import FACTOR_LEVELS

# Task code of this module (pandas functions run on executors) is shipped by
# value, so executors need NumPy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUPS = ("0", "1", "Overall")

CATEGORICAL_VARIABLES = (
    "diagnosis_year", "deceased", "age_group", "stage", "histology", "grade", "nodes",
    "sequence", "ses_group", "centre", "east",
)
MEDIAN_VARIABLES = ("bcs_day", "age_rounded", "fu_days", "mastectomy_rate", "mortality_female")
MEAN_VARIABLES = ("rt",)
CONTINUOUS_VARIABLES = MEAN_VARIABLES + MEDIAN_VARIABLES

# Rows of the baseline table in order, with how each variable is summarised:
# 'cat' counts and percentages, 'median' median [q1, q3], 'mean' mean (sd).
BASELINE_ROWS = (
    ("diagnosis_year", "cat"), ("deceased", "cat"), ("bcs_day", "median"),
    ("age_rounded", "median"), ("age_group", "cat"), ("stage", "cat"), ("histology", "cat"),
    ("grade", "cat"), ("nodes", "cat"), ("sequence", "cat"), ("rt", "mean"),
    ("ses_group", "cat"), ("fu_days", "median"), ("centre", "cat"), ("east", "cat"),
    ("mastectomy_rate", "median"), ("mortality_female", "median"),
)


def _long(df: DataFrame, by: str, variables: Sequence[str], value_type: str) -> DataFrame:
    cols = [F.col(v).cast(value_type).alias(v) for v in variables]
    return df.select(F.col(by).cast("string").alias("_g"), *cols).unpivot(
        ["_g"], list(variables), "variable", "value"
    )


def _with_overall(long: DataFrame) -> DataFrame:
    """Each row once in its own group and once in ``Overall``."""
    return long.withColumn("grp", F.explode(F.array(F.col("_g"), F.lit("Overall")))).drop("_g")


def level_counts(df: DataFrame, by: str, variables: Sequence[str]) -> DataFrame:
    """Rows per (variable, level) in group 0, group 1 and overall; null is a level.

    One aggregation with conditional counts: a level absent from a group
    gets a 0 instead of a missing row.
    """
    long = _long(df, by, variables, "string").withColumnRenamed("value", "level")
    return long.groupBy("variable", "level").agg(
        F.count_if(F.col("_g") == "0").alias("n0"),
        F.count_if(F.col("_g") == "1").alias("n1"),
        F.count(F.lit(1)).alias("n"),
    )


def categorical_summary(df: DataFrame, by: str = "rt", variables: Sequence[str] = CATEGORICAL_VARIABLES) -> DataFrame:
    """Count and column percentage per (variable, level, group)."""
    return _percentages(level_counts(df, by, variables))


def _percentages(counts: DataFrame) -> DataFrame:
    """Level counts of ``level_counts`` as (variable, level, grp, count, percent) rows."""
    stacked = counts.select(
        "variable",
        "level",
        F.explode(
            F.array(
                F.struct(F.lit("0").alias("grp"), F.col("n0").alias("count")),
                F.struct(F.lit("1").alias("grp"), F.col("n1").alias("count")),
                F.struct(F.lit("Overall").alias("grp"), F.col("n").alias("count")),
            )
        ).alias("s"),
    ).select("variable", "level", "s.grp", "s.count")
    total = F.sum("count").over(Window.partitionBy("variable", "grp"))
    return stacked.withColumn("percent", F.try_divide(F.col("count") * F.lit(100.0), total)).select(
        "variable", "level", "grp", F.col("count").cast("bigint").alias("count"), "percent"
    )


def median_summary(df: DataFrame, by: str = "rt", variables: Sequence[str] = MEDIAN_VARIABLES) -> DataFrame:
    """Non-null count, median and quartiles per (variable, group); exact, linear interpolation."""
    rows = _grid(df, variable=variables, grp=GROUPS).join(numeric_summary(df, by, variables), ["variable", "grp"], "left")
    return rows.select("variable", "grp", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "median", "q1", "q3")


def _grid(df: DataFrame, **values: Sequence[str]) -> DataFrame:
    """One row per combination of the given values, so that an empty group keeps its row."""
    grid = df.sparkSession.range(1)
    for name, options in values.items():
        grid = grid.withColumn(name, F.explode(F.array(*[F.lit(v) for v in options])))
    return grid.drop("id")


def smd_continuous(df: DataFrame, by: str = "rt", variables: Sequence[str] = CONTINUOUS_VARIABLES) -> DataFrame:
    """Means, sample SDs and the standardized mean difference between groups 1 and 0."""
    long = _long(df, by, variables, "double")
    v0 = F.when(F.col("_g") == "0", F.col("value"))
    v1 = F.when(F.col("_g") == "1", F.col("value"))
    out = long.groupBy("variable").agg(
        F.avg(v0).alias("mean0"), F.stddev_samp(v0).alias("sd0"),
        F.avg(v1).alias("mean1"), F.stddev_samp(v1).alias("sd1"),
    )
    out = _grid(df, variable=variables).join(out, "variable", "left")
    return out.withColumn("smd", _continuous_smd()).select("variable", "mean0", "sd0", "mean1", "sd1", "smd")


def _continuous_smd() -> Column:
    """``|mean1 - mean0| / sqrt((sd1^2 + sd0^2) / 2)``; null when the denominator is 0 or null."""
    denom = F.sqrt((F.col("sd1") * F.col("sd1") + F.col("sd0") * F.col("sd0")) / F.lit(2.0))
    return F.when(denom > 0, F.abs(F.col("mean1") - F.col("mean0")) / denom)


def numeric_summary(df: DataFrame, by: str, variables: Sequence[str]) -> DataFrame:
    """Per (variable, grp): non-null count, median, quartiles, mean and sample SD.

    One aggregation over one long table gives everything the numeric rows
    of the baseline table need, the SMD included (from the moments of
    groups 0 and 1).  Quantiles are exact: ``percentile`` interpolates
    linearly at position ``1 + (n - 1) p`` of the sorted non-null values.
    """
    long = _with_overall(_long(df, by, variables, "double"))
    q = F.percentile(F.col("value"), [0.5, 0.25, 0.75])
    return (
        long.groupBy("variable", "grp")
        .agg(
            F.count("value").alias("n"), q.alias("_q"),
            F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        )
        .select(
            "variable", "grp", "n",
            F.col("_q")[0].alias("median"), F.col("_q")[1].alias("q1"), F.col("_q")[2].alias("q3"),
            "mean", "sd",
        )
    )


def categorical_smd_value(p1: np.ndarray, p0: np.ndarray) -> float | None:
    """SMD of a multi-level variable from its level proportions in the two groups.

    ``sqrt(d' S+ d)`` on all levels but the first, where ``d = p1 - p0`` and
    ``S`` averages the multinomial covariances of the two groups.
    """
    if len(p1) < 2:
        return None
    a, b = p1[1:], p0[1:]
    d = a - b
    s = (np.diag(a) - np.outer(a, a) + np.diag(b) - np.outer(b, b)) / 2.0
    value = float(d @ np.linalg.pinv(s) @ d)
    return float(np.sqrt(max(value, 0.0)))


_SMD_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("levels", T.IntegerType()),
        T.StructField("smd", T.DoubleType()),
    ]
)


def _smd_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.assign(_key=pdf["level"].fillna("￿")).sort_values("_key")
    n0, n1 = pdf["n0"].to_numpy(float), pdf["n1"].to_numpy(float)
    smd = None
    if n0.sum() > 0 and n1.sum() > 0:
        smd = categorical_smd_value(n1 / n1.sum(), n0 / n0.sum())
    return pd.DataFrame({"variable": [pdf["variable"].iloc[0]], "levels": [len(pdf)], "smd": [smd]})


def smd_categorical(df: DataFrame, by: str = "rt", variables: Sequence[str] = CATEGORICAL_VARIABLES) -> DataFrame:
    """Standardized mean difference of each categorical variable (null with one level)."""
    return _categorical_smd(level_counts(df, by, variables))


def _categorical_smd(counts: DataFrame) -> DataFrame:
    """(variable, levels, smd) from the level counts of ``level_counts``."""
    return counts.groupBy("variable").applyInPandas(_smd_group, _SMD_SCHEMA)


def _level_order(variable: str):
    """Declared level order of a model factor, else None (text order)."""
    return FACTOR_LEVELS.get(variable)


def baseline_table(df: DataFrame, by: str = "rt", with_order: bool = False) -> DataFrame:
    """Baseline characteristics by radiotherapy receipt, one formatted row per line.

    Columns ``variable``, ``Overall``, ``0``, ``1``, ``SMD``.  The first row
    holds the group sizes.  Categorical variables show ``count (percent)``
    per level, a two-level variable only its second level; medians show
    ``median [q1, q3]`` and ``rt`` shows ``mean (sd)``.  Percentages have one
    decimal, numeric summaries two and SMDs three.  ``with_order`` adds the
    columns ``_row`` and ``_sub`` that the lines are ordered by.
    """
    cat_vars = [v for v, kind in BASELINE_ROWS if kind == "cat"]
    med_vars = [v for v, kind in BASELINE_ROWS if kind == "median"]
    mean_vars = [v for v, kind in BASELINE_ROWS if kind == "mean"]
    row_index = {v: i for i, (v, _) in enumerate(BASELINE_ROWS)}

    def idx(col: str):
        expr = None
        for v, i in row_index.items():
            expr = F.when(F.col(col) == v, F.lit(i)) if expr is None else expr.when(F.col(col) == v, F.lit(i))
        return expr

    def declared_rank():
        expr = F.lit(0)
        for v in cat_vars:
            levels = _level_order(v)
            if levels:
                pos = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col("level"))
                expr = F.when(F.col("variable") == v, pos).otherwise(expr)
        return expr

    # Categorical rows.  The level counts are aggregated once; percentages,
    # the number of levels and the SMD of each variable all derive from them.
    counts = level_counts(df, by, cat_vars)
    cats = _percentages(counts)
    var_info = _categorical_smd(counts).select("variable", F.col("levels").alias("_nlev"), "smd")
    cell = F.format_string("%d (%.1f)", F.col("count"), F.col("percent"))
    cat_cells = (
        cats.withColumn("cell", cell)
        .groupBy("variable", "level")
        .pivot("grp", list(GROUPS))
        .agg(F.first("cell"))
        .join(var_info, "variable", "left")
        .withColumn("_rank", declared_rank())
        .withColumn(
            "_pos",
            F.row_number().over(
                Window.partitionBy("variable").orderBy(
                    F.col("level").isNull(), F.col("_rank"), F.col("level")
                )
            ),
        )
        .filter((F.col("_nlev") != 2) | (F.col("_pos") == 2))
        .select(
            F.when(F.col("_nlev") == 2, F.concat(F.col("variable"), F.lit(" = "), F.coalesce(F.col("level"), F.lit("NA")), F.lit(" (%)")))
            .otherwise(F.concat(F.lit("   "), F.coalesce(F.col("level"), F.lit("NA"))))
            .alias("label"),
            idx("variable").alias("_row"),
            F.col("_pos").alias("_sub"),
            *[F.col(g).alias(g) for g in GROUPS],
            F.when(F.col("_nlev") == 2, F.col("smd")).alias("smd"),
        )
    )
    # Header rows of categorical variables with more than two levels carry the SMD.
    headers = var_info.filter(F.col("_nlev") != 2).select(
        F.concat(F.col("variable"), F.lit(" (%)")).alias("label"),
        idx("variable").alias("_row"),
        F.lit(0).alias("_sub"),
        *[F.lit("").alias(g) for g in GROUPS],
        "smd",
    )
    # Numeric rows: one aggregation gives each group's cell and the SMD.
    stats = numeric_summary(df, by, med_vars + mean_vars).withColumn(
        "cell",
        F.when(F.col("variable").isin(*mean_vars), F.format_string("%.2f (%.2f)", F.col("mean"), F.col("sd")))
        .otherwise(F.format_string("%.2f [%.2f, %.2f]", F.col("median"), F.col("q1"), F.col("q3"))),
    )

    def in_group(g: str, c: str) -> Column:
        return F.max(F.when(F.col("grp") == g, F.col(c)))

    numeric = (
        stats.groupBy("variable")
        .agg(
            *[in_group(g, "cell").alias(g) for g in GROUPS],
            in_group("0", "mean").alias("mean0"), in_group("0", "sd").alias("sd0"),
            in_group("1", "mean").alias("mean1"), in_group("1", "sd").alias("sd1"),
        )
        .withColumn("smd", _continuous_smd())
        .select(
            F.concat(
                F.col("variable"),
                F.when(F.col("variable").isin(*mean_vars), F.lit(" (mean (SD))")).otherwise(F.lit(" (median [IQR])")),
            ).alias("label"),
            idx("variable").alias("_row"),
            F.lit(0).alias("_sub"),
            *[F.col(g).alias(g) for g in GROUPS],
            "smd",
        )
    )
    sizes = df.agg(
        F.count(F.lit(1)).cast("string").alias("Overall"),
        F.count_if(F.col(by).cast("string") == "0").cast("string").alias("0"),
        F.count_if(F.col(by).cast("string") == "1").cast("string").alias("1"),
    ).select(
        F.lit("n").alias("label"), F.lit(-1).alias("_row"), F.lit(0).alias("_sub"),
        *[F.col(g) for g in GROUPS], F.lit(None).cast("double").alias("smd"),
    )
    rows = sizes.unionByName(headers).unionByName(cat_cells).unionByName(numeric)
    return rows.orderBy("_row", "_sub").select(
        F.col("label").alias("variable"),
        *[F.col(g) for g in ("Overall", "0", "1")],
        F.when(F.col("smd").isNotNull(), F.format_string("%.3f", F.col("smd"))).alias("SMD"),
        *(["_row", "_sub"] if with_order else []),
    )
