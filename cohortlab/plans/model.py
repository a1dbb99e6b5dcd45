"""Poisson rate model of radiotherapy receipt with district-clustered standard errors.

The cohort is first collapsed into strata (district, year and the model
factors), which turns millions of patients into at most a few hundred
thousand rows with a size ``n`` and a treated count.  The fit runs on the
strata:

* the design columns are 0/1 indicators against declared reference levels
  plus three linear terms, built as Spark column expressions;
* terms aliased with earlier ones are found from ``X'X`` (one aggregation)
  and dropped;
* coefficients come from MLlib's ``GeneralizedLinearRegression`` (Poisson,
  log link, offset ``log n``), which runs iteratively reweighted least squares
  as one distributed pass per iteration;
* the bread ``sum mu x x'`` and the meat ``sum_g s_g s_g'`` of the clustered
  sandwich are aggregated on Spark (the meat after a shuffle by district);
  only the p-by-p results reach the driver, where they are combined.

The calendar year enters the fit centred, which keeps the normal equations
well conditioned; estimates and covariances are mapped back exactly to the
uncentred parameterisation, so only internal numerics change.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import round_half_even, rounded_ratio

# Task code of this module (pandas functions run on executors) is shipped by
# value, so executors need NumPy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Declared levels of each model factor, reference level first.
FACTOR_LEVELS: dict[str, tuple[str, ...]] = {
    "age_group": ("50-54", "18-39", "40-44", "45-49", "55-59", "60-64", "65-69", "70-74", "75-79", "80+"),
    "stage": ("IA", "IB", "IIA"),
    "histology": ("ductal", "lobular", "mucous", "other"),
    "grade": ("well/moderately", "poorly", "unknown"),
    "nodes": ("not affected", "affected"),
    "ses_group": ("middle", "low", "high"),
    "centre": ("none", "central district", "peripheral district"),
    "east": ("no", "yes"),
}

STRATUM_KEYS = (
    "district_id", "diagnosis_year", "age_group", "stage", "histology", "grade", "nodes",
    "ses_group", "centre", "east", "region",
)

# Model terms in formula order: a factor contributes one indicator per
# non-reference level, a numeric term is (column, divisor).
MODEL_TERMS: tuple[tuple[str, str, float], ...] = (
    ("factor", "age_group", 1.0),
    ("factor", "histology", 1.0),
    ("factor", "grade", 1.0),
    ("factor", "nodes", 1.0),
    ("factor", "stage", 1.0),
    ("factor", "ses_group", 1.0),
    ("factor", "centre", 1.0),
    ("numeric", "mastectomy_rate", 10.0),
    ("numeric", "diagnosis_year", 1.0),
    ("factor", "east", 1.0),
    ("numeric", "mortality_female", 1.0),
)
INTERCEPT = "(Intercept)"
# Numeric covariates that must be present for a stratum to enter the fit.
REQUIRED_COVARIATES = ("mastectomy_rate", "mortality_female")
# Reference point of the year inside the fit (affects only internal numerics).
YEAR_CENTRE = 2021.0
ALIAS_TOLERANCE = 1e-9


def stratum_collapse(cohort: DataFrame) -> DataFrame:
    """Strata of the analytic cohort with size, treated count and district covariates."""
    return cohort.groupBy(*STRATUM_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("rt"), F.lit(0)).cast("bigint").alias("treated"),
        F.max("mastectomy_rate").alias("mastectomy_rate"),
        F.max("mortality_female").alias("mortality_female"),
    )


def category_levels(cohort: DataFrame) -> DataFrame:
    """Observed levels of each factor in declared order, numbered from 0 without gaps.

    One global aggregate: each partition keeps the set of declared levels it
    has seen, so at most the declared levels (a few dozen values) move,
    whatever the size of ``cohort``.  Filtering the declared list by the
    observed set keeps the declared order; ``posexplode`` numbers it.
    """
    def seen(v: str):
        return lambda level: F.array_contains(F.col(v), level)

    sets = cohort.agg(
        *[
            F.collect_set(F.when(F.col(v).cast("string").isin(*declared), F.col(v).cast("string"))).alias(v)
            for v, declared in FACTOR_LEVELS.items()
        ]
    )
    ordered = sets.select(
        *[F.filter(F.array(*[F.lit(x) for x in declared]), seen(v)).alias(v) for v, declared in FACTOR_LEVELS.items()]
    )
    return (
        ordered.unpivot([], list(FACTOR_LEVELS), "variable", "levels")
        .select("variable", F.posexplode("levels").alias("position", "level"))
        .select("variable", "level", F.col("position").cast("int").alias("position"))
    )


def term_columns(levels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """(term name, column expression) for every candidate term, intercept excluded."""
    out: list[tuple[str, Column]] = []
    for kind, var, divisor in MODEL_TERMS:
        if kind == "factor":
            for level in levels.get(var, [])[1:]:
                out.append((f"{var}{level}", F.when(F.col(var) == level, 1.0).otherwise(0.0)))
        else:
            out.append((var, F.col(var).cast("double") / F.lit(divisor)))
    return out


def observed_levels(cohort: DataFrame) -> dict[str, list[str]]:
    """Level lists per factor of ``cohort``, reference level first."""
    return level_lists(category_levels(cohort))


def level_lists(levels_table: DataFrame) -> dict[str, list[str]]:
    """Level lists per factor from a ``category_levels`` table (a few dozen rows) on the driver."""
    levels: dict[str, list[str]] = {}
    for r in sorted(levels_table.collect(), key=lambda r: (r["variable"], r["position"])):
        levels.setdefault(r["variable"], []).append(r["level"])
    return levels


def design_column(term: str) -> str:
    """Name of the design column holding a term."""
    return f"x_{term}"


def design_matrix(strata: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Strata with one column ``x_<term>`` per model term and the flag ``in_fit``.

    ``in_fit`` is false for strata missing a required covariate; those are
    left out of the fit but still scored as unscored.
    """
    terms = term_columns(levels)
    in_fit = None
    for c in REQUIRED_COVARIATES:
        cond = F.col(c).isNotNull()
        in_fit = cond if in_fit is None else (in_fit & cond)
    return strata.select(
        *STRATUM_KEYS, "n", "treated",
        *[expr.alias(design_column(name)) for name, expr in terms],
        in_fit.alias("in_fit"),
    )


def _cross_sums(df: DataFrame, cols: Sequence[str], weight: Column) -> tuple[np.ndarray, int]:
    """``sum w x x'`` over the rows of ``df`` as a symmetric numpy matrix, and the row count.

    Each partition reduces its rows to one p-by-p partial sum with NumPy
    (Arrow batches in, one row out); MLlib's ``Summarizer`` then adds the
    partials.  One pass over the rows, and only p*p numbers per partition
    move.
    """
    p = len(cols)

    def partial(batches):
        acc = np.zeros((p, p))
        rows = 0
        for pdf in batches:
            x = pdf[list(cols)].to_numpy(dtype=float)
            w = pdf["_w"].to_numpy(dtype=float)
            acc += (x * w[:, None]).T @ x
            rows += len(pdf)
        yield pd.DataFrame({"_m": [acc.ravel().tolist() + [float(rows)]]})

    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols], weight.cast("double").alias("_w"))
    # A zero matrix keeps the sum defined when the input has no partitions.
    zero = df.sparkSession.createDataFrame([([0.0] * (p * p + 1),)], "_m array<double>")
    total = (
        parts.mapInPandas(partial, "_m array<double>")
        .unionByName(zero)
        .select(array_to_vector("_m").alias("_v"))
        .agg(Summarizer.sum(F.col("_v")).alias("_s"))
        .collect()[0]["_s"]
    )
    values = total.toArray()
    m = values[: p * p].reshape(p, p)
    return (m + m.T) / 2.0, int(round(values[-1]))


def non_aliased(xtx: np.ndarray, tol: float = ALIAS_TOLERANCE) -> list[int]:
    """Indices of columns kept when each column aliased with earlier kept ones is dropped.

    Sequential Gram-Schmidt on the cross-product matrix: a column is kept if
    its squared residual after projection on the kept columns exceeds ``tol``
    times its squared norm.
    """
    kept: list[int] = []
    for j in range(xtx.shape[0]):
        norm = xtx[j, j]
        if norm <= 0:
            continue
        if kept:
            a = xtx[np.ix_(kept, kept)]
            b = xtx[kept, j]
            resid = norm - b @ np.linalg.solve(a, b)
        else:
            resid = norm
        if resid > tol * norm:
            kept.append(j)
    return kept


@dataclass
class PoissonFit:
    """A fitted stratum-level Poisson model with model-based and clustered covariances."""

    terms: list[str]           # kept terms, intercept first
    columns: list[str]         # design column of each term ("_one" for the intercept)
    beta: np.ndarray           # estimates on the uncentred scale
    bread: np.ndarray          # inverse of sum(mu x x'), uncentred scale
    sandwich: np.ndarray | None  # clustered sandwich, uncentred scale; needs two districts
    clusters: int
    iterations: int

    @property
    def robust(self) -> np.ndarray:
        if self.sandwich is None:
            raise ValueError("clustered standard errors need at least two districts")
        return self.sandwich

    @property
    def model_se(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.bread), 0.0, None))

    @property
    def robust_se(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.robust), 0.0, None))

    def linear_predictor(self) -> Column:
        """``x'b`` as a column expression over the design columns (null for an empty fit)."""
        if not self.columns:
            return F.lit(None).cast("double")
        expr = F.lit(0.0)
        for col, b in zip(self.columns, self.beta):
            expr = expr + (F.lit(float(b)) if col == "_one" else F.col(col) * F.lit(float(b)))
        return expr

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        for term, b, se, rse in zip(self.terms, self.beta, self.model_se, self.robust_se):
            z = b / rse if rse > 0 else None
            p = math.erfc(abs(z) / math.sqrt(2.0)) if z is not None else None
            rows.append((term, float(b), float(se), float(rse), None if z is None else float(z), p))
        return rows


def fit_rows(design: DataFrame) -> DataFrame:
    """The strata that enter a fit, with a column of ones for the intercept and the year centred."""
    year = design_column("diagnosis_year")
    rows = design.filter(F.col("in_fit")).withColumn("_one", F.lit(1.0))
    return rows.withColumn(year, F.col(year) - F.lit(YEAR_CENTRE)) if year in design.columns else rows


def fit_poisson(design: DataFrame, term_names: Sequence[str], cluster: str = "district_id",
                max_iter: int = 100, tol: float = 1e-10) -> PoissonFit:
    """Fit ``treated ~ Poisson(n exp(x'b))`` over the strata flagged ``in_fit``.

    The design is read once per pass (one for aliasing, one per iteration,
    two for the sandwich), so it should come from stored strata, as the
    ``CohortBuild`` stages do.
    """
    year_col = design_column("diagnosis_year")
    rows = fit_rows(design).withColumn("_offset", F.log(F.col("n").cast("double")))

    candidates = ["_one", *[design_column(t) for t in term_names]]
    xtx, _ = _cross_sums(rows, candidates, F.lit(1.0))
    keep = non_aliased(xtx)
    if not keep or keep[0] != 0:
        # No stratum has all covariates: nothing can be estimated or scored.
        empty = np.zeros((0, 0))
        return PoissonFit([], [], np.zeros(0), empty, empty, 0, 0)
    columns = [candidates[i] for i in keep]
    features = columns[1:]

    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(rows) if features else rows.withColumn(
        "_features", array_to_vector(F.array().cast("array<double>"))
    )
    glr = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="treated", featuresCol="_features",
        offsetCol="_offset", maxIter=max_iter, tol=tol, regParam=0.0, fitIntercept=True,
    )
    model = glr.fit(assembled)
    beta_c = np.array([model.intercept, *model.coefficients.toArray()])
    iterations = model.summary.numIterations

    eta = F.lit(0.0)
    for col, b in zip(columns, beta_c):
        eta = eta + F.col(col) * F.lit(float(b))
    scored = rows.withColumn("_mu", F.col("n") * F.exp(eta + F.lit(0.0)))
    info, _ = _cross_sums(scored, columns, F.col("_mu"))
    bread_c = np.linalg.inv(info)

    # Score of each district: sum over its strata of x (treated - mu).
    resid = F.col("treated").cast("double") - F.col("_mu")
    score = array_to_vector(F.array(*[F.col(c) * resid for c in columns]))
    scores = (
        scored.select(cluster, score.alias("_s"))
        .groupBy(cluster)
        .agg(Summarizer.sum(F.col("_s")).alias("_g"))
        .select(vector_to_array("_g").alias("_g"))
        .select(*[F.col("_g")[k].alias(f"g_{k}") for k in range(len(columns))])
    )
    meat, n_clusters = _cross_sums(scores, [f"g_{k}" for k in range(len(columns))], F.lit(1.0))
    g = float(n_clusters)
    robust_c = (g / (g - 1.0)) * bread_c @ meat @ bread_c if n_clusters > 1 else None

    # Map the centred year back: intercept_raw = intercept_c - centre * b_year.
    a = np.eye(len(columns))
    if year_col in columns:
        a[0, columns.index(year_col)] = -YEAR_CENTRE
    beta = a @ beta_c
    terms = [INTERCEPT if c == "_one" else c[len("x_"):] for c in columns]
    return PoissonFit(
        terms=terms,
        columns=columns,
        beta=beta,
        bread=a @ bread_c @ a.T,
        sandwich=None if robust_c is None else a @ robust_c @ a.T,
        clusters=int(n_clusters),
        iterations=int(iterations),
    )


FIT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("model_se", T.DoubleType()),
    T.StructField("robust_se", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("p", T.DoubleType()),
])
COVARIANCE_SCHEMA = T.StructType([
    T.StructField("term_i", T.StringType()),
    T.StructField("term_j", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def coefficient_table(spark: SparkSession, fit: PoissonFit) -> DataFrame:
    return spark.createDataFrame(fit.coefficient_rows(), FIT_SCHEMA)


def covariance_table(spark: SparkSession, fit: PoissonFit) -> DataFrame:
    rows = [
        (ti, tj, float(fit.robust[i, j]))
        for i, ti in enumerate(fit.terms)
        for j, tj in enumerate(fit.terms)
    ]
    return spark.createDataFrame(rows, COVARIANCE_SCHEMA)


def rate_ratios(coefficients: DataFrame, z_value: float = 1.96, digits: int = 3) -> DataFrame:
    """IRR with clustered limits per term, intercept excluded, rounded half to even."""
    b, se = F.col("estimate"), F.col("robust_se")
    return coefficients.filter(F.col("term") != INTERCEPT).select(
        round_half_even(F.exp(b), digits).alias("IRR"),
        round_half_even(F.exp(b - F.lit(z_value) * se), digits).alias("LL"),
        round_half_even(F.exp(b + F.lit(z_value) * se), digits).alias("UL"),
        F.col("term").alias("variable"),
    )


def expected_counts(design: DataFrame, fit: PoissonFit, digits: int | None = 1) -> DataFrame:
    """Model-expected treated count per stratum, offset included, rounded half to even unless ``digits`` is None.

    Strata outside the fit (a missing covariate) get null and ``scored = 0``.
    """
    mu = F.col("n").cast("double") * F.exp(fit.linear_predictor())
    expected = F.when(F.col("in_fit"), mu if digits is None else round_half_even(mu, digits))
    return design.select(
        *STRATUM_KEYS, "n", "treated", expected.alias("expected")
    ).withColumn("scored", F.when(F.col("expected").isNotNull(), 1).otherwise(0))


def pooled_rate(strata: DataFrame) -> DataFrame:
    """Patients, treated patients and their ratio over all strata (one row)."""
    return strata.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("patients"),
        F.coalesce(F.sum("treated"), F.lit(0)).cast("bigint").alias("treated"),
    ).withColumn("rate", F.try_divide(F.col("treated").cast("double"), F.col("patients").cast("double")))


def observed_vs_expected(
    expected: DataFrame, pooled: DataFrame, digits: int = 2, expected_digits: int | None = 1
) -> DataFrame:
    """Observed and expected radiotherapy rate per district against the pooled rate.

    Expected counts are summed as whole units of their last digit so that the
    order of summation cannot change a rounding tie; an unscored stratum adds 0.
    With ``expected_digits`` None they are taken as they are, unrounded.
    """
    unit = 10.0 ** (expected_digits or 0)
    units = F.coalesce(F.col("expected"), F.lit(0.0))
    if expected_digits is not None:
        units = F.rint(units * F.lit(unit)).cast("bigint")
    per_district = expected.groupBy("district_id").agg(
        F.sum("n").cast("bigint").alias("all"),
        F.sum("treated").cast("bigint").alias("st_obs"),
        F.sum(units).alias("_units"),
    )
    # The pooled rate is one aggregated row: a scalar subquery, computed once.
    mean = pooled.select("rate").scalar()
    return (
        per_district.withColumn("mean_deutschland", mean)
        .select(
            F.col("district_id").alias("kreis_id"),
            "all",
            "st_obs",
            (F.col("_units") / F.lit(unit)).alias("st_pred"),
            rounded_ratio("st_obs", "all", 1.0, digits).alias("prob_st_obs"),
            (F.rint(F.try_divide(F.col("_units") * F.lit(10.0**digits / unit), F.col("all").cast("double")))
             / F.lit(10.0 ** digits)).alias("prob_st_pred"),
            "mean_deutschland",
        )
        .withColumn("diff_st_raw", F.col("prob_st_obs") - F.col("mean_deutschland"))
        .withColumn("diff_st_adj", F.col("prob_st_obs") - F.col("prob_st_pred"))
        .select(
            "kreis_id", "all", "st_obs", "st_pred", "prob_st_obs", "prob_st_pred",
            "diff_st_raw", "diff_st_adj", "mean_deutschland",
        )
    )
