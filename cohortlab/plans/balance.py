"""Whether treated and untreated patients become comparable by weighting."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .describe import categorical_smd_value
from .model import FACTOR_LEVELS, PoissonFit, fit_rows

# Executors need NumPy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[categorical_smd_value.__module__])

NUMERIC = ("diagnosis_year", "mastectomy_rate", "mortality_female")


def treatment_weights(design: DataFrame, fit: PoissonFit) -> DataFrame:
    """The strata that enter the fit, with the summed weights of their treated (w1) and untreated patients (w0).

    A patient weighs one over the probability of the treatment received, by a
    logistic regression on the terms that ``fit`` keeps. No weight is cut off.
    """
    rows = fit_rows(design).withColumn("_share", F.col("treated") / F.col("n")).withColumn("_size", F.col("n").cast("double"))
    rows = VectorAssembler(inputCols=fit.columns[1:], outputCol="_features").transform(rows)
    model = GeneralizedLinearRegression(
        family="binomial", link="logit", labelCol="_share", weightCol="_size", featuresCol="_features", maxIter=100, tol=1e-12
    ).fit(rows)
    odds = F.lit(float(model.intercept))
    for column, b in zip(fit.columns[1:], model.coefficients.toArray()):
        odds = odds + F.col(column) * F.lit(float(b))
    # 1 / p and 1 / (1 - p), without first computing a p that may round to 1.
    return rows.withColumn("w1", F.col("treated") * (1 + F.exp(-odds))).withColumn(
        "w0", (F.col("n") - F.col("treated")) * (1 + F.exp(odds))
    )


def _difference(group: pd.DataFrame) -> pd.DataFrame:
    """Both differences of one variable, from the patients and weights at each of its levels or values."""
    out = {"variable": [group["variable"].iloc[0]]}
    k1, k0 = group["k1"].to_numpy(float), group["k0"].to_numpy(float)
    for name, one, zero in (("smd_before", k1, k0), ("smd_after", group["w1"].to_numpy(float), group["w0"].to_numpy(float))):
        smd = None
        if k1.sum() > 0 and k0.sum() > 0:
            if group["number"].isna().all():
                smd = categorical_smd_value(one / one.sum(), zero / zero.sum())
            elif k1.sum() > 1 and k0.sum() > 1:
                x, means, variances = group["number"].to_numpy(float), [], []
                for w, k in ((one, k1.sum()), (zero, k0.sum())):
                    means.append(x @ w / w.sum())
                    variances.append(k / (k - 1) * ((x - means[-1]) ** 2 @ w) / w.sum())
                spread = np.sqrt(sum(variances) / 2)
                smd = float(abs(means[0] - means[1]) / spread) if spread > 1e-12 * abs(x).max() else None
        out[name] = [smd]
    return pd.DataFrame(out)


def balance(design: DataFrame, fit: PoissonFit) -> DataFrame:
    """Standardized mean differences between treated and untreated patients, before and after weighting.

    One row per variable; null where a difference is undefined, for example with a single level.
    """
    schema = "variable string, smd_before double, smd_after double"
    if len(fit.columns) < 2:
        names = [(v, None, None) for v in (*FACTOR_LEVELS, *NUMERIC)]
        return design.sparkSession.createDataFrame(names, schema)
    # Linear terms differ from the covariates by a constant factor or shift, which no difference depends on.
    weighted = treatment_weights(design, fit).select(
        *FACTOR_LEVELS, *[F.col(f"x_{v}").alias(v) for v in NUMERIC], F.col("treated").alias("k1"), (F.col("n") - F.col("treated")).alias("k0"), "w1", "w0"
    )
    sums = ("k1", "k0", "w1", "w0")
    kinds = (("level", FACTOR_LEVELS, "string"), ("number", NUMERIC, "double"))
    parts = [
        weighted.select(*sums, *[F.col(v).cast(kind) for v in variables]).unpivot(list(sums), list(variables), "variable", column)
        .groupBy("variable", column).agg(*[F.sum(c).alias(c) for c in sums])
        for column, variables, kind in kinds
    ]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).groupBy("variable").applyInPandas(_difference, schema)
