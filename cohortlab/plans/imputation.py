"""Radiotherapy rates per stage with missing stages imputed."""

from __future__ import annotations

import sys
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need NumPy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Independent rounds of imputation.
ROUNDS = 1000


def rates_with_imputed_stage(patients: DataFrame, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Patients and radiotherapy rate per stage, with a standard error that includes the imputation.

    A patient without a stage gets that of a random patient with the same
    radiotherapy, nodes and grade, or with the same radiotherapy if there is no
    such patient. Who gets which stage doesn't matter for the rates: how many of a
    group's patients get each stage is drawn at once from a multinomial
    distribution. Draws depend on the seed and the group alone. Patients
    whose radiotherapy group has no stage recorded at all can't be imputed and are left out.
    """
    cells = patients.groupBy("rt", "nodes", "grade", "stage").agg(F.count(F.lit(1)).alias("n"))

    def impute(group: pd.DataFrame) -> pd.DataFrame:
        rt = int(group["rt"].iloc[0])
        known = group[group["stage"].notna()]
        stages = sorted(known["stage"].unique())
        if not stages:
            return pd.DataFrame({"stage": [], "recorded": [], "treated": [], "patients": []})
        counts = lambda some: some.groupby("stage")["n"].sum().reindex(stages, fill_value=0).to_numpy(float)
        recorded = counts(known)
        total = np.tile(recorded, (rounds, 1))
        for row in group[group["stage"].isna()].itertuples():
            alike = [(known[c].isna() if pd.isna(v) else known[c] == v) for c, v in (("nodes", row.nodes), ("grade", row.grade))]
            donors = counts(known[alike[0] & alike[1]])
            donors = donors if donors.sum() else recorded
            rng = np.random.default_rng([seed, crc32(f"{rt}|{row.nodes}|{row.grade}".encode())])
            total += rng.multinomial(row.n, donors / donors.sum(), size=rounds)
        return pd.DataFrame({
            "stage": stages, "recorded": recorded.astype(int), "treated": list((total * rt).T), "patients": list(total.T),
        })

    def pooled(group: pd.DataFrame) -> pd.DataFrame:
        size, treated = np.sum(group["patients"].tolist(), axis=0), np.sum(group["treated"].tolist(), axis=0)
        rate = treated / size
        within, between = (rate * (1 - rate) / size).mean(), rate.var(ddof=1)
        return pd.DataFrame({
            "stage": [group["stage"].iloc[0]], "recorded": [int(group["recorded"].sum())], "patients": [size.mean()], "rate": [rate.mean()],
            "std_error": [np.sqrt(within + (1 + 1 / rounds) * between)],
        })

    return (
        cells.groupBy("rt").applyInPandas(impute, "stage string, recorded bigint, treated array<double>, patients array<double>")
        .groupBy("stage").applyInPandas(pooled, "stage string, recorded bigint, patients double, rate double, std_error double")
    )
