"""Hot keys: results stay whole and exact when one key holds a large share of rows.

The rows are made up for the test: one patient with many tumour reports, one
tumour with many operations and radiotherapy series, one operation with many
procedure codes.  Adaptive skew handling is forced on with tiny thresholds so
the split-partition path of the joins runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlab.plans.study import CohortBuild
from cohortlab.sources.registry import SCHEMAS, Tables

from .test_cohort import D0, frame, tumour

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_hot_keys(spark):
    hot = 1
    tumors = [tumour(hot, 100, diagnosis_date=D0 + dt.timedelta(days=i % 50)) for i in range(1)]
    # Many later reports of the same patient under other site codes and dates.
    tumors += [tumour(1000 + i, 100, icd10="c50.4", diagnosis_date=D0 + dt.timedelta(days=1 + i)) for i in range(3000)]
    tumors += [tumour(t, 200 + t) for t in range(2, 40)]
    surgeries = [dict(surgery_id=10_000 + i, tumor_id=hot, surgery_date=D0 + dt.timedelta(days=5 + i % 100))
                 for i in range(3000)]
    surgeries += [dict(surgery_id=20_000 + t, tumor_id=t, surgery_date=D0 + dt.timedelta(days=3)) for t in range(2, 40)]
    procedures = [dict(procedure_id=1_000_000 + i, surgery_id=10_000, tumor_id=hot, code="5-870.a1") for i in range(6000)]
    procedures += [dict(procedure_id=2_000_000 + t, surgery_id=20_000 + t, tumor_id=t, code="5-870.a1") for t in range(2, 40)]
    radiation = [dict(tumor_id=hot, start_date=D0 + dt.timedelta(days=30 + i % 400)) for i in range(6000)]
    radiation += [dict(tumor_id=t, start_date=D0 + dt.timedelta(days=60)) for t in range(2, 40)]
    frames = {
        n: frame(spark, n, {"tumors": tumors, "surgeries": surgeries, "procedures": procedures,
                            "radiation": radiation}.get(n, []))
        for n in SCHEMAS
    }
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        b = CohortBuild(Tables.from_frames(spark, {n: df.repartition(8) for n, df in frames.items()}), reuse=False)
        eligible = {r["patient_id"]: r["tumor_id"] for r in b.eligible.collect()}
        assert eligible[100] == hot and len(eligible) == 39
        rt = {r["tumor_id"]: (r["rt"], r["rt_day"]) for r in b.radiotherapy.collect()}
        assert rt[hot] == (1, 30) and len(rt) == 39
        seq = b.sequence.filter(F.col("tumor_id") == hot).first()
        assert (seq["bcs_day"], seq["sequence"]) == (5, "bet")
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_events_of_a_hot_tumour_are_reduced_before_the_shuffle(spark):
    from cohortlab.operators.joins import first_event_in_window

    cohort = spark.createDataFrame([(1, D0), (2, D0)], "tumor_id long, diagnosis_date date")
    events = spark.range(0, 20_000, numPartitions=4).select(
        F.lit(1).cast("long").alias("tumor_id"), F.date_add(F.lit(D0), (F.col("id") % 400 - 20).cast("int")).alias("start_date")
    )
    out = first_event_in_window(cohort, events, "tumor_id", "diagnosis_date", "start_date", 5, 365, "day", "flag")
    assert sorted(tuple(r) for r in out.select("tumor_id", "day", "flag").collect()) == [(1, 5, 1), (2, None, 0)]
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_collect_set") == 1 and plan.count("Join") == 1
