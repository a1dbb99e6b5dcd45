"""Outcomes of the breast-conserving-surgery cohort: radiotherapy receipt and follow-up.

Both operators add columns to the cohort they are given and keep all of its
columns, so the cohort build enriches one frame instead of joining per-tumour
results back to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import first_event_in_window
from ..spec import StudySpec


def with_first_radiotherapy(cohort: DataFrame, radiation: DataFrame, spec: StudySpec) -> DataFrame:
    """Add ``rt_day`` (first start 0-365 days after diagnosis) and the 0/1 flag ``rt``.

    The window starts at diagnosis, so radiotherapy before surgery counts.
    Repeated series rows collapse in the minimum; untreated tumours are kept.
    """
    lo, hi = spec.radiotherapy_window_days
    return first_event_in_window(
        cohort, radiation, "tumor_id", "diagnosis_date", "start_date", lo, hi,
        day_col="rt_day", flag_col="rt",
    )


def with_follow_up(cohort: DataFrame, spec: StudySpec) -> DataFrame:
    """Add ``status`` and ``fu_days`` to a cohort that carries ``death_date``.

    Survivors count as followed to the study end.  Fewer than the minimum
    days gives a null follow-up (status kept); more than the cap gives the cap
    with status 0.
    """
    end = F.lit(spec.study_end)
    death = F.col("death_date")
    fu = F.datediff(F.least(death, end), F.col("diagnosis_date"))
    status = F.when(death.isNotNull() & (death <= end), 1).otherwise(0)
    return (
        cohort.withColumn("_fu", fu)
        .withColumn("status", F.when(F.col("_fu") > spec.max_follow_up_days, 0).otherwise(status))
        .withColumn(
            "fu_days",
            F.when(F.col("_fu") < spec.min_follow_up_days, F.lit(None).cast("int"))
            .when(F.col("_fu") > spec.max_follow_up_days, F.lit(spec.max_follow_up_days))
            .otherwise(F.col("_fu")),
        )
        .drop("_fu")
    )
