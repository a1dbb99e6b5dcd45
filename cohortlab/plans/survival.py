"""Outcomes of both surgical groups, their survival curves, and how soon radiotherapy starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import first_event_in_window
from ..spec import StudySpec
from .outcomes import with_first_radiotherapy, with_follow_up


def surgical_group_outcomes(
    eligible: DataFrame, sequence: DataFrame, radiation: DataFrame, spec: StudySpec, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Radiotherapy and follow-up of tumours treated by mastectomy first or by breast-conserving surgery alone.

    Both groups follow the same rules. Tumours followed for less than the
    minimum time are left out. ``eligible`` has ``death_date`` and the columns to be ``carried`` along.
    """
    conserving = F.col("sequence") == "bet"
    operated = sequence.filter(F.col("sequence").isin("bet", "mast", "mast+bet")).select(
        "tumor_id",
        F.when(conserving, "breast-conserving").otherwise("mastectomy first").alias("surgery"),
        F.when(conserving, F.col("bcs_day")).otherwise(F.col("mast_day")).alias("surgery_day"),
    )
    group = eligible.select("patient_id", "tumor_id", "diagnosis_date", "death_date", *carried).join(operated, "tumor_id")
    followed = with_follow_up(group, spec).filter(F.col("fu_days").isNotNull())
    return with_first_radiotherapy(followed, radiation, spec).select(
        "patient_id", "tumor_id", "surgery", "surgery_day", "rt", "rt_day", "status", "fu_days", *carried
    )


def survival_curves(outcomes: DataFrame, by: tuple[str, ...] = ("surgery", "rt")) -> DataFrame:
    """Kaplan-Meier estimate and its standard error for every group and day of follow-up.

    Tumours are counted by group and day first. The running products then go
    over those counts alone, which the follow-up limit bounds.
    """
    days = outcomes.groupBy(*by, F.col("fu_days").alias("day")).agg(
        F.count_if(F.col("status") == 1).alias("deaths"), F.count_if(F.col("status") == 0).alias("censored")
    )
    group = Window.partitionBy(*by).orderBy("day")
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = group.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("at_risk") - F.col("deaths")
    return (
        days.withColumn("at_risk", F.sum(F.col("deaths") + F.col("censored")).over(from_here))
        .withColumn("_gone", F.max((left == 0).cast("int")).over(so_far) == 1)
        # A factor of 0 has no logarithm; from there on survival is 0.
        .withColumn("_log", F.sum(F.when(left > 0, F.log(left / F.col("at_risk"))).otherwise(0.0)).over(so_far))
        .withColumn("_spread", F.sum(F.try_divide(F.col("deaths"), F.col("at_risk") * left)).over(so_far))
        .withColumn("survival", F.when(F.col("_gone"), 0.0).otherwise(F.exp("_log")))
        .select(
            *by, "day", "at_risk", "deaths", "censored", "survival",
            F.when(~F.col("_gone"), F.col("survival") * F.sqrt("_spread")).alias("std_error"),
        )
    )


def start_curves(patients: DataFrame, radiation: DataFrame, spec: StudySpec, by: str = "age_group", days: int = 365) -> DataFrame:
    """Share of each group that has started radiotherapy, or died before, by each day after surgery.

    Death competes with the start of radiotherapy: whoever dies can't start any more,
    unlike those whose follow-up ends with the study. ``patients`` have diagnosis_date,
    bcs_day and death_date. A start counts before a death on the same day, and that
    before the end of the study. Patients who died or left before surgery are not
    counted. Rows are days on which someone's follow-up ends.
    """
    surgery = F.date_add("diagnosis_date", F.col("bcs_day"))
    study_end = F.lit(spec.study_end)
    treated = first_event_in_window(
        patients.select("tumor_id", "diagnosis_date", "bcs_day", "death_date", by), radiation, "tumor_id", "diagnosis_date", "start_date",
        F.col("bcs_day"), F.datediff(study_end, F.col("diagnosis_date")), day_col="_rt_day",
    )
    start, death, end = F.col("_rt_day") - F.col("bcs_day"), F.datediff("death_date", surgery), F.datediff(study_end, surgery)
    left = treated.select(by, F.least(start, death, end).alias("day"), start.alias("_start"), death.alias("_death")).filter("day >= 0")
    started = F.coalesce(F.col("_start") == F.col("day"), F.lit(False))
    died = ~started & F.coalesce(F.col("_death") == F.col("day"), F.lit(False))
    counts = left.groupBy(by, F.least(F.col("day"), F.lit(days + 1)).alias("day")).agg(
        F.count_if(started).alias("started"), F.count_if(died).alias("died"), F.count_if(~started & ~died).alias("censored")
    )
    group = Window.partitionBy(by).orderBy("day")
    earlier = group.rowsBetween(Window.unboundedPreceding, -1)
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = group.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    waiting = F.col("at_risk") - F.col("started") - F.col("died")
    share = lambda reason: F.sum(F.col("_free") * F.col(reason) / F.col("at_risk")).over(so_far).alias(f"{reason}_share")
    return (
        counts.withColumn("at_risk", F.sum(F.col("started") + F.col("died") + F.col("censored")).over(from_here))
        # Nobody is left after a day on which all of those at risk started or died.
        .withColumn("_free", F.exp(F.coalesce(F.sum(F.when(waiting > 0, F.log(waiting / F.col("at_risk")))).over(earlier), F.lit(0.0))))
        .select(by, "day", "at_risk", "started", "died", "censored", share("started"), share("died"))
        .filter(F.col("day") <= days)
    )
