"""Registry rows that a study can't link, date or recognise, counted before it runs.

Rows are counted by their key before they are joined, so a key that holds a
large share of a table reaches the join as one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import digits_to_int
from ..operators.joins import lookup_join
from ..sources.registry import Tables
from ..spec import StudySpec


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct().withColumn("_known", F.lit(True))


def _report(df: DataFrame, table: str, **found: Column) -> DataFrame:
    """One row per problem from counts of rows (``rows``); names have _ for blanks."""
    counts = df.agg(F.sum("rows").alias("checked"), *[F.sum(c).alias(name) for name, c in found.items()])
    problems = F.explode(F.array(*[
        F.struct(F.lit(name.replace("_", " ")).alias("problem"), F.coalesce(name, F.lit(0)).cast("bigint").alias("found"))
        for name in found
    ]))
    return counts.select(F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"), problems.alias("_p")).select(
        F.lit(table).alias("table_name"), "_p.problem", "checked", "_p.found"
    )


def _rows_if(condition: Column) -> Column:
    return F.when(condition, F.col("rows")).otherwise(0)


def _tumors(t: Tables, spec: StudySpec) -> DataFrame:
    site = F.lower(F.translate("icd10", " .", ""))
    misspelt = ~F.col("icd10").isin(*spec.site_codes) & site.isin(*[c.replace(".", "") for c in spec.site_codes])
    rows = t.tumors.select("patient_id", "diagnosis_date", "icd10", digits_to_int("district_code").alias("district_id"))
    rows = lookup_join(
        rows, _keys(t.indicators, "district_id").withColumnRenamed("_known", "_district"), ["district_id"],
        t.rows("indicators"), spec.broadcast_max_rows,
    )
    by_patient = rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("diagnosis_date").isNull()).alias("undated"),
        F.count_if(F.col("_district").isNull()).alias("elsewhere"), F.count_if(misspelt).alias("misspelt"),
    )
    return _report(
        by_patient.join(_keys(t.patients, "patient_id"), "patient_id", "left"), "tumors",
        no_patient=_rows_if(F.col("_known").isNull()), no_date=F.col("undated"), no_district=F.col("elsewhere"),
        site_spelling=F.col("misspelt"),
    )


def _patients(t: Tables, spec: StudySpec) -> DataFrame:
    undated = (F.col("deceased") == spec.death_flag) & F.col("vital_date").isNull()
    by_patient = t.patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(undated).alias("undated"))
    return _report(by_patient, "patients", no_death_date=F.col("undated"), repeated=F.col("rows") - 1)


def _events(t: Tables, table: str, date: str, **more: Column) -> DataFrame:
    """Operations or radiotherapy series against the diagnosis of their tumour."""
    events = getattr(t, table).groupBy("tumor_id", date).agg(F.count(F.lit(1)).alias("rows"))
    tumors = t.tumors.select("tumor_id", "diagnosis_date", F.lit(True).alias("_known"))
    return _report(
        events.join(tumors, "tumor_id", "left"), table,
        no_tumour=_rows_if(F.col("_known").isNull()), no_date=_rows_if(F.col(date).isNull()),
        before_diagnosis=_rows_if(F.col(date) < F.col("diagnosis_date")), **more,
    )


def _procedures(t: Tables) -> DataFrame:
    different = t.procedures.groupBy(*t.procedures.columns).agg(F.count(F.lit(1)).alias("rows"))
    by_surgery = different.groupBy("surgery_id").agg(
        F.sum("rows").alias("rows"), F.sum(_rows_if(F.col("code").isNull())).alias("uncoded"),
        F.sum(F.col("rows") - 1).alias("again"),
    )
    return _report(
        by_surgery.join(_keys(t.surgeries, "surgery_id"), "surgery_id", "left"), "procedures",
        no_surgery=_rows_if(F.col("_known").isNull()), no_code=F.col("uncoded"), repeated=F.col("again"),
    )


def plausibility_report(t: Tables, spec: StudySpec) -> DataFrame:
    """Rows checked and rows found for every table and problem, also where none is found."""
    parts = [
        _tumors(t, spec), _patients(t, spec), _events(t, "surgeries", "surgery_date"),
        _events(t, "radiation", "start_date", repeated=F.col("rows") - 1), _procedures(t),
    ]
    return reduce(DataFrame.unionByName, parts)
