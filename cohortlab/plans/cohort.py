"""Registry cohort: eligible tumours, surgery classification and treatment sequence.

Shuffle layout: tumours are grouped by patient once (first tumour per
patient); operations and procedure codes are reduced to one row per tumour
before anything is joined back to the cohort.  Procedure codes, the largest
table, are filtered to breast operations before their first shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clinical import contains_any
from ..functions.numeric import digits_to_int, rounded_ratio
from ..operators.grouping import first_per_group
from ..operators.joins import events_in_window
from ..spec import StudySpec

# Raw clinical columns carried on the eligible tumours for the later recodes.
CLINICAL_COLUMNS = (
    "t_p", "t_c", "n_p", "n_c", "m_p", "m_c", "grading", "morphology", "laterality", "tumor_order",
)
ELIGIBLE_COLUMNS = (
    "patient_id", "tumor_id", "diagnosis_date", "diagnosis_year", "age", "state", "district_id",
)


def derived_fields() -> dict[str, Column]:
    """Diagnosis year, state and age from the date, the district code and the exact age (in whole years)."""
    return {
        "diagnosis_year": F.year("diagnosis_date"),
        "state": digits_to_int(F.substring("district_code", 1, 2)),
        "age": F.rint("age"),
    }


def diagnosis_fields(tumors: DataFrame, derive: bool) -> DataFrame:
    """Diagnosis year, state and age: as supplied, or derived."""
    return tumors.withColumns(derived_fields()) if derive else tumors


def first_site_tumors(tumors: DataFrame, columns: Sequence[str | Column], spec: StudySpec) -> DataFrame:
    """First tumour of the study's sites per patient; a missing date counts as earliest, ties go to the smallest id."""
    return first_per_group(
        tumors.filter(F.col("icd10").isin(*spec.site_codes)).select("patient_id", "tumor_id", "diagnosis_date", *columns),
        ["patient_id"],
        [F.col("diagnosis_date").asc_nulls_first(), F.col("tumor_id").asc()],
    )


def within_limits(state: Column, year: Column, age: Column, spec: StudySpec) -> Column:
    """Whether a tumour meets the study's limits; null if a value is missing."""
    return state.between(*spec.states) & year.between(*spec.diagnosis_years) & (age >= spec.min_age) & (age < spec.max_age)


def eligible_tumors(tumors: DataFrame, spec: StudySpec, clinical: bool = True) -> DataFrame:
    """First breast tumour per patient that meets the site, state, year and age limits.

    The first tumour is chosen among all site-eligible tumours *before* the
    year and age limits, so a patient whose first tumour lies outside the
    study period is dropped even if a later tumour would qualify.  A missing
    diagnosis date counts as earliest; ties go to the smallest tumour id.
    """
    extra = list(CLINICAL_COLUMNS) if clinical else []
    tumors = diagnosis_fields(tumors, spec.derive_diagnosis_fields)
    district = digits_to_int("district_code").alias("district_id")
    first = first_site_tumors(tumors, ["diagnosis_year", "age", "state", district, *extra], spec)
    return first.filter(within_limits(F.col("state"), F.col("diagnosis_year"), F.col("age"), spec))


def eligibility_by_derived_fields(tumors: DataFrame, spec: StudySpec) -> DataFrame:
    """Which patients meet the limits with the supplied fields, and which with derived ones.

    Patients whose first tumour fails both ways are left out.
    """
    first = first_site_tumors(tumors, ["diagnosis_year", "age", "state", "district_code"], spec)
    derived = derived_fields()
    supplied = within_limits(F.col("state"), F.col("diagnosis_year"), F.col("age"), spec)
    both = first.select(
        "patient_id", "tumor_id", F.coalesce(supplied, F.lit(False)).cast("int").alias("supplied"),
        derived["diagnosis_year"].alias("derived_year"), derived["age"].try_cast("int").alias("derived_age"),
        derived["state"].alias("derived_state"),
    )
    met = within_limits(F.col("derived_state"), F.col("derived_year"), F.col("derived_age"), spec)
    return both.withColumn("derived", F.coalesce(met, F.lit(False)).cast("int")).filter("supplied + derived > 0").select(
        "patient_id", "tumor_id", "supplied", "derived", "derived_year", "derived_age", "derived_state"
    )


def patients_first_row(patients: DataFrame) -> DataFrame:
    """The authoritative vital-status row of each patient: the smallest ``row_seq``."""
    return first_per_group(
        patients.select("patient_id", "sex", "deceased", "vital_date", "row_seq"),
        ["patient_id"],
        [F.col("row_seq").asc()],
    )


def procedure_flags(procedures: DataFrame, spec: StudySpec) -> DataFrame:
    """Mastectomy and breast-conserving flags per procedure code (substring, case-sensitive)."""
    return procedures.select(
        "procedure_id", "surgery_id", "tumor_id", "code",
        contains_any("code", spec.mastectomy_codes).alias("mast"),
        contains_any("code", spec.bcs_codes).alias("bcs"),
    )


def operation_flags(
    procedures: DataFrame, spec: StudySpec, keys: Sequence[str] = ("procedure_id", "surgery_id")
) -> DataFrame:
    """Flags rolled up per procedure record, or per other ``keys``; mastectomy overrides BCS within each.

    With ``surgery_id`` alone, a mastectomy code overrides BCS codes anywhere in the same operation.

    Codes that are neither are dropped before the shuffle: they cannot change
    the maximum of a kept group, and groups without a flag are dropped anyway.
    """
    breast = None
    for frag in (*spec.mastectomy_codes, *spec.bcs_codes):
        term = F.col("code").contains(frag)
        breast = term if breast is None else (breast | term)
    # A plain substring predicate on the raw column reaches the Parquet scan.
    flagged = procedure_flags(procedures.filter(breast), spec)
    return (
        flagged.groupBy(*keys)
        .agg(F.max("mast").alias("mast_m"), F.max("bcs").alias("bcs_m"))
        .withColumn("bcs_m", F.when(F.col("mast_m") == 1, 0).otherwise(F.col("bcs_m")))
    )


def surgeries_in_window(
    eligible: DataFrame, surgeries: DataFrame, op_flags: DataFrame, spec: StudySpec
) -> DataFrame:
    """Breast operations of eligible tumours within the surgery window after diagnosis."""
    return _operations_in_window(eligible, surgeries, spec).join(op_flags, "surgery_id", "inner").select(
        "tumor_id", "surgery_id", "procedure_id", "days", "mast_m", "bcs_m"
    )


def _operations_in_window(eligible: DataFrame, surgeries: DataFrame, spec: StudySpec) -> DataFrame:
    lo, hi = spec.surgery_window_days
    return events_in_window(
        eligible.select("tumor_id", "diagnosis_date"),
        surgeries.select("tumor_id", "surgery_id", "surgery_date"),
        "tumor_id", "diagnosis_date", "surgery_date", lo, hi,
    )


def operation_kinds(op_flags: DataFrame) -> DataFrame:
    """One row per operation: 1 if any of its procedure records is a mastectomy, or a BCS.

    The override of BCS by mastectomy has already been applied per record.
    """
    return op_flags.groupBy("surgery_id").agg(F.max("mast_m").alias("mast_m"), F.max("bcs_m").alias("bcs_m"))


def first_operation_days(
    eligible: DataFrame, surgeries: DataFrame, op_flags: DataFrame, spec: StudySpec
) -> DataFrame:
    """``first_surgery_days`` of the operations in the window, joined one row per operation.

    Every procedure record of an operation has the operation's day, so the
    first day of each kind depends only on whether the operation has a
    record of that kind.  Rolling the records up per operation first (with
    partial aggregation, leaving the result partitioned on the join key)
    shrinks the join from procedure records to operations.  Same result as
    ``first_surgery_days(surgeries_in_window(...))``.
    """
    ops = _operations_in_window(eligible, surgeries, spec)
    return first_surgery_days(ops.join(operation_kinds(op_flags), "surgery_id", "inner"))


def first_surgery_days(window_rows: DataFrame) -> DataFrame:
    """Day of the first mastectomy and of the first BCS per tumour (null if none)."""
    return window_rows.groupBy("tumor_id").agg(
        F.min(F.when(F.col("mast_m") == 1, F.col("days"))).alias("mast_day"),
        F.min(F.when(F.col("bcs_m") == 1, F.col("days"))).alias("bcs_day"),
    )


def sequence_label(mast_day="mast_day", bcs_day="bcs_day"):
    """``bet``, ``mast``, ``mast+bet``, ``bet+mast``; null for a same-day tie."""
    m, b = F.col(mast_day), F.col(bcs_day)
    return (
        F.when(m.isNull() & b.isNotNull(), F.lit("bet"))
        .when(m.isNotNull() & b.isNull(), F.lit("mast"))
        .when(m < b, F.lit("mast+bet"))
        .when(m > b, F.lit("bet+mast"))
    )


def treatment_sequence(first_days: DataFrame) -> DataFrame:
    return first_days.withColumn("sequence", sequence_label())


def bcs_cohort(eligible: DataFrame, sequence: DataFrame) -> DataFrame:
    """Eligible tumours treated by breast-conserving surgery alone within the window."""
    bet = sequence.filter(F.col("sequence") == "bet").select("tumor_id", "bcs_day", "sequence")
    return eligible.join(bet, "tumor_id", "inner")


def with_death_date(df: DataFrame, patients_first: DataFrame, spec: StudySpec) -> DataFrame:
    """Add ``death_date`` (and ``deceased``) from each patient's authoritative row.

    A missing patient row, a null flag or a death flag without a date mean
    alive.  Both sides are keyed by patient, so after the first-per-patient
    steps this join needs no further shuffle.
    """
    vital = patients_first.select(
        "patient_id",
        "deceased",
        F.when(F.col("deceased") == spec.death_flag, F.col("vital_date")).alias("death_date"),
    )
    return df.join(vital, "patient_id", "left")


def mastectomy_denominator(eligible: DataFrame, sequence: DataFrame, spec: StudySpec) -> DataFrame:
    """Every eligible tumour followed at least the minimum time, marked if mastectomy came first.

    Operated or not and at any stage: this is the denominator of the
    district mastectomy rate.  No upper cap on follow-up applies here.
    ``eligible`` carries ``death_date`` (see ``with_death_date``).
    """
    end = F.lit(spec.study_end)
    seq = sequence.select("tumor_id", "sequence")
    return (
        eligible.select("patient_id", "tumor_id", "district_id", "diagnosis_year", "diagnosis_date", "death_date")
        .filter(F.datediff(F.least(F.col("death_date"), end), F.col("diagnosis_date")) >= spec.min_follow_up_days)
        .join(seq, "tumor_id", "left")
        .select(
            "patient_id", "tumor_id", "district_id", "diagnosis_year",
            F.when(F.col("sequence").isin("mast", "mast+bet"), 1).otherwise(0).alias("mast"),
        )
    )


def mastectomy_rate_panel(denominator: DataFrame, spec: StudySpec) -> DataFrame:
    """Mastectomies per 100 eligible tumours per district and diagnosis year."""
    return (
        denominator.filter(F.col("district_id").isNotNull())
        .groupBy("district_id", "diagnosis_year")
        .agg(F.count(F.lit(1)).alias("tumours"), F.sum("mast").cast("bigint").alias("mastectomies"))
        .withColumn("rate", rounded_ratio("mastectomies", "tumours", 100.0, spec.rate_digits))
    )
