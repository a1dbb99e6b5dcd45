"""Named jobs of the study: one function per result table, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the ten input tables as Parquet
(``tumors.parquet``, ``patients.parquet``, ...).  Jobs of a single stage build a
lazy plan over the whole tables.  Jobs past the treatment sequence store shared
stages, and model jobs run the fit, when they are called.

The analytic cohort and the three reports are written as well as returned: to a
new folder under the one that the session setting ``cohortlab.output.dir`` names,
or under the warehouse folder without it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import clinical
from .operators.lineage import materialize
from .plans import cohort as C
from .plans import describe as D
from .plans import model as M
from .plans import regional as R
from .plans import variation as V
from .plans.balance import balance
from .plans.hazards import hazard_ratios
from .plans.imputation import rates_with_imputed_stage
from .plans.multilevel import multilevel_odds
from .plans.outcomes import with_follow_up
from .plans.plausibility import plausibility_report
from .plans.refits import bootstrap_limits, variation_by_factor
from .plans.study import EXCLUSION_COLUMNS, CohortBuild, with_clinical_recodes
from .plans.survival import start_curves, surgical_group_outcomes, survival_curves
from .sources.files import write_report
from .sources.regional_files import read_regional_files
from .sources.registry import Tables
from .spec import DEFAULT_SPEC, StudySpec


def study(
    spark: SparkSession, data_dir: str, spec: StudySpec = DEFAULT_SPEC, reuse: bool = True,
    clinical: bool = True, regional_dir: str | None = None,
) -> CohortBuild:
    """A cohort build over the tables of ``data_dir``; regional tables come from text files if a folder is given."""
    tables = Tables(spark, data_dir)
    if regional_dir is not None:
        tables = tables.replaced(read_regional_files(spark, regional_dir))
    return CohortBuild(tables, spec, reuse=reuse, clinical=clinical)


def _lazy(spark: SparkSession, data_dir: str) -> CohortBuild:
    """A build for jobs that need a single stage: one lazy plan, nothing stored."""
    return study(spark, data_dir, reuse=False)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def output_path(spark: SparkSession, name: str) -> str:
    """A new path for one output of one run."""
    folder = spark.conf.get("cohortlab.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _reported(report: DataFrame, name: str, order: tuple[str, ...] = ()) -> DataFrame:
    """Write a report and return its rows, computed once."""
    report = materialize(report)
    write_report(report, output_path(report.sparkSession, name), order)
    return report.orderBy(*order).drop(*[c for c in order if c.startswith("_")]) if order else report


# Registry cohort ---------------------------------------------------------

def eligible_tumors(spark: SparkSession, data_dir: str) -> DataFrame:
    """First breast tumour per patient within the study's site, state, year and age limits."""
    return _lazy(spark, data_dir).eligible_tumours.select(*C.ELIGIBLE_COLUMNS)


def patients_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authoritative vital status per patient (first exported row)."""
    return _lazy(spark, data_dir).patients_first


def procedure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mastectomy and breast-conserving flags for every procedure code row."""
    return C.procedure_flags(_tables(spark, data_dir).procedures, DEFAULT_SPEC)


def operation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags per procedure record, mastectomy overriding breast-conserving surgery."""
    return _lazy(spark, data_dir).operation_flags


def surgeries_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breast operations of eligible tumours 0-182 days after diagnosis."""
    return _lazy(spark, data_dir).surgeries_in_window


def first_surgery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """First mastectomy day and first breast-conserving day per operated eligible tumour."""
    return _lazy(spark, data_dir).first_surgery_days


def treatment_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order of mastectomy and breast-conserving surgery per operated eligible tumour."""
    return _lazy(spark, data_dir).sequence


def bcs_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible tumours treated by breast-conserving surgery alone."""
    return study(spark, data_dir, clinical=False).bcs.select(*C.ELIGIBLE_COLUMNS, "bcs_day")


def mastectomy_denominator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible tumours with at least a year of follow-up, marked if mastectomy came first."""
    return study(spark, data_dir, clinical=False).denominator


def mastectomy_rate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mastectomies per 100 eligible tumours per district and diagnosis year."""
    return study(spark, data_dir, clinical=False).mastectomy_panel


def first_radiotherapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """First radiotherapy start within a year of diagnosis per BCS tumour, with receipt flag."""
    return study(spark, data_dir, clinical=False).radiotherapy.select("tumor_id", "rt_day", "rt")


def follow_up_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Censored follow-up days and death status per BCS tumour."""
    b = study(spark, data_dir, clinical=False)
    return with_follow_up(b.bcs.select("tumor_id", "patient_id", "diagnosis_date", "death_date"), b.spec).select(
        "tumor_id", "patient_id", "death_date", "status", "fu_days"
    )


def bcs_rt_share_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of BCS patients per district starting radiotherapy within a year (30+ cases)."""
    from .operators.grouping import group_rates

    b = study(spark, data_dir, clinical=False)
    return group_rates(b.radiotherapy, "district_id", "rt", b.spec.min_district_cases)


def mastectomy_cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radiotherapy and follow-up of mastectomy-first and breast-conserving tumours, by the same rules."""
    b = study(spark, data_dir, clinical=False)
    return surgical_group_outcomes(b.eligible, b.sequence, b.t.radiation, b.spec)


def survival_by_surgery_and_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival from the first to the second year after diagnosis by surgical group and radiotherapy."""
    return survival_curves(mastectomy_cohort_outcomes(spark, data_dir))


def death_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard ratios of death in the second year by surgery, radiotherapy, age, stage and grade."""
    b = study(spark, data_dir)
    patients = with_clinical_recodes(b.eligible)
    return hazard_ratios(
        surgical_group_outcomes(patients, b.sequence, b.t.radiation, b.spec, ("age_rounded", "stage", "grade")), b.spec.z_value
    )


def rt_start_curves_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each age group that has started radiotherapy, or died before, by day after surgery."""
    b = study(spark, data_dir, clinical=False)
    patients = b.bcs.withColumn("age_group", clinical.age_group(clinical.age_rounded("age")))
    return start_curves(patients, b.t.radiation, b.spec)


def rt_rates_with_imputed_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radiotherapy rate per stage of all breast-conserving patients, missing stages imputed."""
    b = study(spark, data_dir)
    followed = with_follow_up(b.radiotherapy, b.spec).filter(F.col("fu_days").isNotNull())
    return rates_with_imputed_stage(with_clinical_recodes(followed))


def eligibility_by_derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients who are eligible by the supplied year, age and state, by derived ones, or both."""
    return C.eligibility_by_derived_fields(_tables(spark, data_dir).tumors, DEFAULT_SPEC)


def registry_plausibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows that a study can't link, date or recognise, per table and problem."""
    return plausibility_report(_tables(spark, data_dir), DEFAULT_SPEC)


# Clinical recodes over every tumour -------------------------------------

def t_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumour size category per tumour."""
    return _tables(spark, data_dir).tumors.select("tumor_id", clinical.t_category().alias("t"))


def n_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lymph node category per tumour."""
    return _tables(spark, data_dir).tumors.select("tumor_id", clinical.n_category().alias("n"))


def m_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distant metastasis category per tumour."""
    return _tables(spark, data_dir).tumors.select("tumor_id", clinical.m_category().alias("m"))


def nodal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether lymph nodes are affected, per tumour."""
    return _tables(spark, data_dir).tumors.select(
        "tumor_id", clinical.nodal_status(clinical.n_category()).alias("nodes")
    )


def uicc_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """UICC stage per tumour from cleaned T, N and M."""
    return (
        _tables(spark, data_dir)
        .tumors.select(
            "tumor_id",
            clinical.t_category().alias("t"),
            clinical.n_category().alias("n"),
            clinical.m_category().alias("m"),
        )
        .withColumn("stage", clinical.uicc_stage(F.col("t"), F.col("n"), F.col("m")))
    )


def grade_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three grade groups per tumour."""
    return _tables(spark, data_dir).tumors.select("tumor_id", clinical.grade_group().alias("grade"))


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded age and age band per tumour."""
    return (
        _tables(spark, data_dir)
        .tumors.select("tumor_id", clinical.age_rounded().alias("age_rounded"))
        .withColumn("age_group", clinical.age_group(F.col("age_rounded")))
    )


def histology_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histology group per tumour."""
    return _tables(spark, data_dir).tumors.select("tumor_id", clinical.histology_group().alias("histology"))


def tumor_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """State abbreviation and East/West flag per eligible tumour."""
    return R.tumor_region(_lazy(spark, data_dir).eligible_tumours)


# Regional lookups --------------------------------------------------------

def deprivation_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprivation panel 2013-2023 with 2021 carried forward."""
    return R.deprivation_carry_forward(_tables(spark, data_dir).deprivation, DEFAULT_SPEC)


def ses_group_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socioeconomic group per district and year."""
    return R.ses_group_panel(_tables(spark, data_dir).deprivation, DEFAULT_SPEC)


def postcode_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """One district per postcode (first listed)."""
    return R.postcode_district(_tables(spark, data_dir).postcodes)


def centre_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts holding at least one certified breast centre."""
    t = _tables(spark, data_dir)
    return R.centre_districts(t.centres, t.postcodes)


def district_centre_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre presence flag for every indicator district."""
    t = _tables(spark, data_dir)
    return R.district_centre_flag(t.indicators, t.centres, t.postcodes)


def indicators_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional indicators with decimal-comma text read as numbers."""
    return R.indicators_parsed(_tables(spark, data_dir).indicators)


def district_types_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """District location and settlement types from the sheet export."""
    return R.district_types_clean(_tables(spark, data_dir).district_types)


def district_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attribute row per district; fails on a repeated district key."""
    t = _tables(spark, data_dir)
    return R.district_attributes(t.indicators, t.district_types, DEFAULT_SPEC)


def centre_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre category per indicator district."""
    t = _tables(spark, data_dir)
    return R.centre_location(t.indicators, t.district_types, t.centres, t.postcodes, DEFAULT_SPEC)


def lookup_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys that occur more than once (empty when the lookups are safe)."""
    t = _tables(spark, data_dir)
    return R.lookup_key_check(t.indicators, t.district_types, t.deprivation, DEFAULT_SPEC)


def regional_panel(spark: SparkSession, files_dir: str) -> DataFrame:
    """Regional covariates per district and year from a folder of text files (see ``sources/regional_files.py``)."""
    return R.regional_panel(Tables.from_frames(spark, read_regional_files(spark, files_dir)), DEFAULT_SPEC)


# Exclusions, trimming and the analytic cohort ---------------------------

def cohort_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """BCS patients passing the patient-level study exclusions."""
    return study(spark, data_dir).exclusions.select(*EXCLUSION_COLUMNS)


def district_case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, treated cases and radiotherapy share per district with 30+ cases."""
    return study(spark, data_dir).case_rates


def district_rate_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR and Tukey fences of the district radiotherapy shares."""
    return study(spark, data_dir).fences


def trimmed_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts kept for analysis (share strictly above the lower fence)."""
    return study(spark, data_dir).trimmed


def district_rt_funnel_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact control limits of each district's radiotherapy share for a funnel plot."""
    return V.funnel_limits(materialize(study(spark, data_dir).trimmed))


def rt_waiting_time_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from surgery to radiotherapy per district of the final cohort."""
    b = study(spark, data_dir)
    kept = b.exclusions.join(b.trimmed.select("district_id"), "district_id", "left_semi")
    return V.waiting_times(kept, b.t.radiation, b.spec)


def analytic_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patient of the final BCS cohort with all analysis variables."""
    path = output_path(spark, "analytic_cohort")
    study(spark, data_dir).cohort.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def pooled_rt_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated patients, patients and radiotherapy rate over the analytic cohort."""
    return study(spark, data_dir).pooled


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient counts at each step of the cohort build."""
    return study(spark, data_dir).funnel()


# Descriptive tables -------------------------------------------------------

def categorical_summary_by_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and column percentages of categorical cohort variables by radiotherapy receipt."""
    return D.categorical_summary(study(spark, data_dir).stored_cohort)


def median_summary_by_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of numeric cohort variables by radiotherapy receipt."""
    return D.median_summary(study(spark, data_dir).stored_cohort)


def smd_continuous_by_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means, SDs and standardized mean differences of numeric variables."""
    return D.smd_continuous(study(spark, data_dir).stored_cohort)


def smd_categorical_by_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized mean difference of each categorical variable."""
    return D.smd_categorical(study(spark, data_dir).stored_cohort)


def baseline_table_by_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline characteristics table by radiotherapy receipt, with SMDs."""
    table = study(spark, data_dir).baseline_table(with_order=True)
    return _reported(table, "table1_baseline_by_rt", ("_row", "_sub"))


# Rate model -----------------------------------------------------------------

def stratum_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model strata of the analytic cohort with size, treated count and covariates."""
    return study(spark, data_dir).strata


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed levels of each model factor in declared order."""
    return study(spark, data_dir).levels_table


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model design per stratum: indicator and rescaled numeric term columns."""
    return study(spark, data_dir).design


def poisson_rt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson model coefficients with model-based and district-clustered SEs."""
    return study(spark, data_dir).coefficients()


def cluster_robust_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-clustered sandwich covariance of the model coefficients."""
    b = study(spark, data_dir)
    return M.covariance_table(spark, b.fit)


def rt_rate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence rate ratios with clustered 95 % limits."""
    return _reported(study(spark, data_dir).rate_ratios(), "model_irr")


def expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-expected treated count per stratum."""
    return study(spark, data_dir).expected


def district_rt_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against expected radiotherapy rate per district."""
    return _reported(study(spark, data_dir).district_rates(), "district_rt_rates", ("kreis_id",))


def rt_variation_beyond_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the district rates vary beyond chance, before and after adjustment by the model."""
    return study(spark, data_dir).variation()


def rt_variation_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the variation between districts each patient or regional factor explains."""
    b = study(spark, data_dir)
    return variation_by_factor(b.design, b.fit, b.levels)


def rt_rate_ratio_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate ratios with limits from refitting the model on resampled districts."""
    b = study(spark, data_dir)
    return bootstrap_limits(b.design, b.fit)


def multilevel_rt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of radiotherapy among patients of one district, and how much districts differ."""
    b = study(spark, data_dir)
    return multilevel_odds(b.design, b.fit, b.spec.z_value)


def shrunken_district_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """District radiotherapy rates for maps and rankings: small districts lean on the model."""
    return study(spark, data_dir).shrunken_rates()


def rt_spatial_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether neighbouring districts resemble each other in radiotherapy use."""
    return study(spark, data_dir).spatial_clustering()


def balance_after_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between treated and untreated patients, before and after weighting by the chance of treatment."""
    b = study(spark, data_dir)
    return balance(b.design, b.fit)


# Reports ----------------------------------------------------------------------

REPORTS = ("table1_baseline_by_rt", "model_irr", "district_rt_rates")


def write_reports(
    spark: SparkSession, data_dir: str, out_dir: str, regional_dir: str | None = None
) -> dict[str, str]:
    """Build the cohort once and write the study's outputs under ``out_dir``.

    Writes the analytic cohort as a Parquet table and three ';'-separated
    reports with a header and ``NA`` for missing values: the baseline table,
    the rate ratios and the observed-versus-expected district rates.  All of
    them come from one ``CohortBuild``, so the cohort and the fit are computed
    once.  Outputs that already exist are not replaced; the write fails.
    Returns the path of each output.
    """
    b = study(spark, data_dir, regional_dir=regional_dir)
    out = out_dir.rstrip("/")
    paths = {"analytic_cohort": f"{out}/analytic_cohort"}
    b.stored_cohort.write.mode("errorifexists").parquet(paths["analytic_cohort"])
    outputs = {
        "table1_baseline_by_rt": (b.baseline_table(with_order=True), ("_row", "_sub")),
        "model_irr": (b.rate_ratios(), ()),
        "district_rt_rates": (b.district_rates(), ("kreis_id",)),
    }
    for name, (df, order) in outputs.items():
        paths[name] = f"{out}/{name}"
        write_report(df, paths[name], order)
    return paths
