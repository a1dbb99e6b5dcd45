"""Reference SQL of the study's result tables, used to test the Spark jobs.

Each file in ``sql/`` defines one relation as a plain SELECT over the input
tables (``tumors``, ``patients``, ...) or over other relations of this
folder.  ``reference_sql(name)`` returns a self-contained query: the needed
relations become common table expressions in dependency order.  The SQL is
written for DuckDB and states what each job returns in the simplest way,
without regard to how it would scale.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Relations each SQL file reads besides the input tables.
DEPENDS: dict[str, tuple[str, ...]] = {
    "eligible_clinical": (),
    "eligible_tumors": ("eligible_clinical",),
    "patients_first_row": (),
    "procedure_flags": (),
    "operation_flags": ("procedure_flags",),
    "surgeries_in_window": ("eligible_clinical", "operation_flags"),
    "first_surgery_days": ("surgeries_in_window",),
    "treatment_sequence": ("first_surgery_days",),
    "bcs_full": ("eligible_clinical", "treatment_sequence"),
    "bcs_cohort": ("bcs_full",),
    "vital_status": ("patients_first_row",),
    "mastectomy_denominator": ("eligible_clinical", "vital_status", "treatment_sequence"),
    "mastectomy_rate_panel": ("mastectomy_denominator",),
    "first_radiotherapy": ("bcs_full",),
    "follow_up_status": ("bcs_full", "vital_status"),
    "bcs_rt_share_by_district": ("bcs_full", "first_radiotherapy"),
    "tumor_recodes": (),
    "t_category": ("tumor_recodes",),
    "n_category": ("tumor_recodes",),
    "m_category": ("tumor_recodes",),
    "nodal_status": ("tumor_recodes",),
    "uicc_stage": ("tumor_recodes",),
    "grade_group": ("tumor_recodes",),
    "age_group": ("tumor_recodes",),
    "histology_group": ("tumor_recodes",),
    "tumor_region": ("eligible_clinical",),
    "deprivation_carry_forward": (),
    "ses_group_panel": ("deprivation_carry_forward",),
    "postcode_district": (),
    "centre_districts": ("postcode_district",),
    "district_centre_flag": ("centre_districts",),
    "indicators_parsed": (),
    "district_types_clean": (),
    "district_attributes": ("indicators_parsed", "district_types_clean"),
    "centre_location": ("district_centre_flag", "district_attributes"),
    "lookup_key_check": ("indicators_parsed", "district_types_clean", "deprivation_carry_forward"),
    "bcs_enriched": (
        "bcs_full", "first_radiotherapy", "follow_up_status", "tumor_recodes", "tumor_region",
        "vital_status", "ses_group_panel",
    ),
    "exclusions_full": ("bcs_enriched",),
    "cohort_exclusions": ("exclusions_full",),
    "district_case_rates": ("exclusions_full",),
    "district_rate_fences": ("district_case_rates",),
    "trimmed_districts": ("district_case_rates", "district_rate_fences"),
    "analytic_cohort": (
        "exclusions_full", "centre_districts", "district_types_clean", "indicators_parsed",
        "mastectomy_rate_panel", "trimmed_districts",
    ),
    "pooled_rt_rate": ("analytic_cohort",),
    "cohort_funnel": (
        "eligible_clinical", "treatment_sequence", "bcs_full", "first_radiotherapy", "exclusions_full",
        "district_case_rates", "trimmed_districts", "analytic_cohort",
    ),
    "cohort_long_categorical": ("analytic_cohort",),
    "categorical_summary_by_rt": ("cohort_long_categorical",),
    "median_summary_by_rt": ("analytic_cohort",),
    "smd_continuous_by_rt": ("analytic_cohort",),
    "stratum_collapse": ("analytic_cohort",),
    "mastectomy_cohort_outcomes": ("eligible_clinical", "treatment_sequence", "vital_status"),
    "rt_waiting_time_by_district": ("exclusions_full", "bcs_full", "trimmed_districts"),
    "rt_start_curves_by_age": ("bcs_full", "tumor_recodes", "vital_status"),
    "eligibility_by_derived_fields": (),
    "registry_plausibility_report": (),
    "category_levels": ("analytic_cohort",),
}

# Relations that are helpers of other SQL rather than results of a job.
HELPERS = frozenset(
    {"eligible_clinical", "bcs_full", "vital_status", "tumor_recodes", "bcs_enriched", "exclusions_full",
     "cohort_long_categorical"}
)


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDS[name]:
        _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """A self-contained DuckDB query for the relation ``name``."""
    order: list[str] = []
    _order(name, order)
    ctes = [f"{rel} AS (\n{_body(rel)}\n)" for rel in order[:-1]]
    body = _body(name)
    if not ctes:
        return body
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS result"
    return "WITH " + ",\n".join(ctes) + "\n" + body


def results_with_sql() -> list[str]:
    """Names of the job results that have reference SQL."""
    return [n for n in DEPENDS if n not in HELPERS]
