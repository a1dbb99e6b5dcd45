"""Study specification: every constant that defines the cohort and its reports.

The operators in this package take column names and a ``StudySpec``; nothing
below is hard-wired into the table logic, so the same jobs serve another site,
period or region by passing a different spec.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class StudySpec:
    # ICD-10 site codes of invasive breast cancer with a precise sub-site,
    # matched exactly as the registry delivers them (lower case, no blanks).
    site_codes: tuple[str, ...] = (
        "c50.0", "c50.1", "c50.2", "c50.3", "c50.4", "c50.5", "c50.6",
    )
    states: tuple[int, int] = (1, 16)
    # Use the registry-supplied diagnosis year and state (False), or derive
    # them from the diagnosis date and the first two digits of the district
    # code (True), for extracts that do not carry the supplied fields.
    derive_diagnosis_fields: bool = False
    diagnosis_years: tuple[int, int] = (2020, 2022)
    # Eligible age at diagnosis: min_age <= age < max_age on the supplied age.
    min_age: float = 18.0
    max_age: float = 100.0

    # OPS procedure code fragments: mastectomy and breast-conserving surgery.
    mastectomy_codes: tuple[str, ...] = ("5-877", "5-872", "5-874")
    bcs_codes: tuple[str, ...] = ("5-870",)
    surgery_window_days: tuple[int, int] = (0, 182)

    radiotherapy_window_days: tuple[int, int] = (0, 365)

    study_end: dt.date = dt.date(2023, 12, 31)
    min_follow_up_days: int = 366
    max_follow_up_days: int = 731
    death_flag: str = "j"

    # Deprivation panel: keep first_year..base_year, copy base_year forward.
    deprivation_keep_from: int = 2011
    deprivation_base_year: int = 2021
    deprivation_through: int = 2023
    deprivation_start: int = 2013

    # Patient-level exclusions of the analysis.
    min_rounded_age_exclusive: int = 18
    analysis_stages: tuple[str, ...] = ("IA", "IB", "IIA")
    excluded_states: tuple[int, ...] = (5,)

    # District-level trimming.
    min_district_cases: int = 30
    fence_k: float = 1.5

    # Report rounding.
    rate_digits: int = 1
    share_digits: int = 2
    irr_digits: int = 3
    expected_digits: int = 1
    z_value: float = 1.96

    # Lookup tables smaller than this many rows are broadcast to the joins.
    broadcast_max_rows: int = 1_000_000


DEFAULT_SPEC = StudySpec()
