"""cohortlab: registry cohorts and regional variation in care, as Spark jobs.

Builds a breast-cancer cohort from registry tables (tumours, patients,
operations, procedure codes, radiotherapy), links it to district-level
lookups, and produces a baseline table, Poisson rate ratios with
district-clustered intervals, and observed-versus-expected rates per district.
"""

from .spec import DEFAULT_SPEC, StudySpec

__all__ = ["DEFAULT_SPEC", "StudySpec"]
