"""The whole cohort build, from registry and regional tables to the analytic cohort.

``CohortBuild`` names every intermediate result of the study as a
DataFrame.  Each stage is a lazy Catalyst plan over the stages before it, so
filters are pushed into the scans and unused columns are pruned.

Shuffle layout of the build (registry tables grow, lookups do not):

* tumours -> by patient (first tumour per patient), joined with the first
  patient row on the same key;
* operations and procedure codes -> by operation, then by tumour, reduced to
  one row per tumour before they meet the cohort;
* radiotherapy series -> joined on tumour keys and reduced to one row per
  tumour (partial aggregation), then left-joined back;
* district lookups (a few hundred rows each) are broadcast when the row
  count of their source file is under a bound; district-level results
  derived from the registry (case rates, mastectomy rates) are left to
  adaptive execution, which broadcasts them at run time once their real size
  is known.

``CohortBuild(reuse=True)`` stores the stages that several later stages read
(eligible tumours, treatment sequences, the cohort after exclusions), so
their scans and shuffles run once per build.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clinical
from ..functions.numeric import ratio
from ..functions.regional import east_flag, state_abbreviation
from ..operators.grouping import group_rates, quartile_fences
from ..operators.joins import lookup_join, require_unique_keys
from ..operators.lineage import materialize
from ..sources.registry import Tables
from ..spec import DEFAULT_SPEC, StudySpec
from . import cohort as C
from . import describe as D
from . import model as M
from . import regional as R
from . import variation as V
from .neighbours import neighbour_pairs, spatial_clustering
from .outcomes import with_first_radiotherapy, with_follow_up
from .shrinkage import shrunken_rates

ANALYTIC_COLUMNS = (
    "patient_id", "tumor_id", "district_id", "diagnosis_year", "state", "deceased", "bcs_day",
    "sequence", "rt", "rt_day", "fu_days", "status", "age_rounded", "age_group", "stage",
    "histology", "grade", "nodes", "region", "east", "ses_group", "has_centre", "centre",
    "beds", "mortality_female", "location_type", "mastectomy_rate",
)
EXCLUSION_COLUMNS = (
    "patient_id", "tumor_id", "district_id", "diagnosis_year", "state", "age_rounded",
    "stage", "ses_group", "rt",
)
FUNNEL_STEPS = (
    "eligible", "seq_bet", "seq_bet+mast", "seq_mast", "seq_mast+bet", "seq_tie", "bcs_cohort",
    "treated_in_year", "after_exclusions", "districts_30", "districts_kept", "final_cohort",
    "final_treated",
)


def with_clinical_recodes(df: DataFrame) -> DataFrame:
    """Add cleaned T/N/M, stage, nodes, grade, age, histology, region and East flag."""
    t = clinical.t_category("t_p", "t_c")
    n = clinical.n_category("n_p", "n_c")
    m = clinical.m_category("m_p", "m_c")
    return (
        df.withColumns({"t": t, "n": n, "m": m, "age_rounded": clinical.age_rounded("age")})
        .withColumns(
            {
                "stage": clinical.uicc_stage(F.col("t"), F.col("n"), F.col("m")),
                "nodes": clinical.nodal_status(F.col("n")),
                "grade": clinical.grade_group("grading"),
                "age_group": clinical.age_group(F.col("age_rounded")),
                "histology": clinical.histology_group("morphology"),
                "region": state_abbreviation("state"),
                "east": east_flag("state"),
            }
        )
    )


class CohortBuild:
    """Named stages of the study for one set of input tables.

    With ``reuse=True`` the stages that feed several later stages (the
    eligible tumours, the treatment sequences and the cohort after
    exclusions) are materialised once when first asked for, so that the
    trimming statistics, the final cohort and the mastectomy rates do not
    each replay the scans and shuffles of the registry tables.  With
    ``reuse=False`` everything stays one lazy plan, which suits a job that
    asks for a single stage.  ``clinical=False`` leaves the clinical columns
    out of the stored tumours, for results that need no clinical recodes.
    """

    def __init__(self, tables: Tables, spec: StudySpec = DEFAULT_SPEC, reuse: bool = True, clinical: bool = True):
        self.t = tables
        self.spec = spec
        self.reuse = reuse
        self.clinical = clinical

    def _shared(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.reuse else df

    # Registry cohort -----------------------------------------------------
    @cached_property
    def eligible_tumours(self) -> DataFrame:
        """First eligible tumour per patient, as a lazy plan."""
        return C.eligible_tumors(self.t.tumors, self.spec, self.clinical)

    @cached_property
    def eligible(self) -> DataFrame:
        """Eligible tumours with the patient's vital status (``deceased``, ``death_date``)."""
        return self._shared(C.with_death_date(self.eligible_tumours, self.patients_first, self.spec))

    @property
    def _eligible_keys(self) -> DataFrame:
        # The stored stage when there is one; otherwise the plan without the
        # vital-status join, which event windows do not need.
        return self.eligible if self.reuse else self.eligible_tumours

    @cached_property
    def patients_first(self) -> DataFrame:
        return C.patients_first_row(self.t.patients)

    @cached_property
    def operation_flags(self) -> DataFrame:
        return C.operation_flags(self.t.procedures, self.spec)

    @cached_property
    def surgeries_in_window(self) -> DataFrame:
        return C.surgeries_in_window(self._eligible_keys, self.t.surgeries, self.operation_flags, self.spec)

    @cached_property
    def first_surgery_days(self) -> DataFrame:
        return C.first_operation_days(self._eligible_keys, self.t.surgeries, self.operation_flags, self.spec)

    @cached_property
    def sequence(self) -> DataFrame:
        return self._shared(C.treatment_sequence(self.first_surgery_days))

    @cached_property
    def bcs(self) -> DataFrame:
        """BCS-only cohort with the raw clinical columns and the sequence label."""
        return C.bcs_cohort(self.eligible, self.sequence)

    @cached_property
    def denominator(self) -> DataFrame:
        return C.mastectomy_denominator(self.eligible, self.sequence, self.spec)

    @cached_property
    def mastectomy_panel(self) -> DataFrame:
        return C.mastectomy_rate_panel(self.denominator, self.spec)

    # Regional lookups ----------------------------------------------------
    @cached_property
    def ses_panel(self) -> DataFrame:
        return R.ses_group_panel(self.t.deprivation, self.spec)

    # Outcomes, recodes and exclusions -----------------------------------
    @cached_property
    def radiotherapy(self) -> DataFrame:
        """BCS cohort with ``rt_day`` and ``rt``."""
        return with_first_radiotherapy(self.bcs, self.t.radiation, self.spec)

    @cached_property
    def enriched(self) -> DataFrame:
        """BCS cohort with outcomes, clinical recodes and the socioeconomic group."""
        ses = require_unique_keys(
            self.ses_panel.select(
                "district_id", F.col("year").alias("diagnosis_year"), "ses_group"
            ),
            ["district_id", "diagnosis_year"],
            "deprivation",
        )
        df = with_follow_up(self.radiotherapy, self.spec)
        df = with_clinical_recodes(df)
        # The carried-forward panel has at most three rows per source row.
        bound = 3 * self.t.rows("deprivation")
        return lookup_join(df, ses, ["district_id", "diagnosis_year"], bound, self.spec.broadcast_max_rows)

    @cached_property
    def exclusions(self) -> DataFrame:
        s = self.spec
        lo, hi = s.diagnosis_years
        kept = self.enriched.filter(
            (F.col("age_rounded") > s.min_rounded_age_exclusive)
            & F.col("diagnosis_year").between(lo, hi)
            & F.col("fu_days").isNotNull()
            & F.col("district_id").isNotNull()
            & F.col("ses_group").isNotNull()
            & F.col("stage").isin(*s.analysis_stages)
            & ~F.col("state").isin(*s.excluded_states)
        )
        return self._shared(kept)

    @cached_property
    def case_rates(self) -> DataFrame:
        return group_rates(self.exclusions, "district_id", "rt", self.spec.min_district_cases)

    @cached_property
    def fences(self) -> DataFrame:
        return quartile_fences(self.case_rates, "share", self.spec.fence_k)

    @cached_property
    def trimmed(self) -> DataFrame:
        """Districts with enough cases and a share strictly above the lower fence.

        The fences are a single aggregated row, so the lower fence enters the
        filter as a scalar subquery: computed once, then compared on every
        district row without a join.  No districts give a null fence and an
        empty result.
        """
        return self.case_rates.filter(self.above_lower_fence).select("district_id", "cases", "treated", "share")

    @cached_property
    def above_lower_fence(self) -> Column:
        """True for a case-rate row whose share is strictly above the lower fence."""
        return F.col("share") > self.fences.select("lower_fence").scalar()

    @cached_property
    def cohort(self) -> DataFrame:
        """The analytic cohort: one row per patient of the final BCS cohort."""
        kept = self.exclusions.join(self.trimmed.select("district_id"), "district_id", "left_semi")
        rates = self.mastectomy_panel.select(
            "district_id", "diagnosis_year", F.col("rate").alias("mastectomy_rate")
        )
        df = R.with_district_attributes(kept, self.t, self.spec)
        df = df.join(rates, ["district_id", "diagnosis_year"], "left")
        return df.select(*ANALYTIC_COLUMNS)

    @cached_property
    def pooled(self) -> DataFrame:
        return self.cohort.agg(
            F.count(F.lit(1)).alias("patients"), F.coalesce(F.sum("rt"), F.lit(0)).cast("bigint").alias("treated")
        ).withColumn("rate", ratio("treated", "patients"))

    def funnel(self) -> DataFrame:
        """Patient counts at each step of the build; every step present, 0 when empty."""
        seq = self.sequence.agg(
            *[
                F.count_if(F.col("sequence") == lab).alias(f"seq_{lab}")
                for lab in ("bet", "bet+mast", "mast", "mast+bet")
            ],
            F.count_if(F.col("sequence").isNull()).alias("seq_tie"),
        )

        def n(df: DataFrame, step: str) -> DataFrame:
            return df.agg(F.count(F.lit(1)).alias(step))

        # The radiotherapy stage has one row per BCS tumour, and the kept
        # districts are the case-rate rows above the lower fence, so each
        # of those pairs of steps is one aggregate.
        parts = [
            n(self.eligible, "eligible"),
            seq,
            self.radiotherapy.agg(
                F.count(F.lit(1)).alias("bcs_cohort"), F.count_if(F.col("rt") == 1).alias("treated_in_year")
            ),
            n(self.exclusions, "after_exclusions"),
            self.case_rates.agg(
                F.count(F.lit(1)).alias("districts_30"), F.count_if(self.above_lower_fence).alias("districts_kept")
            ),
            self.cohort.agg(
                F.count(F.lit(1)).alias("final_cohort"), F.count_if(F.col("rt") == 1).alias("final_treated")
            ),
        ]
        # Every part is a single aggregated row.  The first is the base row;
        # each other part enters it as one scalar subquery returning its row
        # as a struct, which Spark computes once and inlines.
        wide = parts[0]
        for i, p in enumerate(parts[1:]):
            packed = f"_part{i}"
            wide = wide.withColumn(packed, p.select(F.struct(*p.columns).alias(packed)).scalar())
            wide = wide.select("*", f"{packed}.*").drop(packed)
        stack = ", ".join(f"'{s}', `{s}`" for s in FUNNEL_STEPS)
        return wide.selectExpr(f"stack({len(FUNNEL_STEPS)}, {stack}) as (step, count)").select(
            "step", F.col("count").cast("bigint").alias("count")
        )

    @cached_property
    def stored_cohort(self) -> DataFrame:
        """The analytic cohort, stored when reused (the descriptive tables read it several times)."""
        return self._shared(self.cohort)

    # Model ----------------------------------------------------------------
    @cached_property
    def strata(self) -> DataFrame:
        """Model strata; stored because the fit makes several passes over them."""
        return materialize(M.stratum_collapse(self.stored_cohort))

    @cached_property
    def levels_table(self) -> DataFrame:
        return M.category_levels(self.strata)

    @cached_property
    def levels(self) -> dict[str, list[str]]:
        return M.level_lists(self.levels_table)

    @cached_property
    def design(self) -> DataFrame:
        return M.design_matrix(self.strata, self.levels)

    @cached_property
    def fit(self) -> M.PoissonFit:
        terms = [name for name, _ in M.term_columns(self.levels)]
        return M.fit_poisson(self.design, terms)

    @cached_property
    def expected(self) -> DataFrame:
        return M.expected_counts(self.design, self.fit, self.spec.expected_digits)

    def coefficients(self) -> DataFrame:
        return M.coefficient_table(self.t.spark, self.fit)

    def rate_ratios(self) -> DataFrame:
        return M.rate_ratios(self.coefficients(), self.spec.z_value, self.spec.irr_digits)

    def district_rates(self) -> DataFrame:
        return M.observed_vs_expected(
            self.expected, M.pooled_rate(self.strata), self.spec.share_digits, self.spec.expected_digits
        )

    def variation(self) -> DataFrame:
        """Variation of the district rates beyond chance, before and after adjustment."""
        return V.variation_beyond_chance(self.strata, self.design, self.fit, M.pooled_rate(self.strata))

    def shrunken_rates(self) -> DataFrame:
        """District rates that lean on the model where a district has few patients."""
        return shrunken_rates(V.model_totals(self.design, self.fit))

    def spatial_clustering(self) -> DataFrame:
        """Whether neighbouring districts resemble each other, before and after adjustment."""
        share = (F.col("observed") / F.col("n")).alias("value")
        off = ((F.col("observed") - F.col("expected")) / F.col("n")).alias("value")
        values = V.crude_totals(self.strata).select(F.lit("crude").alias("basis"), "district_id", share).unionByName(
            V.model_totals(self.design, self.fit).select(F.lit("adjusted").alias("basis"), "district_id", off)
        )
        return spatial_clustering(materialize(values), neighbour_pairs(self.t.postcodes), ("crude", "adjusted"))

    # Descriptive tables ---------------------------------------------------
    def baseline_table(self, with_order: bool = False) -> DataFrame:
        return D.baseline_table(self.stored_cohort, with_order=with_order)
