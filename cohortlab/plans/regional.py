"""Regional lookups: deprivation panel, centres, indicators and district types.

All of these are per-district (or district-year) tables whose size is bounded
by the number of districts, independent of registry size.  Each lookup that
is joined to patients is checked for repeated keys first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import parse_decimal_comma, whole_number_div
from ..functions.regional import centre_location as centre_location_expr
from ..functions.regional import east_flag, ses_group, state_abbreviation
from ..operators.grouping import first_per_group
from ..operators.joins import lookup_join, require_unique_keys
from ..operators.panel import carry_forward
from ..sources.files import drop_label_rows
from ..sources.registry import Tables
from ..spec import StudySpec

INDICATOR_VALUES = ("beds", "mortality_female", "care_dependency", "mortality_male")


def deprivation_carry_forward(deprivation: DataFrame, spec: StudySpec) -> DataFrame:
    """Deprivation panel with the base year copied to the following years."""
    return carry_forward(
        deprivation.select("district_id", "year", "score", "quintile"),
        "year",
        keep_from=spec.deprivation_keep_from,
        base=spec.deprivation_base_year,
        through=spec.deprivation_through,
        start=spec.deprivation_start,
    )


def ses_group_panel(deprivation: DataFrame, spec: StudySpec) -> DataFrame:
    panel = deprivation_carry_forward(deprivation, spec)
    return panel.select("district_id", "year", "quintile", ses_group("quintile").alias("ses_group"))


def postcode_district(postcodes: DataFrame) -> DataFrame:
    """One district per postcode: the row listed first (smallest ``row_seq``)."""
    return first_per_group(
        postcodes.select("postcode", "row_seq", "district_id"), ["postcode"], [F.col("row_seq").asc()]
    ).select("postcode", "district_id")


def centre_districts(centres: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Distinct districts holding at least one certified centre."""
    return (
        centres.select("postcode")
        .join(postcode_district(postcodes), "postcode", "inner")
        .filter(F.col("district_id").isNotNull())
        .select("district_id")
        .distinct()
    )


def indicators_parsed(indicators: DataFrame) -> DataFrame:
    """Indicator values with decimal commas read as numbers; placeholders become null."""
    return indicators.select(
        "district_id", "area_name", *[parse_decimal_comma(c).alias(c) for c in INDICATOR_VALUES]
    )


def district_centre_flag(indicators: DataFrame, centres: DataFrame, postcodes: DataFrame) -> DataFrame:
    """1 for every indicator district that holds a centre, else 0."""
    flagged = centre_districts(centres, postcodes).withColumn("_c", F.lit(1))
    return (
        indicators.select("district_id")
        .join(flagged, "district_id", "left")
        .select("district_id", F.coalesce(F.col("_c"), F.lit(0)).alias("has_centre"))
    )


def district_types_clean(district_types: DataFrame) -> DataFrame:
    """District location and settlement types from the sheet export, label row dropped."""
    return (
        drop_label_rows(district_types, "area_key")
        .select(
            whole_number_div("area_key", 1000).alias("district_id"),
            "location_type",
            "settlement_type",
        )
        .distinct()
    )


def district_attributes(indicators: DataFrame, district_types: DataFrame, spec: StudySpec) -> DataFrame:
    """One row per indicator district with its values and its location and settlement type.

    Fails if a district occurs more than once in either lookup, rather than
    multiplying rows.
    """
    values = require_unique_keys(indicators_parsed(indicators), ["district_id"], "indicators")
    types = require_unique_keys(district_types_clean(district_types), ["district_id"], "district_types")
    return values.join(types, "district_id", "left").select(
        "district_id", *INDICATOR_VALUES, "location_type", "settlement_type"
    )


def centre_location(
    indicators: DataFrame,
    district_types: DataFrame,
    centres: DataFrame,
    postcodes: DataFrame,
    spec: StudySpec,
) -> DataFrame:
    """Centre category per district: none, peripheral district or central district."""
    attrs = district_attributes(indicators, district_types, spec).select("district_id", "location_type")
    return (
        district_centre_flag(indicators, centres, postcodes)
        .join(attrs, "district_id", "left")
        .select(
            "district_id",
            "has_centre",
            "location_type",
            centre_location_expr("has_centre", "location_type").alias("centre"),
        )
    )


def district_lookup(
    indicators: DataFrame,
    district_types: DataFrame,
    centres: DataFrame,
    postcodes: DataFrame,
) -> DataFrame:
    """Everything known per district, in one lookup keyed by district_id.

    It has every district of any source. ``with_district_attributes`` joins it.
    """
    values = require_unique_keys(indicators_parsed(indicators).drop("area_name"), ["district_id"], "indicators")
    types = require_unique_keys(district_types_clean(district_types), ["district_id"], "district_types")
    flags = centre_districts(centres, postcodes).withColumn("has_centre", F.lit(1))
    return values.join(types, "district_id", "full").join(flags, "district_id", "full")


def with_district_attributes(df: DataFrame, tables: Tables, spec: StudySpec) -> DataFrame:
    """Add indicators, types and the centre category by ``district_id``; an unknown district has no centre."""
    lookup = district_lookup(tables.indicators, tables.district_types, tables.centres, tables.postcodes)
    bound = sum(tables.rows(name) for name in ("indicators", "district_types", "centres"))
    return (
        lookup_join(df, lookup, ["district_id"], bound, spec.broadcast_max_rows)
        .withColumn("has_centre", F.coalesce("has_centre", F.lit(0)))
        .withColumn("centre", centre_location_expr("has_centre", "location_type"))
    )


def regional_panel(tables: Tables, spec: StudySpec) -> DataFrame:
    """The study's regional covariates for every district and year of the deprivation panel."""
    panel = require_unique_keys(ses_group_panel(tables.deprivation, spec), ["district_id", "year"], "deprivation")
    return with_district_attributes(panel, tables, spec).select(
        "district_id", "year", "quintile", "ses_group", "has_centre", "centre", *INDICATOR_VALUES,
        "location_type", "settlement_type",
    )


def tumor_region(eligible: DataFrame) -> DataFrame:
    """State abbreviation and East/West flag per tumour."""
    return eligible.select(
        "tumor_id", "state", state_abbreviation("state").alias("region"), east_flag("state").alias("east")
    )


def lookup_key_check(indicators: DataFrame, district_types: DataFrame, deprivation: DataFrame, spec: StudySpec) -> DataFrame:
    """Report every lookup key that occurs on two or more rows (empty means safe to join)."""

    def repeated(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        year = F.col("year") if "year" in keys else F.lit(None).cast("int")
        return (
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(name).alias("lookup"), "district_id", year.alias("year"), "rows")
        )

    return (
        repeated(indicators_parsed(indicators), "indicators", ["district_id"])
        .unionByName(repeated(district_types_clean(district_types), "district_types", ["district_id"]))
        .unionByName(repeated(deprivation_carry_forward(deprivation, spec), "deprivation", ["district_id", "year"]))
    )
