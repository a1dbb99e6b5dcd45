"""Regional recodes as column expressions: socioeconomic group, state, East/West, centre type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ses_group(quintile="quintile") -> Column:
    """Socioeconomic group from the deprivation quintile (5 is the most deprived)."""
    q = _col(quintile)
    return (
        F.when(q == 5, F.lit("low"))
        .when(q.between(2, 4), F.lit("middle"))
        .when(q == 1, F.lit("high"))
    )


# Federal states by official number 1-16, as their two-letter abbreviations.
STATE_ABBREVIATIONS = (
    "SH", "HH", "NI", "HB", "NW", "HE", "RP", "BW",
    "BY", "SL", "BE", "BB", "MV", "SN", "ST", "TH",
)
# States numbered above this are the eastern states (Berlin included).
LAST_WESTERN_STATE = 10


def state_abbreviation(state="state") -> Column:
    """Map a state number to its abbreviation by value, null outside 1-16."""
    pairs = []
    for number, abbr in enumerate(STATE_ABBREVIATIONS, start=1):
        pairs += [F.lit(number), F.lit(abbr)]
    return F.try_element_at(F.create_map(*pairs), _col(state))


def east_flag(state="state") -> Column:
    s = _col(state)
    return F.when(s > LAST_WESTERN_STATE, F.lit("yes")).when(s.isNotNull(), F.lit("no"))


def centre_location(has_centre="has_centre", location_type="location_type") -> Column:
    """``none`` unless the district has a centre; else by the district's location type.

    A centre in a district whose type is unknown, or neither central nor
    peripheral, counts as ``none``.
    """
    h, lt = _col(has_centre), _col(location_type)
    # A type naming both counts as central: the central test comes first.
    with_centre = (
        F.when(lt.contains("zentral"), F.lit("central district"))
        .when(lt.contains("peripher"), F.lit("peripheral district"))
        .otherwise(F.lit("none"))
    )
    return F.when(h == 1, with_centre).otherwise(F.lit("none"))
