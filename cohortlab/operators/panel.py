"""Yearly panel operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carry_forward(
    panel: DataFrame,
    year: str,
    keep_from: int,
    base: int,
    through: int,
    start: int,
) -> DataFrame:
    """Keep years ``keep_from..base``, copy the ``base`` year to every year up to ``through``.

    Later real rows are discarded in favour of the copies, and the result is
    limited to ``start..through``.  Written as a single ``explode`` of a year
    sequence: no self-join and no shuffle.
    """
    y = F.col(year)
    years = F.when(y == base, F.sequence(y, F.lit(through))).otherwise(F.array(y))
    cols = [c for c in panel.columns if c != year]
    return (
        panel.filter(y.between(keep_from, base))
        .select(*cols, F.explode(years).alias(year))
        .filter(F.col(year).between(start, through))
        .select(*panel.columns)
    )
