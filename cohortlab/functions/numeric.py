"""Numeric column expressions: rounding, ratios and tolerant number parsing.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  ANSI mode is assumed to be on: parsing uses ``try_cast`` and
division ``try_divide`` so dirty text or an empty group gives null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with exact ties going to the even digit.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal text of
    a double, which can flip a tie; scaling first and using ``rint`` (IEEE
    round-half-even) matches the usual statistical-package behaviour.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def rounded_ratio(num, den, scale: float = 1.0, digits: int = 0) -> Column:
    """``round_half_even(scale * num / den, digits)`` computed from the raw counts.

    Multiplying the integer numerator before dividing keeps an exact decimal
    tie exactly representable, so ``23/40`` at two digits is a true tie.
    Null when the denominator is 0 or null.
    """
    factor = float(scale) * float(10 ** digits)
    scaled = F.try_divide(_col(num).cast("double") * F.lit(factor), _col(den).cast("double"))
    return F.rint(scaled) / F.lit(float(10 ** digits))


def ratio(num, den) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def parse_decimal_comma(c) -> Column:
    """Read German number text (``'6,81'``) as a double; other text gives null.

    Placeholders for missing values such as ``'.'``, ``'-'``, ``'k.A.'`` or an
    empty string are not numbers and become null.
    """
    text = F.trim(F.regexp_replace(_col(c), ",", "."))
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def digits_to_int(c) -> Column:
    """Integer value of a code made of digits only (``'01001'`` gives 1001), else null."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def whole_number_div(c, divisor: int) -> Column:
    """``floor(number / divisor)`` of a digits-only key, null for other text."""
    return F.floor(_col(c).try_cast("bigint") / F.lit(divisor)).cast("int")
