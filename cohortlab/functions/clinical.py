"""Clinical recodes as column expressions: TNM cleaning, UICC stage, grade, age, histology.

Each function maps raw registry columns to one derived column.  They are pure
``when`` / ``substring`` / ``contains`` expressions, evaluated row by row inside
the generated code of the projection that uses them, with no join or shuffle.
Matching is case-sensitive on purpose: the registry's raw conventions are lower
case for TNM and upper case for the letter grades, and other spellings are
treated as unknown rather than silently folded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import round_half_even


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_char(c) -> Column:
    return F.substring(_col(c), 1, 1)


def contains_any(c, fragments) -> Column:
    """1 when the text contains any fragment as a substring, else 0 (null text gives 0)."""
    text = _col(c)
    cond = None
    for frag in fragments:
        term = text.contains(frag)
        cond = term if cond is None else (cond | term)
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)


def _null_if_in(c: Column, values) -> Column:
    return F.when(~c.isin(*values), c)


def t_category(t_p="t_p", t_c="t_c") -> Column:
    """T from the pathological value, falling back to the clinical one.

    The first pathological character is used unless it is ``u`` or ``x`` (or
    missing); then the first clinical character.  ``a`` and ``x`` from either
    source end as missing.  A pathological ``a`` does not fall back.
    """
    tp = first_char(t_p)
    t = F.when(tp.isNull() | tp.isin("u", "x"), first_char(t_c)).otherwise(tp)
    return _null_if_in(t, ("a", "x"))


def n_category(n_p="n_p", n_c="n_c") -> Column:
    """N with micrometastasis as ``1mi``; pathological first, unknown becomes ``0``."""
    np_, nc = _col(n_p), _col(n_c)
    from_p = F.when(np_.contains("mi") & np_.contains("1"), F.lit("1mi")).otherwise(first_char(np_))
    from_p = _null_if_in(from_p, ("u", "(", "x"))
    from_c = F.when(nc.contains("mi"), F.lit("1mi")).otherwise(first_char(nc))
    from_c = _null_if_in(from_c, ("x",))
    return F.coalesce(from_p, from_c, F.lit("0"))


def m_category(m_p="m_p", m_c="m_c") -> Column:
    """M, pathological first; unknown, ``x`` and ``9`` become ``0``.

    A pathological ``9`` does not fall back to the clinical value.
    """
    m = F.coalesce(_null_if_in(first_char(m_p), ("x",)), _null_if_in(first_char(m_c), ("x",)))
    return F.when(m.isNull() | (m == "9"), F.lit("0")).otherwise(m)


def nodal_status(n: Column) -> Column:
    """``not affected`` for N ``0``, ``affected`` for any other value."""
    return F.when(n == "0", F.lit("not affected")).otherwise(F.lit("affected"))


# UICC stage of M0 tumours by (T, N): the rules of the 8th edition used by the
# study, as (t, n, stage).  N3 gives IIIC for every T, M1 gives IV.
UICC_M0_RULES = (
    ("i", "0", "0"),
    ("1", "0", "IA"),
    ("1", "1mi", "IB"),
    ("0", "1mi", "IB"),
    ("2", "0", "IIA"),
    ("1", "1", "IIA"),
    ("0", "1", "IIA"),
    ("3", "0", "IIB"),
    ("2", "1", "IIB"),
    ("2", "1mi", "IIB"),
    ("3", "1", "IIIA"),
    ("3", "1mi", "IIIA"),
    ("3", "2", "IIIA"),
    ("2", "2", "IIIA"),
    ("1", "2", "IIIA"),
    ("0", "2", "IIIA"),
    ("4", "0", "IIIB"),
    ("4", "1", "IIIB"),
    ("4", "1mi", "IIIB"),
    ("4", "2", "IIIB"),
)


def uicc_stage(t: Column, n: Column, m: Column) -> Column:
    """Stage from cleaned T, N and M; unknown combinations give null.

    The M0 rules are one literal map keyed by ``T|N``, so each of T, N and M
    is referenced only a few times and the expression stays small when the
    optimizer inlines the cleaned categories or pushes a stage filter down.
    """
    pairs = []
    for tv, nv, stage in UICC_M0_RULES:
        pairs += [F.lit(f"{tv}|{nv}"), F.lit(stage)]
    by_t_and_n = F.try_element_at(F.create_map(*pairs), F.concat(t, F.lit("|"), n))
    return (
        F.when(m == "1", F.lit("IV"))
        .when((m == "0") & (n == "3"), F.lit("IIIC"))
        .when(m == "0", by_t_and_n)
    )


# Grade codes: well/moderately differentiated, poorly differentiated.
GRADE_WELL = ("1", "2", "L", "M")
GRADE_POOR = ("3", "4", "H")


def grade_group(grading="grading") -> Column:
    g = _col(grading)
    return (
        F.when(g.isin(*GRADE_WELL), F.lit("well/moderately"))
        .when(g.isin(*GRADE_POOR), F.lit("poorly"))
        .otherwise(F.lit("unknown"))
    )


def age_rounded(age="age") -> Column:
    """Age rounded to whole years, exact halves to the even year (40.5 gives 40)."""
    return round_half_even(_col(age), 0).cast("int")


# Upper bounds (inclusive) of the age bands on the rounded age, with labels.
AGE_BANDS = (
    (40, "18-39"), (44, "40-44"), (49, "45-49"), (54, "50-54"), (59, "55-59"),
    (64, "60-64"), (69, "65-69"), (74, "70-74"), (79, "75-79"),
)
AGE_TOP_LABEL = "80+"


def age_group(
    r: Column, bands: Sequence[tuple[float, str]] = AGE_BANDS, top: str | None = AGE_TOP_LABEL, above: float = 0
) -> Column:
    """Right-closed bands of the rounded age, the ten of the study by default.

    ``bands`` are (upper bound, label) in rising order; ``top`` labels what is
    beyond the last one. A missing age and one that isn't over ``above`` give null.
    """
    expr = F.when(r.isNull() | (r <= above), F.lit(None).cast("string"))
    for upper, label in bands:
        expr = expr.when(r <= upper, F.lit(label))
    return expr.otherwise(F.lit(top))


# Morphology fragments of the histology groups, the later entry winning.
HISTOLOGY_CODES = (("8500", "ductal"), ("8520", "lobular"), ("8480", "mucous"))


def histology_group(morphology="morphology") -> Column:
    m = _col(morphology)
    expr = None
    for code, label in reversed(HISTOLOGY_CODES):
        cond = m.contains(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit("other"))
