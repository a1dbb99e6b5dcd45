"""Clinical recodes on hand-written values, and the full T x N x M stage grid."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from cohortlab.functions import clinical


def _eval(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_t_category(spark):
    rows = [("x", "2"), ("a", "2"), ("is", None), ("u", "1"), (None, "3"), ("X", "1"), ("1c(m)", None), (None, "a")]
    out = _eval(spark, rows, "t_p string, t_c string", clinical.t_category())
    assert out == ["2", None, "i", "1", "3", "X", "1", None]


def test_n_category(spark):
    rows = [("1mi", "0"), ("(sn)", "1"), ("x", "mi"), (None, None), (None, "u"), ("0(sn)", "1"), ("u", "x"), ("2a", None)]
    out = _eval(spark, rows, "n_p string, n_c string", clinical.n_category())
    assert out == ["1mi", "1", "1mi", "0", "u", "0", "0", "2"]


def test_m_category(spark):
    rows = [("x", "1"), ("9", "1"), (None, None), ("1a", "0"), (None, "x"), (None, "9")]
    out = _eval(spark, rows, "m_p string, m_c string", clinical.m_category())
    assert out == ["1", "0", "0", "1", "0", "0"]


def test_grade_group(spark):
    rows = [("L",), ("l",), ("H",), (None,), ("2",), ("4",), ("x",)]
    out = _eval(spark, rows, "grading string", clinical.grade_group())
    assert out == ["well/moderately", "unknown", "poorly", "unknown", "well/moderately", "poorly", "unknown"]


def test_age_bands_round_half_even(spark):
    ages = [40.0, 40.5, 41.0, 45.0, 80.0, 18.5, 17.0, 79.5, None, 0.4]
    df = spark.createDataFrame([(a,) for a in ages], "age double").select(clinical.age_rounded().alias("r"))
    out = [(r["r"], r["g"]) for r in df.select("r", clinical.age_group(F.col("r")).alias("g")).collect()]
    assert out == [
        (40, "18-39"), (40, "18-39"), (41, "40-44"), (45, "45-49"), (80, "80+"), (18, "18-39"),
        (17, "18-39"), (80, "80+"), (None, None), (0, None),
    ]


def test_histology_last_match_wins(spark):
    rows = [("8500/3",), ("85003",), ("8520/3",), ("8480/3",), ("8211/3",), (None,), ("8500/8480",)]
    out = _eval(spark, rows, "morphology string", clinical.histology_group())
    assert out == ["ductal", "ductal", "lobular", "mucous", "other", "other", "mucous"]


def _stage_by_rules(t, n, m):
    """Independent statement of the stage rules, used as a brute-force check."""
    if m == "1":
        return "IV"
    if m != "0":
        return None
    if n == "3":
        return "IIIC"
    table = {
        ("i", "0"): "0", ("1", "0"): "IA", ("1", "1mi"): "IB", ("0", "1mi"): "IB",
        ("2", "0"): "IIA", ("1", "1"): "IIA", ("0", "1"): "IIA",
        ("3", "0"): "IIB", ("2", "1"): "IIB", ("2", "1mi"): "IIB",
        ("3", "1"): "IIIA", ("3", "1mi"): "IIIA", ("3", "2"): "IIIA", ("2", "2"): "IIIA",
        ("1", "2"): "IIIA", ("0", "2"): "IIIA",
        ("4", "0"): "IIIB", ("4", "1"): "IIIB", ("4", "1mi"): "IIIB", ("4", "2"): "IIIB",
    }
    return table.get((t, n))


def test_stage_grid(spark):
    ts = ["i", "0", "1", "2", "3", "4", "X", None]
    ns = ["0", "1mi", "1", "2", "3", "u", "-"]
    ms = ["0", "1", "9", None]
    grid = list(itertools.product(ts, ns, ms))
    df = spark.createDataFrame(grid, "t string, n string, m string")
    out = df.select("t", "n", "m", clinical.uicc_stage(F.col("t"), F.col("n"), F.col("m")).alias("s")).collect()
    for r in out:
        assert r["s"] == _stage_by_rules(r["t"], r["n"], r["m"]), (r["t"], r["n"], r["m"])
