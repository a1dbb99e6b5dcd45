"""Descriptive statistics: SMD formulas, percentages and quantiles against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.plans import describe as D


def test_categorical_smd_value_example():
    value = D.categorical_smd_value(np.array([0.5, 0.3, 0.2]), np.array([0.2, 0.4, 0.4]))
    assert value == pytest.approx(0.684167, abs=1e-6)
    # The value does not depend on which level is dropped.
    again = D.categorical_smd_value(np.array([0.3, 0.2, 0.5]), np.array([0.4, 0.4, 0.2]))
    assert again == pytest.approx(value, abs=1e-9)


def test_continuous_smd_example(spark):
    # Group 0 has mean 2 and variance 1, group 1 mean 4 and variance 4.
    rows = [(0, 1.0), (0, 2.0), (0, 3.0), (1, 2.0), (1, 4.0), (1, 6.0)]
    df = spark.createDataFrame(rows, "rt int, x double")
    r = D.smd_continuous(df, "rt", ["x", "rt"]).collect()
    got = {x["variable"]: x for x in r}
    assert got["x"]["smd"] == pytest.approx(1.264911, abs=1e-6)
    assert got["rt"]["smd"] is None


def test_categorical_summary_percentages_and_zero_levels(spark):
    rows = [(0, "a"), (0, "b"), (1, "a"), (1, None), (1, "a")]
    df = spark.createDataFrame(rows, "rt int, v string")
    out = D.categorical_summary(df, "rt", ["v"]).collect()
    cells = {(r["level"], r["grp"]): (r["count"], r["percent"]) for r in out}
    assert cells[("b", "1")] == (0, 0.0)
    assert cells[(None, "Overall")] == (1, 20.0)
    for grp in D.GROUPS:
        assert sum(p for (lvl, g), (_, p) in cells.items() if g == grp) == pytest.approx(100.0)


def test_median_summary_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, 50, size=200).astype(float)
    groups = rng.integers(0, 2, size=200)
    rows = [(int(g), float(v) if i % 17 else None) for i, (g, v) in enumerate(zip(groups, values))]
    df = spark.createDataFrame(rows, "rt int, x double")
    out = {r["grp"]: r for r in D.median_summary(df, "rt", ["x"]).collect()}
    for grp, mask in (("0", groups == 0), ("1", groups == 1), ("Overall", groups >= 0)):
        vals = np.array([v for (g, v), m in zip(rows, mask) if m and v is not None])
        assert out[grp]["n"] == len(vals)
        assert out[grp]["median"] == pytest.approx(np.quantile(vals, 0.5))
        assert out[grp]["q1"] == pytest.approx(np.quantile(vals, 0.25))
        assert out[grp]["q3"] == pytest.approx(np.quantile(vals, 0.75))


def test_smd_categorical_against_pandas(spark):
    rows = [(0, "x")] * 5 + [(0, "y")] * 3 + [(0, None)] * 2 + [(1, "x")] * 2 + [(1, "y")] * 4 + [(1, None)] * 4
    rows += [(0, "one"), (1, "one")]
    df = spark.createDataFrame([(g, v, "k") for g, v in rows], "rt int, v string, w string")
    out = {r["variable"]: r for r in D.smd_categorical(df, "rt", ["v", "w"]).collect()}
    p0 = np.array([2, 1, 5, 3]) / 11.0   # levels: None, one, x, y
    p1 = np.array([4, 1, 2, 4]) / 11.0
    assert out["v"]["levels"] == 4
    assert out["v"]["smd"] == pytest.approx(D.categorical_smd_value(p1, p0))
    assert out["w"]["smd"] is None


def test_baseline_table_shape(spark, medium_dir):
    from cohortlab import jobs

    table = jobs.baseline_table_by_rt(spark, medium_dir).collect()
    assert table[0]["variable"] == "n"
    assert [c for c in table[0].asDict()] == ["variable", "Overall", "0", "1", "SMD"]
    n_all, n0, n1 = (int(table[0][c]) for c in ("Overall", "0", "1"))
    assert n_all == n0 + n1
    labels = [r["variable"] for r in table]
    assert "nodes = affected (%)" in labels and "east = yes (%)" in labels


def test_cohort_smd_against_pandas(spark, medium_dir):
    from cohortlab import jobs

    b = jobs.study(spark, medium_dir)
    pdf = b.cohort.toPandas()
    out = {r["variable"]: r for r in D.smd_categorical(b.stored_cohort).collect()}
    for var in D.CATEGORICAL_VARIABLES:
        col = pdf[var].astype("string").fillna("<NA>")
        levels = sorted(col.unique())
        p1 = np.array([(col[pdf["rt"] == 1] == lv).mean() for lv in levels])
        p0 = np.array([(col[pdf["rt"] == 0] == lv).mean() for lv in levels])
        want = D.categorical_smd_value(p1, p0)
        assert out[var]["levels"] == len(levels)
        if want is None:
            assert out[var]["smd"] is None
        else:
            assert out[var]["smd"] == pytest.approx(want, abs=1e-9)


def test_baseline_table_lines_match_the_summaries(spark):
    # Made-up cohort rows with nulls in numeric and categorical columns.
    rng = np.random.default_rng(3)
    cat_vars = [v for v, kind in D.BASELINE_ROWS if kind == "cat"]
    num_vars = [v for v, kind in D.BASELINE_ROWS if kind != "cat" and v != "rt"]
    rows = []
    for i in range(60):
        rt = int(rng.integers(0, 2))
        cats = [None if i % 11 == 0 else f"L{int(rng.integers(0, 3 if j % 2 else 2))}" for j, _ in enumerate(cat_vars)]
        nums = [None if (i + j) % 9 == 0 else float(rng.integers(0, 40)) for j, _ in enumerate(num_vars)]
        rows.append((rt, *cats, *nums))
    schema = ", ".join(["rt int"] + [f"{v} string" for v in cat_vars] + [f"{v} double" for v in num_vars])
    df = spark.createDataFrame(rows, schema)
    table = {r["variable"]: r for r in D.baseline_table(df).collect()}

    n = {g: sum(1 for r in rows if g == "Overall" or str(r[0]) == g) for g in D.GROUPS}
    assert [int(table["n"][g]) for g in D.GROUPS] == [n[g] for g in D.GROUPS]

    meds = {(r["variable"], r["grp"]): r for r in D.median_summary(df, "rt", num_vars).collect()}
    smds = {r["variable"]: r["smd"] for r in D.smd_continuous(df, "rt", ["rt", *num_vars]).collect()}
    for v in num_vars:
        line = table[f"{v} (median [IQR])"]
        for g in D.GROUPS:
            m = meds[(v, g)]
            assert line[g] == "%.2f [%.2f, %.2f]" % (m["median"], m["q1"], m["q3"])
        assert line["SMD"] == (None if smds[v] is None else "%.3f" % smds[v])
    rt_line = table["rt (mean (SD))"]
    for g in ("0", "1"):
        assert rt_line[g] == "%.2f (%.2f)" % (int(g), 0.0)
    rts = np.array([r[0] for r in rows], dtype=float)
    assert rt_line["Overall"] == "%.2f (%.2f)" % (rts.mean(), rts.std(ddof=1))

    cat_smd = {r["variable"]: (r["levels"], r["smd"]) for r in D.smd_categorical(df, "rt", cat_vars).collect()}
    for v in cat_vars:
        levels, smd = cat_smd[v]
        if levels == 2:
            line = next(r for k, r in table.items() if k.startswith(f"{v} = "))
        else:
            line = table[f"{v} (%)"]
        assert line["SMD"] == (None if smd is None else "%.3f" % smd)


def test_empty_groups_keep_their_rows(spark):
    from cohortlab.plans.describe import median_summary, smd_continuous

    treated = spark.createDataFrame([(1, 50.0), (1, 60.0)], "rt int, age double")
    rows = {r["grp"]: (r["n"], r["median"]) for r in median_summary(treated, variables=["age"]).collect()}
    assert rows == {"Overall": (2, 55.0), "1": (2, 55.0), "0": (0, None)}
    (row,) = smd_continuous(treated.limit(0), variables=["age"]).collect()
    assert row.asDict() == {"variable": "age", "mean0": None, "sd0": None, "mean1": None, "sd1": None, "smd": None}
