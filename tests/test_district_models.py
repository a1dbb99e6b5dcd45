"""Random intercepts, shrunken rates, refits and neighbours, on strata made up for the tests."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pytest

from cohortlab.plans import model as M
from cohortlab.plans import multilevel, refits, shrinkage
from cohortlab.plans.neighbours import neighbour_pairs, spatial_clustering

DESIGN = "district_id int, n long, treated long, x_x double, in_fit boolean"


def simulated(spark, spread, districts=60, size=40, seed=1):
    """Strata of districts whose intercepts have the given spread; x raises the odds by e^0.5."""
    rng = np.random.default_rng(seed)
    rows = []
    for d in range(districts):
        u = rng.normal() * spread
        for x in (0.0, 1.0, 2.0):
            p = 1 / (1 + math.exp(-(0.2 + 0.5 * x + u)))
            rows.append((d, size, int(rng.binomial(size, p)), x, True))
    return spark.createDataFrame([*rows, (1, 5, 5, None, False)], DESIGN), rows


def terms_only(*columns):
    """A fit that names the terms and nothing else."""
    names = [M.INTERCEPT, *[c[2:] for c in columns]]
    return M.PoissonFit(names, ["_one", *columns], np.zeros(len(names)), None, None, 2, 1)


def integrated(rows, theta):
    """Log-likelihood of simulated rows by a fine grid over each district's intercept."""
    u = np.linspace(-9, 9, 4001)
    total = 0.0
    for d in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == d]
        eta = np.array([theta[0] + theta[1] * r[3] for r in own])[:, None] + theta[2] * u
        n, y = (np.array([r[i] for r in own], float)[:, None] for i in (1, 2))
        logs = (y * eta - n * np.logaddexp(0, eta)).sum(axis=0) - u**2 / 2 - math.log(2 * math.pi) / 2
        total += math.log(np.trapezoid(np.exp(logs - logs.max()), u)) + logs.max()
    return total


def test_multilevel_fit_maximises_the_integrated_likelihood(spark):
    design, rows = simulated(spark, 0.6)
    found = {r["variable"]: r for r in multilevel.multilevel_odds(design, terms_only("x_x")).collect()}
    b, sd = math.log(found["x"]["odds_ratio"]), math.sqrt(found["district"]["variance"])
    assert abs(b - 0.5) < 0.15 and abs(sd - 0.6) < 0.2
    assert found["district"]["odds_ratio"] == pytest.approx(math.exp(0.953873 * sd))
    assert found["x"]["lower"] * found["x"]["upper"] == pytest.approx(found["x"]["odds_ratio"] ** 2)
    # The intercept isn't returned: take the best one for these estimates, and compare with all neighbours.
    best = max((integrated(rows, (a, b, sd)), a) for a in np.linspace(-0.3, 0.7, 101))[1]
    step = 0.02
    top = integrated(rows, (best, b, sd))
    for db, ds in ((step, 0), (-step, 0), (0, step), (0, -step)):
        assert max(integrated(rows, (a, b + db, sd + ds)) for a in np.linspace(best - 0.05, best + 0.05, 11)) < top


def test_multilevel_derivatives_and_large_districts():
    rng = np.random.default_rng(2)
    x = np.column_stack([np.ones(5), rng.normal(size=5)])
    theta, e = np.array([0.3, -0.2, 0.4]), 1e-5
    for size in (3, 30, 3_000_000):
        n = np.full(5, float(size))
        y = np.floor(n * 0.6)
        value, gradient, second = multilevel.district_likelihood(x, n, y, theta)
        assert np.isfinite(value)
        around = [[multilevel.district_likelihood(x, n, y, theta + s * e * np.eye(3)[i]) for s in (1, -1)] for i in range(3)]
        assert gradient == pytest.approx([(a[0] - b[0]) / (2 * e) for a, b in around], rel=1e-4, abs=1e-6 * size)
        assert second == pytest.approx(np.array([(a[1] - b[1]) / (2 * e) for a, b in around]), rel=1e-4, abs=1e-5 * size)


def test_no_spread_between_equal_districts(spark):
    rows = [(d, 50, 30 + int(x) * 5, x, True) for d in range(8) for x in (0.0, 1.0)]
    found = {r["variable"]: r for r in multilevel.multilevel_odds(spark.createDataFrame(rows, DESIGN), terms_only("x_x")).collect()}
    assert (found["district"]["variance"], found["district"]["odds_ratio"]) == (0.0, 1.0)
    assert found["x"]["odds_ratio"] == pytest.approx((35 / 15) / (30 / 20))
    se = math.sqrt(sum(1 / (8 * k) for k in (35, 15, 30, 20)))
    assert found["x"]["upper"] / found["x"]["odds_ratio"] == pytest.approx(math.exp(1.96 * se))


def beta_binomial(rows, weight):
    out = 0.0
    for _, n, o, expected in rows:
        a, b = weight * expected / n, weight * (1 - expected / n)
        out += math.lgamma(o + a) + math.lgamma(n - o + b) - math.lgamma(n + weight) + math.lgamma(weight) - math.lgamma(a) - math.lgamma(b)
    return out


TOTALS = "district_id int, n long, observed long, expected double"


def test_shrunken_rates(spark):
    rng = np.random.default_rng(4)
    rows = []
    for d in range(80):
        n = int(rng.integers(20, 400))
        rows.append((d, n, int(rng.binomial(n, rng.beta(45, 15))), 0.75 * n))
    df = spark.createDataFrame([*rows, (99, 10, 9, 10.5)], TOTALS)
    weight = shrinkage.common_weight(df.selectExpr("*", "expected / n as e").filter("e < 1"))
    assert 25 < weight < 150
    top = beta_binomial(rows, weight)
    assert all(beta_binomial(rows, weight * f) < top for f in (0.98, 1.02))
    found = {r["district_id"]: r for r in shrinkage.shrunken_rates(df).collect()}
    assert tuple(found[99])[5:] == (None, None, None)
    for d, n, o, e in rows:
        r = found[d]
        assert r["rate"] == pytest.approx((o + weight * e / n) / (n + weight))
        assert min(o / n, 0.75) - 1e-12 <= r["rate"] <= max(o / n, 0.75) + 1e-12
        assert r["lower"] < r["rate"] < r["upper"]


def test_rates_without_spread_are_the_expected_ones(spark):
    df = spark.createDataFrame([(d, 100, 75, 75.0) for d in range(5)], TOTALS)
    assert {tuple(r)[4:] for r in shrinkage.shrunken_rates(df).collect()} == {(0.75, 0.75, 0.75, 0.75)}
    assert shrinkage.shrunken_rates(df.limit(0)).collect() == []


def test_beta_quantiles():
    # Closed forms: b = 1 gives q^(1/a), a = 1 gives 1 - (1 - q)^(1/b).
    for a in (0.05, 0.7, 3.0, 5e5):
        assert shrinkage.beta_quantiles(a, 1.0, [0.025, 0.975]) == pytest.approx([0.025 ** (1 / a), 0.975 ** (1 / a)], rel=1e-9)
        assert shrinkage.beta_quantiles(1.0, a, [0.975]) == pytest.approx([-math.expm1(math.log(0.025) / a)], rel=1e-9)


def newton(x, y, n):
    beta = np.zeros(x.shape[1])
    beta[0] = math.log(y.sum() / n.sum())
    for _ in range(60):
        mu = n * np.exp(x @ beta)
        beta += np.linalg.lstsq((x * mu[:, None]).T @ x, x.T @ (y - mu), rcond=None)[0]
    return beta


def test_bootstrap_refits_equal_single_fits(spark):
    design, rows = simulated(spark, 0.3, districts=7)
    fit = M.fit_poisson(design, ["x"])
    draws = refits.drawn_districts(7, 50, seed=3)
    assert draws.sum(axis=1).tolist() == [7] * 50
    by_hand = []
    for times in draws:
        own = [r for r in rows for _ in range(times[r[0]])]
        x = np.array([[1.0, r[3]] for r in own])
        by_hand.append(math.exp(newton(x, np.array([r[2] for r in own], float), np.array([r[1] for r in own], float))[1]))
    (row,) = refits.bootstrap_limits(design, fit, resamples=50, seed=3).collect()
    assert (row["variable"], row["kept"]) == ("x", 1.0)
    assert row["irr"] == pytest.approx(math.exp(fit.beta[1]))
    assert [row["ll"], row["ul"]] == pytest.approx(np.quantile(by_hand, [0.025, 0.975]).tolist(), rel=1e-8)
    assert refits.bootstrap_limits(design.repartition(5, "n"), fit, 50, seed=3).collect()[0]["ll"] == pytest.approx(row["ll"], rel=1e-12)


def test_bootstrap_drops_terms_that_a_resample_lacks(spark):
    # Only district 0 has x = 1; a resample without it can't estimate the term.
    rows = [(d, 30, 20 + d, 0.0, True) for d in range(5)] + [(0, 30, 15, 1.0, True)]
    design = spark.createDataFrame(rows, DESIGN)
    (row,) = refits.bootstrap_limits(design, M.fit_poisson(design, ["x"]), 400, seed=1).collect()
    assert row["kept"] == (refits.drawn_districts(5, 400, 1)[:, 0] > 0).mean()
    with pytest.raises(ValueError, match="two districts"):
        refits.bootstrap_limits(design.filter("district_id = 0"), terms_only("x_x"))


def test_average_drops_over_all_orders():
    rng = np.random.default_rng(5)
    names = ["a", "b", "c", "d"]
    value = {frozenset(n for i, n in enumerate(names) if k >> i & 1): float(rng.normal()) for k in range(16)}
    orders = list(permutations(names))
    for name, drop in refits.average_drops(value, names).items():
        drops = [value[frozenset(o[: o.index(name)])] - value[frozenset(o[: o.index(name) + 1])] for o in orders]
        assert drop == pytest.approx(sum(drops) / len(orders))


def test_factors_add_up_to_the_reduction_in_variance(spark, medium_dir):
    from cohortlab import jobs

    b = jobs.study(spark, medium_dir)
    found = {r["factor"]: r for r in refits.variation_by_factor(b.design, b.fit, b.levels).collect()}
    assert list(found) == list(refits.FACTORS)
    crude, adjusted = (
        next(r["systematic_variance"] for r in b.variation().collect() if r["basis"] == basis) for basis in ("crude", "adjusted")
    )
    assert sum(r["explained"] for r in found.values()) == pytest.approx(crude - adjusted, rel=1e-6)
    assert sum(r["share"] for r in found.values()) == pytest.approx(1 - adjusted / crude, rel=1e-6)


def test_neighbours(spark):
    postcodes = spark.createDataFrame(
        [(1, 10), (1, 20), (1, 20), (2, 20), (2, 10), (3, 30), (3, 20), (4, 40), (4, None), (5, 30), (5, 40)], "postcode int, district_id int"
    )
    pairs = neighbour_pairs(postcodes)
    assert sorted(map(tuple, pairs.collect())) == [(10, 20), (20, 30), (30, 40)]
    rows = [("chain", d, 0.6 + i / 10) for i, d in enumerate((10, 20, 30, 40))] + [("chain", 50, 9.0), ("two", 10, 0.1), ("two", 20, 0.3)]
    values = spark.createDataFrame(rows, "basis string, district_id int, value double")
    found = {r["basis"]: tuple(r)[1:] for r in spatial_clustering(values, pairs, ("chain", "two", "none")).collect()}
    assert found["chain"] == (4, 3, pytest.approx(1 / 3), pytest.approx(-1 / 3), pytest.approx(math.sqrt(3)))
    assert found["two"] == (2, 1, pytest.approx(-1.0), -1.0, None)
    assert found["none"] == (0, 0, None, None, None)


def test_one_district_has_expectations_but_no_clustered_errors(spark):
    design = spark.createDataFrame([(1, 20, 15, 0.0, True), (1, 20, 12, 1.0, True)], DESIGN)
    fit = M.fit_poisson(design, ["x"])
    assert fit.beta == pytest.approx([math.log(0.75), math.log(0.8)])
    with pytest.raises(ValueError, match="two districts"):
        M.coefficient_table(spark, fit)
