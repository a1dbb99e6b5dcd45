"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from cohortlab import jobs
from cohortlab.plans.reference_sql import reference_sql, results_with_sql
from cohortlab.sources.registry import SCHEMAS

from .conftest import data_dir

# Jobs downstream of the district trimming need the larger folder to be non-empty.
DOWNSTREAM = {
    "analytic_cohort", "pooled_rt_rate", "categorical_summary_by_rt", "median_summary_by_rt",
    "smd_continuous_by_rt", "stratum_collapse", "category_levels", "cohort_funnel",
    "district_case_rates", "district_rate_fences", "trimmed_districts",
}
# The odd folder repeats district types on purpose; these jobs must fail there.
FAIL_ON_ODD = {
    "district_attributes", "centre_location", "analytic_cohort", "pooled_rt_rate", "cohort_funnel",
    "categorical_summary_by_rt", "median_summary_by_rt", "smd_continuous_by_rt", "stratum_collapse",
    "category_levels",
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duckdb(folder: str, name: str):
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [c[0] for c in cur.description]
    return cols, _rows(cur.fetchall())


def _check(spark, folder: str, name: str):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = _duckdb(folder, name)
    assert df.columns == cols
    assert _rows(df.collect()) == expected


@pytest.mark.parametrize("name", [n for n in results_with_sql() if n not in DOWNSTREAM])
def test_small(spark, name):
    _check(spark, data_dir("sf0.001"), name)


@pytest.mark.parametrize("name", [n for n in results_with_sql() if n not in FAIL_ON_ODD and n not in DOWNSTREAM])
def test_odd(spark, name):
    _check(spark, data_dir("odd"), name)


def test_odd_repeated_district_types_fail(spark):
    from pyspark.errors import PySparkException

    with pytest.raises(PySparkException, match="repeated key"):
        jobs.district_attributes(spark, data_dir("odd")).collect()
