"""Round trips of the text readers and the report writer in fresh temporary folders."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.numeric import parse_decimal_comma
from cohortlab.sources.files import (
    drop_label_rows,
    load_sheet_export,
    read_delimited,
    read_report,
    read_text_columns,
    write_report,
)
from cohortlab.sources.registry import SCHEMAS


def _scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_report_round_trip(spark):
    schema = T.StructType([
        T.StructField("kreis_id", T.IntegerType()), T.StructField("rate", T.DoubleType()),
        T.StructField("label", T.StringType()),
    ])
    df = spark.createDataFrame([(1001, 0.75, "Kreis Süd"), (1002, None, None), (1003, 0.5, "   2020 ")], schema)
    out = str(_scratch() / "report")
    write_report(df, out)
    text = "".join(p.read_text() for p in sorted(Path(out).glob("part-*.csv")))
    assert text.splitlines()[0] == "kreis_id;rate;label"
    assert "1002;NA;NA" in text
    assert "1003;0.5;   2020 " in text
    back = read_report(spark, out, schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_decimal_comma_indicator_file(spark):
    folder = _scratch()
    # A made-up indicator file in the German export format.
    (folder / "ind.csv").write_text(
        "Kennziffer;Raumeinheit;Betten\n1001;Kreis Nord;6,81\n1002;Kreis Süd;k.A.\n1003;Kreis Ost;.\n", encoding="utf-8"
    )
    df = read_text_columns(spark, str(folder / "ind.csv"), ["district_id", "area_name", "beds"],
                           names={"district_id": "Kennziffer", "area_name": "Raumeinheit", "beds": "Betten"})
    out = df.select(F.col("district_id").try_cast("int").alias("d"), "area_name", parse_decimal_comma("beds").alias("b"))
    assert sorted(out.collect()) == [(1001, "Kreis Nord", 6.81), (1002, "Kreis Süd", None), (1003, "Kreis Ost", None)]


def test_headerless_centres_and_sheet_export(spark):
    folder = _scratch()
    (folder / "centres.csv").write_text("10001\n10002\n10001\n")
    centres = read_delimited(spark, str(folder / "centres.csv"), SCHEMAS["centres"], header=False)
    assert sorted(r["postcode"] for r in centres.collect()) == [10001, 10001, 10002]
    (folder / "types.csv").write_text(
        "area_key,location_type,settlement_type\nKreisschlüssel,Raumtyp,Kreistyp\n01001000,zentral,städtisch\n"
    )
    types = drop_label_rows(read_delimited(spark, str(folder / "types.csv"), SCHEMAS["district_types"]), "area_key")
    assert [r["area_key"] for r in types.collect()] == ["01001000"]


def test_study_reports_written(spark, medium_dir):
    from cohortlab.jobs import write_reports

    out = _scratch() / "out"
    paths = write_reports(spark, medium_dir, str(out))
    assert spark.read.parquet(paths["analytic_cohort"]).count() > 0
    irr = (Path(paths["model_irr"]) / next(p.name for p in Path(paths["model_irr"]).glob("part-*.csv"))).read_text()
    assert irr.splitlines()[0] == "IRR;LL;UL;variable"
    rates = "".join(p.read_text() for p in Path(paths["district_rt_rates"]).glob("part-*.csv"))
    assert rates.splitlines()[0].startswith("kreis_id;all;st_obs;st_pred")
    table = "".join(p.read_text() for p in Path(paths["table1_baseline_by_rt"]).glob("part-*.csv"))
    assert table.splitlines()[0] == "variable;Overall;0;1;SMD"
    # Level lines keep their indent under the variable's header line.
    assert any(line.startswith("   ") for line in table.splitlines())


def test_read_decimal_comma_typed(spark):
    from cohortlab.sources.files import read_decimal_comma

    folder = _scratch()
    # A made-up export with a placeholder and a bad number.
    (folder / "x.csv").write_text("d;v;w\n1001;1,25;7\n1002;k.A.;x\n")
    schema = T.StructType([T.StructField("d", T.IntegerType()), T.StructField("v", T.DoubleType()),
                           T.StructField("w", T.IntegerType())])
    assert sorted(read_decimal_comma(spark, str(folder / "x.csv"), schema).collect()) == [(1001, 1.25, 7), (1002, None, None)]


def test_columns_are_found_by_name(spark):
    folder = _scratch()
    # A made-up sheet export with one more column and another order than the schema.
    (folder / "types.csv").write_text(
        "Nr,Kreistyp,Schluessel,Lage\n0,Kreistyp,Kreisschlüssel,Raumtyp\n1,städtisch,01001000,zentral\n"
    )
    names = {"area_key": "Schluessel", "location_type": "Lage", "settlement_type": "Kreistyp"}
    types = load_sheet_export(spark, str(folder / "types.csv"), SCHEMAS["district_types"], "area_key", names)
    assert [r.asDict() for r in types.collect()] == [
        {"area_key": "01001000", "location_type": "zentral", "settlement_type": "städtisch"}
    ]
    with pytest.raises(ValueError, match="location_type"):
        read_delimited(spark, str(folder / "types.csv"), SCHEMAS["district_types"], names={"area_key": "Nr"})


def test_text_that_is_no_number(spark):
    df = spark.createDataFrame([("6,81",), ("NaN",), ("inf",), ("5d",), ("-3",), (" 1,5 ",), ("1e3",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_decimal_comma("v")).collect()] == [6.81, None, None, None, -3.0, 1.5, 1000.0, None]


def test_report_lines_are_sorted_after_the_last_shuffle(spark):
    out = str(_scratch() / "report")
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("v"), (-F.col("id")).alias("_line"))
    write_report(df, out, ["_line"])
    lines = "".join(p.read_text() for p in Path(out).glob("part-*.csv")).splitlines()
    assert lines == ["v", *[str(i) for i in range(999, -1, -1)]]


def test_jobs_write_what_they_return(spark, medium_dir):
    from cohortlab import jobs

    folder = Path(spark.conf.get("cohortlab.output.dir"))
    for job, name in (
        (jobs.analytic_cohort, "analytic_cohort"), (jobs.baseline_table_by_rt, "table1_baseline_by_rt"),
        (jobs.rt_rate_ratios, "model_irr"), (jobs.district_rt_rates, "district_rt_rates"),
    ):
        before = set(folder.glob(f"{name}-*"))
        rows = job(spark, medium_dir).count()
        (path,) = set(folder.glob(f"{name}-*")) - before
        written = spark.read.parquet(str(path)) if name == "analytic_cohort" else spark.read.csv(str(path), sep=";", header=True)
        assert written.count() == rows > 0
