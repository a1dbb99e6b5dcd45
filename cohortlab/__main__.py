"""Run the whole study: ``python -m cohortlab DATA_DIR OUT_DIR``.

Reads the ten input tables from DATA_DIR (Parquet), or the five regional ones from
text files with ``--regional DIR``, and writes the analytic
cohort and the three reports under OUT_DIR.  Session settings (master,
shuffle partitions, ``spark.checkpoint.dir``) come from ``spark-submit`` or
the cluster defaults.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .jobs import write_reports


def main() -> None:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with tumors.parquet, patients.parquet, ...")
    parser.add_argument("out_dir", help="folder for the cohort table and the reports")
    parser.add_argument("--regional", metavar="DIR", help="folder with the regional tables as text files")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("cohortlab").getOrCreate()
    for name, path in write_reports(spark, args.data_dir, args.out_dir, args.regional).items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
