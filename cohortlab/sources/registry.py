"""Declared schemas and loaders for the registry extract and its regional lookups.

Every input is read with an explicit schema, so a renamed or retyped column
fails at the scan instead of deep inside a join.  Reads are lazy: Catalyst
prunes columns and pushes filters into the Parquet scan of each table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _F = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One row per reported tumour; a patient may have several.
    "tumors": _schema(
        ("tumor_id", _L), ("patient_id", _L), ("icd10", _S), ("diagnosis_date", _D),
        ("district_code", _S), ("age", _F), ("state", _I), ("diagnosis_year", _I),
        ("t_p", _S), ("t_c", _S), ("n_p", _S), ("n_c", _S), ("m_p", _S), ("m_c", _S),
        ("grading", _S), ("morphology", _S), ("laterality", _S), ("tumor_order", _I),
    ),
    # Vital status; a patient may be exported more than once, row_seq orders the export.
    "patients": _schema(
        ("patient_id", _L), ("sex", _S), ("deceased", _S), ("vital_date", _D), ("row_seq", _L),
    ),
    # One row per operation of a tumour.
    "surgeries": _schema(("surgery_id", _L), ("tumor_id", _L), ("surgery_date", _D)),
    # One row per procedure code of an operation (the largest table).
    "procedures": _schema(
        ("procedure_id", _L), ("surgery_id", _L), ("tumor_id", _L), ("code", _S),
    ),
    # One row per radiotherapy series.
    "radiation": _schema(("tumor_id", _L), ("start_date", _D)),
    # Deprivation index per district and year.
    "deprivation": _schema(
        ("district_id", _I), ("year", _I), ("score", _F), ("quintile", _I),
    ),
    # Postcode to district lookup; a postcode may be listed more than once.
    "postcodes": _schema(
        ("postcode", _I), ("row_seq", _L), ("district_id", _I), ("place", _S),
    ),
    # Postcodes of certified breast centres.
    "centres": _schema(("postcode", _I)),
    # Regional indicators with decimal-comma text values.
    "indicators": _schema(
        ("district_id", _I), ("area_name", _S), ("beds", _S), ("mortality_female", _S),
        ("care_dependency", _S), ("mortality_male", _S),
    ),
    # Spatial reference sheet export, first row is a label row.
    "district_types": _schema(
        ("area_key", _S), ("location_type", _S), ("settlement_type", _S),
    ),
}

REGISTRY_TABLES = ("tumors", "patients", "surgeries", "procedures", "radiation")
REGIONAL_TABLES = ("deprivation", "postcodes", "centres", "indicators", "district_types")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the ten input tables of one data folder.

    ``Tables(spark, path).tumors`` is a Parquet scan; nothing is read until an
    action runs.  Registry tables grow with the data, regional ones are
    fixed-size lookups.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Tables backed by given DataFrames (for example rows built in a test)."""
        return cls(spark, "").replaced(frames)

    def replaced(self, frames: dict[str, DataFrame]) -> "Tables":
        """The same tables, but those given as DataFrames taken from there."""
        t = Tables(self.spark, self.data_dir)
        for name, df in frames.items():
            t._cache[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        return t

    def rows(self, name: str) -> int:
        """Row count of an input table (answered from Parquet metadata), cached."""
        key = "_rows_" + name
        if key not in self._cache:
            self._cache[key] = getattr(self, name).count()
        return self._cache[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.data_dir, name)
        return self._cache[name]


def load_registry(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five registry tables as lazy scans."""
    return {n: load_table(spark, data_dir, n) for n in REGISTRY_TABLES}
