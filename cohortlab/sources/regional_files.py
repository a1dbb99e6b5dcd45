"""The study's regional tables from the text files that their publishers provide.

A folder holds one file for each table. Columns are found by their published
names. Other columns and another order don't matter; a missing column is an error.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import read_delimited
from .registry import SCHEMAS


@dataclass(frozen=True)
class TextFile:
    """Where a table's columns are in its file."""

    name: str
    names: Mapping[str, str] = field(default_factory=dict)
    sep: str = ","
    header: bool = True


REGIONAL_FILES = {
    "deprivation": TextFile(
        "deprivation.csv", {"district_id": "kreis_id", "year": "year", "score": "gisd_score", "quintile": "gisd_5"}
    ),
    "postcodes": TextFile("postcodes.csv", {"postcode": "zipcode", "district_id": "community_code", "place": "place"}),
    "centres": TextFile("centres.csv", header=False),
    "indicators": TextFile(
        "indicators.csv",
        {
            "district_id": "Kennziffer", "area_name": "Raumeinheit", "beds": "Krankenhausbetten",
            "mortality_female": "Vorzeitige Sterblichkeit Frauen", "care_dependency": "Pflegebedürftige",
            "mortality_male": "Vorzeitige Sterblichkeit Männer",
        },
        sep=";",
    ),
    "district_types": TextFile(
        "district_types.csv", {"area_key": "KRS2022", "location_type": "RLK_NAME", "settlement_type": "KTU_NAME"}
    ),
}


def read_regional_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five regional tables with their declared schemas.

    Postcodes are numbered in the order of their file, as the first line of
    a postcode counts; they must be in one file.
    """
    tables = {}
    for table, file in REGIONAL_FILES.items():
        schema = T.StructType([f for f in SCHEMAS[table].fields if f.name in file.names or not file.header])
        tables[table] = read_delimited(spark, f"{folder.rstrip('/')}/{file.name}", schema, file.sep, file.header, file.names)
    tables["postcodes"] = tables["postcodes"].withColumn("row_seq", F.monotonically_increasing_id())
    return tables
