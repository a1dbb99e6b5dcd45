"""Delimited-text readers for regional files and the ';'-separated report writer.

Regional data often arrives as text exports rather than Parquet: comma files
for the deprivation index and postcodes, a headerless centre list, a German
indicator file with ';' separators and decimal commas, and a spreadsheet sheet
exported to CSV.  These readers turn such files into the same declared schemas
as ``registry.SCHEMAS`` so every downstream job is unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import parse_decimal_comma


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    header: bool = True,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delimited text into a declared schema; malformed fields become null.

    With a header, columns are found by name, whatever their order and however
    many others the file has. ``names`` gives the name in the file for schema
    columns that are called differently there. A missing column is an error.
    Without a header, columns are taken in the order of the schema. Quoted
    text may hold separators, line breaks and doubled quotes. Empty text is null.
    """
    reader = spark.read.options(sep=sep, mode="PERMISSIVE", encoding="UTF-8", multiLine=True, escape='"')
    if not header:
        return reader.schema(schema).csv(path)
    raw = reader.option("header", True).csv(path)
    wanted = {f.name: (names or {}).get(f.name, f.name) for f in schema.fields}
    if missing := sorted(set(wanted.values()) - set(raw.columns)):
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return raw.select(*[
        F.nullif(raw[f"`{wanted[f.name]}`"], F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def read_text_columns(
    spark: SparkSession,
    path: str,
    columns: list[str],
    sep: str = ";",
    header: bool = True,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delimited text keeping every listed column as a string.

    Used for files whose numbers need locale-aware parsing (decimal commas,
    placeholder text for missing values): parsing happens afterwards with
    column expressions, so nothing is guessed by the reader.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return read_delimited(spark, path, schema, sep=sep, header=header, names=names)


def read_decimal_comma(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ";", names: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a German-locale export into ``schema``: decimal commas, placeholder text as null.

    Every field is read as text first; double columns are then parsed with
    the comma read as a decimal point and other columns cast with
    ``try_cast``, so ``'6,81'`` gives 6.81 and ``'k.A.'`` gives null.
    """
    raw = read_text_columns(spark, path, [f.name for f in schema.fields], sep=sep, names=names)
    return raw.select(*[
        (parse_decimal_comma(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name))
        .try_cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def load_sheet_export(
    spark: SparkSession, path: str, schema: T.StructType, key: str, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a spreadsheet exported to CSV, dropping label rows under the header."""
    return drop_label_rows(read_delimited(spark, path, schema, names=names), key)


def write_report(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write a report as ';'-separated text with a header and NA for missing.

    Reports are small (one row per district, model term or table line), so
    the output is one file for readers that expect a single table.  The rows
    are shuffled into that file's task (``repartition(1)``) rather than
    coalesced, so the stage that computes them keeps all of its tasks.  Text
    is written as it is, with leading and trailing spaces (the level lines
    of the baseline table are indented).  The lines are sorted by ``order``
    after the last shuffle; of these columns, those whose name begins with an
    underscore are not written.  An existing ``path`` is never replaced: the
    write fails instead.
    """
    one = df.repartition(1)
    (
        (one.sortWithinPartitions(*order) if order else one)
        .drop(*[c for c in order if c.startswith("_")])
        .write.mode("errorifexists")
        .option("sep", ";")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_report`` back with its schema."""
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", True)
        .option("nullValue", "NA")
        .csv(path)
    )


def drop_label_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop label rows of a sheet export: rows whose key is not a whole number."""
    return df.filter(F.col(key).rlike(r"^[0-9]+$"))
