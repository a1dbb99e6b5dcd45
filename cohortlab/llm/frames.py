"""Small helpers for running Arrow functions over document tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of an Arrow batch that are handled together; long texts make a batch large.
ROWS = 256


def pieces(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def carry(
    docs: DataFrame,
    id_column: str,
    text: str,
    results: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    schema: str,
    keep_text: bool = False,
) -> DataFrame:
    """Apply ``results`` to the texts of ``docs``: the id column first, then the columns of ``schema``.

    Only the id and text columns are read, so other columns of the table
    cannot clash with the results. ``results`` gets batches with a ``text``
    column of at most ``ROWS`` rows.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    named = T.StructType([T.StructField(id_column, source.schema["id"].dataType)])
    if keep_text:
        named = named.add("text", "string")
    for field in T.StructType.fromDDL(schema):
        named = named.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            kept = {id_column: batch["id"]} | ({"text": batch["text"]} if keep_text else {})
            yield pa.RecordBatch.from_pydict(kept | results(batch))

    return source.mapInArrow(run, named)
