"""Materialising intermediate results that several actions reuse.

Iterative work (a model fit runs one Spark job per iteration) must not replay
the whole cohort build each time.  When the cluster names a shared
``spark.checkpoint.dir``, the result is checkpointed there, which cuts the
lineage and survives the loss of executors.  Without that setting the result
is persisted in memory and on disk; lost blocks are then recomputed from the
lineage.  Machine-local temporary folders are never used.

Stored results are named after a fresh random id and are not removed by the
library; the folder's owner decides how long it keeps them.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    sc = spark.sparkContext
    return sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result.

    With a shared checkpoint folder the rows are written there as Parquet and
    read back: one computation, a plan without the original lineage, and
    file statistics that let the planner size later joins.  Every call
    writes a new folder of its own.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder is not None:
        path = f"{folder.rstrip('/')}/cohortlab-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        # The schema is known, so the read skips the footer-inference job.
        return spark.read.schema(df.schema).parquet(path)
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    return stored
