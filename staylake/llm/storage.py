"""Intermediate tables and session settings shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staylake.session import configure, shared_root

# Rows and bytes per Arrow batch sent to Python.  Texts can be long, so
# batches are kept small: a worker then holds a few megabytes at a time.
ARROW_ROWS = 256
ARROW_BYTES = 16 * 1024 * 1024


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that the corpus operators rely on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that every executor can read, and return
    the written table.

    This cuts the lineage: if an executor is lost later, its work restarts
    from these files and not from the raw texts."""
    path = f"{shared_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
