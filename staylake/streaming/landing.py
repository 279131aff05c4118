"""Incremental landing of CSV files with Structured Streaming.

The file source records every file it has processed in the query's
checkpoint, and the Parquet file sink commits each micro-batch to its own
metadata log, so each file lands exactly once: a rerun with no new files
adds nothing, and a query stopped between (or during) batches resumes from
its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.sources.csv_landing import CSV_OPTIONS, MULTI_LINE, relative_path
from staylake.sources.raw import landing_schema


def csv_file_stream(
    spark: SparkSession, root: str, dataset: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the rows of every ``<dataset>.csv`` appearing at any depth
    under ``root``, typed as the landing table, with ``source_file`` relative
    to ``root``.  Files must carry the landing header in landing order (the
    header is checked against it)."""
    reader = (
        spark.readStream.schema(landing_schema(dataset, with_source_file=False))
        .options(**CSV_OPTIONS)
        .option("multiLine", str(MULTI_LINE.get(dataset, True)).lower())
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"{dataset}.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.csv(root)
    return stream.withColumn("source_file", relative_path(spark, root))


def land_stream(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append ``stream`` to the Parquet table at ``table_path``, processing
    everything available now and then stopping."""
    return (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_landed(spark: SparkSession, table_path: str, dataset: str) -> DataFrame:
    """The committed rows of a streamed landing table (files of failed
    batches are ignored through the sink's metadata log)."""
    return spark.read.schema(landing_schema(dataset)).parquet(table_path).select(
        *[F.col(f.name) for f in landing_schema(dataset).fields]
    )
