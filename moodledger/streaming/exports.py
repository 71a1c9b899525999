"""Streaming ingestion of export files as they arrive.

Each landed Parquet file holds the lines of one export file, so a micro-batch
always sees whole files with their headers; it is parsed exactly like the
batch ingestion and written to the rows and quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.exports import ingest
from .common import EXPORT_LINE_SCHEMA, read_batches, write_batch


def run_export_stream(
    spark: SparkSession,
    landing_dir: str,
    rows_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
) -> tuple[str, str]:
    """Ingest landed export files until drained; each file is processed once.

    The checkpoint records which files each batch took; a replayed batch
    rewrites only its own partitions, so no row is written twice.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows, bad = ingest(batch)
        write_batch(rows, rows_dir, batch_id)
        write_batch(bad, quarantine_dir, batch_id)
        batch.unpersist()

    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rows_dir, quarantine_dir


def read_export_rows(spark: SparkSession, rows_dir: str) -> DataFrame:
    rows, _ = ingest(spark.createDataFrame([], EXPORT_LINE_SCHEMA))
    return read_batches(spark, rows_dir, rows.schema)


def read_export_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    _, bad = ingest(spark.createDataFrame([], EXPORT_LINE_SCHEMA))
    return read_batches(spark, quarantine_dir, bad.schema)
