"""Shared pieces of the streaming jobs: schemas, idempotent per-batch writes, reading batch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..sources.tables import EXPORT_LINE_COLUMNS, FILL_COLUMNS

FILL_SCHEMA = ", ".join(f"{c} {t}" for c, t in FILL_COLUMNS)
EXPORT_LINE_SCHEMA = ", ".join(f"{c} {t}" for c, t in EXPORT_LINE_COLUMNS)

# Partitions of a stream's state for each core of the cluster.
STATE_PARTITIONS_PER_CORE = 4


def state_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` for a stream that keeps state, with no more shuffle partitions than the cores can use.

    In every batch each task reports metrics for all partitions of the state, so
    what reaches the driver grows with the square of their number. The given
    session keeps its settings. A stream that goes on from a checkpoint keeps the
    number it began with.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.shuffle.partitions", min(wanted, STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism))
    return own


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing an earlier attempt.

    A batch replayed after a failure overwrites only its own partition, so the
    table never holds a batch twice.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a per-batch table, which may be empty, without the batch column."""
    return spark.read.schema(StructType([*schema, StructField("batch_id", IntegerType())])).parquet(path).drop("batch_id")


def latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row per key of a per-batch table of updated aggregates (an aggregate, no window)."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(*keys, "v.*")
