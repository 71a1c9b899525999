"""Global row numbering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import checkpointed


def number_rows(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` following ``order`` (which must be a total order).

    Rows are range-partitioned by the order and checkpointed with their
    partition id; each partition is numbered locally and shifted by the row
    counts of the partitions before it (one small row per partition).
    """
    spark = df.sparkSession
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = checkpointed(df.repartitionByRange(parts, *order).withColumn("__pid", F.spark_partition_id()))
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition, so this window is small.
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = ranged.withColumn("__r", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__off") + F.col("__r")).cast("bigint"))
        .drop("__pid", "__off", "__r")
    )
