"""Streaming enrichment of fills and running account-day PnL as fills land.

Fills arrive as Parquet files in a landing folder, in landing order. The
index is a static table joined to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import exact_sum
from ..operators.enrich import kept_fills
from .common import FILL_SCHEMA, latest_by_key, state_session, write_batch

ENRICHED_STREAM_COLUMNS = [
    "account", "coin", "execution_price", "size_tokens", "size_usd", "side", "timestamp_ist", "direction",
    "start_position", "crossed", "order_id", "closed_pnl", "fee", "tx_hash", "trade_id", "trade_epoch", "received_at",
    "trade_ts", "date", "sentiment_epoch", "value", "classification", "win", "leverage_proxy",
]


def read_fill_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FILL_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def enrich_stream(fills: DataFrame, index: DataFrame) -> DataFrame:
    """Per-row enrichment of a fill stream: parse, join the static index, drop incomplete rows, win, proxy.

    Stateless, so a late fill is enriched like any other and nothing is dropped
    for lateness. Account segments need all fills and are not computed here.
    """
    return kept_fills(fills, index).select(*ENRICHED_STREAM_COLUMNS)


def run_enrich_stream(
    spark: SparkSession,
    landing_dir: str,
    index: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
) -> str:
    """Append enriched fills to a Parquet table until the landing folder is drained.

    The file sink commits each micro-batch through its metadata log together
    with the checkpoint, so a restart neither loses nor repeats output rows.
    """
    query = (
        enrich_stream(read_fill_stream(spark, landing_dir, max_files), index)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output_dir)
    )
    query.awaitTermination()
    return output_dir


def account_day_stream(fills: DataFrame, index: DataFrame) -> DataFrame:
    """Running fills and realized PnL per account and trade day.

    There is no watermark, so a fill counts however late it lands. State holds
    one row per account and day; the RocksDB state store keeps it on disk.
    """
    return enrich_stream(fills, index).groupBy("account", "date").agg(
        F.count(F.lit(1)).alias("fills"), exact_sum("closed_pnl").alias("daily_pnl")
    )


def run_account_day_stream(
    spark: SparkSession,
    landing_dir: str,
    index: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
) -> str:
    """Keep the account-day table current: each micro-batch writes its updated keys.

    Aggregate state lives in the checkpoint. Updated rows carry full totals, and
    each batch writes its own partition (replaced if the batch is replayed), so
    reading the newest row per key (``read_account_day_pnl``) never double counts.
    """
    session = state_session(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output_dir, batch_id)

    query = (
        account_day_stream(read_fill_stream(session, landing_dir, max_files), index)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return output_dir


def read_account_day_pnl(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current account-day table: the newest update of each (account, date)."""
    return latest_by_key(spark, output_dir, ["account", "date"]).select("account", "date", "fills", "daily_pnl")
