"""Readers for the landed Parquet tables and their column layouts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of the landed fills table, in stored order, with their Spark types.
FILL_COLUMNS = [
    ("account", "string"),
    ("coin", "string"),
    ("execution_price", "double"),
    ("size_tokens", "double"),
    ("size_usd", "double"),
    ("side", "string"),
    ("timestamp_ist", "string"),
    ("direction", "string"),
    ("start_position", "double"),
    ("crossed", "boolean"),
    ("order_id", "bigint"),
    ("closed_pnl", "double"),
    ("fee", "double"),
    ("tx_hash", "string"),
    ("trade_id", "bigint"),
    ("trade_epoch", "double"),
    ("received_at", "timestamp_ntz"),
]
FILL_NAMES = [c for c, _ in FILL_COLUMNS]
FILL_DOUBLES = [c for c, t in FILL_COLUMNS if t == "double"]

# Columns of the daily fear/greed index.
INDEX_COLUMNS = [
    ("sentiment_epoch", "bigint"),
    ("value", "bigint"),
    ("classification", "string"),
    ("date", "date"),
]
INDEX_NAMES = [c for c, _ in INDEX_COLUMNS]

# Columns of the raw export-line table.
EXPORT_LINE_COLUMNS = [("file_name", "string"), ("line_no", "bigint"), ("line", "string")]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed fills; ``received_at`` is read as wall-clock ``timestamp_ntz``."""
    df = read_table(spark, data_dir, "fills")
    return df.withColumn("received_at", df["received_at"].cast("timestamp_ntz"))


def read_fear_greed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fear_greed")


def read_fill_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fill_exports")
