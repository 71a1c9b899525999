"""Queries that land and check source data: export files, the index and the merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.merge import merge_exports
from ..sources import exports
from ..sources.fear_greed import load_index
from ..sources.tables import read_fear_greed, read_fill_exports, read_fills


def ingest_fill_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fill rows of every good export line."""
    return exports.ingest(read_fill_exports(spark, data_dir))[0]


def quarantined_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot become fills, with the reason."""
    return exports.ingest(read_fill_exports(spark, data_dir))[1]


def export_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each export file's header fields map to fill columns."""
    return exports.header_map(read_fill_exports(spark, data_dir))


def merge_fill_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills with re-delivered and restated fills replaced by their latest export row."""
    rows = exports.ingest(read_fill_exports(spark, data_dir))[0]
    return merge_exports(read_fills(spark, data_dir), rows)


def load_fear_greed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid index days, value as double; repeated dates are kept."""
    return load_index(read_fear_greed(spark, data_dir))[0]
