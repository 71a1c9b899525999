"""A Parquet table replaced atomically by publishing versions.

Every attempt to write a version has a folder of its own under ``root/data``.
It becomes the current table only when a one-row commit record that names the
folder is appended to ``root/commits``. A job stopped before that leaves the
previous version current, readers never see a half-written one, and later jobs
are not in the way of what it left. Old folders are kept (their removal is left
to the table's owner).
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def _commits(root: str) -> str:
    return os.path.join(root, "commits")


def _current(spark: SparkSession, root: str) -> Row | None:
    """Version number and folder of the newest commit."""
    try:
        commits = spark.read.parquet(_commits(root))
    except AnalysisException:
        return None
    return commits.agg(F.max(F.struct("version", "committed_at", "folder")).alias("newest")).first()["newest"]


def current_version(spark: SparkSession, root: str) -> int | None:
    newest = _current(spark, root)
    return None if newest is None else int(newest["version"])


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version of the table."""
    newest = _current(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(os.path.join(root, "data", newest["folder"]))


def publish(df: DataFrame, root: str) -> int:
    """Write ``df`` as a new version, then commit it; returns the version number."""
    spark = df.sparkSession
    folder = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(os.path.join(root, "data", folder))
    version = (current_version(spark, root) or 0) + 1
    spark.createDataFrame([(version, folder)], "version bigint, folder string").withColumn(
        "committed_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(_commits(root))
    return version
