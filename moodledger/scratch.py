"""Intermediate tables of a job, kept as Parquet in the shared checkpoint folder."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from moodledger.session import checkpoint_root


class Scratch:
    """A folder of its own for one job's intermediate tables.

    A stored table cuts the lineage before it and survives lost executors.
    Tables can be dropped as soon as nothing reads them; what is left goes when
    the Python process ends, so a returned DataFrame may still read from it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        atexit.register(self.close)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def store(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as a new table and return a frame that reads it."""
        df.write.parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def drop(self, *tables: str) -> None:
        for table in tables:
            self._delete(self.path(table))

    def close(self) -> None:
        """Remove the whole folder; does nothing once the session has stopped."""
        atexit.unregister(self.close)
        if self.spark.sparkContext._jsc is not None:
            self._delete(self.folder)

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
