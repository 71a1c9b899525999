"""Jobs that land source data as tables: typed fills, the checked index, export rows, and the merge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import validate_fills
from ..operators.enrich import enrich
from ..operators.merge import merge_exports
from ..operators.upkeep import build_account_days, merged_days, refresh_account_days
from ..sources.exports import ingest
from ..sources.fear_greed import load_index
from ..sources.files import write_enriched
from ..sources.tables import read_fear_greed, read_fill_exports, read_fills
from ..sources.versioned import current_version, publish, read_current


def _counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(
        [(name, spark.read.parquet(p).count(), p) for name, p in paths.items()], "output string, rows bigint, path string"
    )


def run_validate_fills(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write typed fills and quarantined rows (with reason); returns the count of each."""
    typed, bad = validate_fills(read_fills(spark, data_dir))
    paths = {"typed_fills": os.path.join(out_dir, "typed_fills"), "quarantined_fills": os.path.join(out_dir, "quarantined_fills")}
    typed.write.mode("overwrite").parquet(paths["typed_fills"])
    bad.write.mode("overwrite").parquet(paths["quarantined_fills"])
    return _counts(spark, paths)


def run_load_fear_greed(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the checked index, its quarantined rows and the repeated-date report; returns the counts."""
    valid, bad, repeated = load_index(read_fear_greed(spark, data_dir))
    paths = {n: os.path.join(out_dir, n) for n in ("fear_greed", "quarantined_fear_greed", "repeated_dates")}
    for name, df in zip(paths, (valid, bad, repeated)):
        df.write.mode("overwrite").parquet(paths[name])
    return _counts(spark, paths)


def run_ingest_exports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write typed export rows and quarantined lines; returns the counts."""
    rows, bad = ingest(read_fill_exports(spark, data_dir))
    paths = {"export_rows": os.path.join(out_dir, "export_rows"), "quarantined_lines": os.path.join(out_dir, "quarantined_lines")}
    rows.write.mode("overwrite").parquet(paths["export_rows"])
    bad.write.mode("overwrite").parquet(paths["quarantined_lines"])
    return _counts(spark, paths)


def run_enrich(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the enriched fills table, replacing an earlier run at ``out_path``."""
    enriched, _ = enrich(read_fills(spark, data_dir), read_fear_greed(spark, data_dir))
    write_enriched(enriched, out_path)
    return spark.read.parquet(out_path)


def run_merge(spark: SparkSession, fills_table: str, data_dir: str) -> int:
    """Merge the export rows into the versioned fills table; returns the new version.

    The merged table becomes current only when its version is committed, so a
    stopped merge leaves the table as it was; merging the same exports again
    publishes an identical table.
    """
    rows, _ = ingest(read_fill_exports(spark, data_dir))
    return publish(merge_exports(read_current(spark, fills_table), rows), fills_table)


def run_merge_with_days(spark: SparkSession, fills_table: str, days_table: str, data_dir: str) -> tuple[int, int]:
    """Merge the export rows into the fills table and bring the account-day table up to date; returns both versions.

    The first run builds all account-days; later ones only those that the merge
    changes, so the index rows of days already stored must be as they were. The
    account-days are published first: after a stop in between, the next run
    still finds the replaced fills and changes the same days again.
    """
    fills, index = read_current(spark, fills_table), read_fear_greed(spark, data_dir)
    rows, _ = ingest(read_fill_exports(spark, data_dir))
    merged = merge_exports(fills, rows)
    if current_version(spark, days_table) is None:
        days = build_account_days(merged, index)
    else:
        days = refresh_account_days(read_current(spark, days_table), merged, index, merged_days(fills, rows))
    return publish(days, days_table), publish(merged, fills_table)
