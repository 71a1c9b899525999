"""Upsert of export rows into the fills table by trade id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.tables import FILL_COLUMNS


def export_winners(export_rows: DataFrame) -> DataFrame:
    """One export row per trade id: the one with the largest (file_name, line_no).

    ``max_by`` is an aggregate with map-side combining, so a trade id delivered
    many times does not gather its copies in one task.
    """
    keyed = export_rows.where(F.col("trade_id").isNotNull())
    cols = [c for c in keyed.columns if c != "trade_id"]
    return keyed.groupBy("trade_id").agg(
        F.max_by(F.struct(*cols), F.struct("file_name", "line_no")).alias("w")
    ).select("trade_id", "w.*")


def merge_exports(fills: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Fills with every exported trade id replaced by its winning export row.

    Fills rows whose trade id is NULL or not exported stay unchanged (repeats
    included, ``source_file`` NULL). Each winner appears once with
    ``source_file`` set, ``received_at`` NULL and NULL for fill columns the
    export lacks. Applying the merge again with the same exports gives the same
    table.
    """
    winners = checkpointed(export_winners(export_rows))  # read twice; the export lines are parsed once
    if "source_file" not in fills.columns:
        fills = fills.withColumn("source_file", F.lit(None).cast("string"))
    kept = fills.join(winners.select("trade_id"), "trade_id", "left_anti")
    replaced = winners.select(
        *[
            (F.col(c).cast(t) if c in winners.columns else F.lit(None).cast(t)).alias(c)
            for c, t in FILL_COLUMNS
            if c != "received_at"
        ],
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.col("file_name").alias("source_file"),
    )
    names = [c for c, _ in FILL_COLUMNS] + ["source_file"]
    return kept.select(*names).unionByName(replaced.select(*names))
