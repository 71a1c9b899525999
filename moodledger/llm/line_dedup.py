"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents are taken in batches, newest ids first. A run holds one row per line
hash, sorted: how many documents have the line and the newest of them. Each
batch is merge-anti-joined with the runs, so that lines already known to be
shared are not stored again, and what remains becomes a new run. When a level
holds ``fanout`` runs they are compacted into one run of the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodledger.llm.keyed_joins import HOT_SHARE, join_groups
from moodledger.llm.text import ASCII_SPACE, ascii_lower, replaced
from moodledger.scratch import Scratch

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
FANOUT = 4

HASH = ["hash_1", "hash_2"]


def text_lines(text: Column) -> Column:
    """The lines of a text; NULL and empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: document, position and 128-bit hash of its key.

    A key is the line without white space at its ends and with A-Z in lower
    case. ``first`` marks one line per document and key.
    """
    keys = F.transform(text_lines(ascii_lower(F.col("text"))), lambda line: F.btrim(line, F.lit(ASCII_SPACE)))
    hashed = F.transform(
        F.col("keys"),
        lambda key, i: F.when(
            F.char_length(key) >= min_chars,
            F.struct(F.xxhash64(key).alias("hash_1"), F.xxhash64(F.lit(1), key).alias("hash_2"), i.alias("position")),
        ),
    )
    before = F.get("hashed", F.col("i") - 1)
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), keys.alias("keys"))
        .select("doc_id", "text_hash", F.sort_array(F.array_compact(hashed)).alias("hashed"))
        .select("doc_id", "text_hash", "hashed", F.posexplode("hashed").alias("i", "line"))
        .select(
            "doc_id", "text_hash", "line.*",
            ((F.col("i") == 0) | (before["hash_1"] != F.col("line.hash_1")) | (before["hash_2"] != F.col("line.hash_2"))).alias("first"),
        )
    )


class LineRuns:
    """Runs of line hashes in levels; batches must come in descending order of ``doc_id``."""

    def __init__(self, scratch: Scratch, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.scratch, self.min_documents, self.fanout = scratch, min_documents, fanout
        self.levels: list[dict[str, DataFrame]] = [{}]
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add one batch of ``hashed_lines``. Very common lines are always added, so that their share stays known."""
        run = lines.groupBy(*HASH).agg(
            F.count_if("first").alias("documents"),
            F.max("doc_id").alias("newest"),
            (F.count("*") > HOT_SHARE * lines.count()).alias("hot"),
        )
        if runs := self._runs():
            shared = _union(runs).where(F.col("documents") >= self.min_documents).select(*HASH)
            known = run.where("NOT hot").join(shared.hint("merge"), HASH, "left_anti")
            run = known.unionByName(run.where("hot"))
        self._store(run, 0)

    def shared_lines(self) -> DataFrame:
        """Hashes of the lines in at least ``min_documents`` documents, with the newest document."""
        return _merged(self._runs()).where(F.col("documents") >= self.min_documents)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level.values()]

    def _store(self, run: DataFrame, level: int) -> None:
        name = f"run-{self.written}-level-{level}"
        self.written += 1
        self.levels[level][name] = self.scratch.store(run.sortWithinPartitions(*HASH), name)
        if len(self.levels[level]) == self.fanout:
            full = self.levels[level]
            self.levels[level] = {}
            if level + 1 == len(self.levels):
                self.levels.append({})
            self._store(_merged(list(full.values())), level + 1)
            self.scratch.drop(*full)


def _union(runs: list[DataFrame]) -> DataFrame:
    out = runs[0]
    for run in runs[1:]:
        out = out.unionByName(run)
    return out


def _merged(runs: list[DataFrame]) -> DataFrame:
    return _union(runs).groupBy(*HASH).agg(
        F.sum("documents").alias("documents"), F.max("newest").alias("newest"), F.bool_or("hot").alias("hot")
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES, fanout: int = FANOUT,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from all but the newest (largest ``doc_id``).

    Lines shorter than ``min_chars`` after trimming always stay. ``docs`` needs
    an integer ``doc_id`` and ``text``. Every input row comes back with all its
    columns, ``text`` replaced by the kept lines, and ``n_lines`` (before) and
    ``n_dropped`` added (replacing input columns of those names). NULL text
    becomes empty and has one line. A line repeated in the newest document stays
    there each time. Rows with a NULL ``doc_id`` lose nothing and don't count;
    a repeated row counts as a document of its own. An empty table stays empty.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    edges = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = F.lit(0)
    for edge in edges:
        batch = batch + (F.col("doc_id") > F.lit(edge)).cast("int")
    lines = hashed_lines(docs.where("doc_id IS NOT NULL"), min_chars)
    lines.withColumn("batch", batch).write.partitionBy("batch").parquet(scratch.path("lines"))
    lines = docs.sparkSession.read.schema(lines.withColumn("batch", batch).schema).parquet(scratch.path("lines"))

    runs = LineRuns(scratch, min_documents, fanout)
    for i in reversed(range(len(edges) + 1)):
        runs.add(lines.where(F.col("batch") == i))
    shared = scratch.store(runs.shared_lines().select(*HASH, "newest", "hot"), "shared")
    dropped = (
        join_groups(lines, shared, HASH, F.col("hot"))
        .where("doc_id < newest")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
    )
    dropped = scratch.store(dropped, "dropped")
    scratch.drop("lines", "shared", *(name for level in runs.levels for name in level))

    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"),
        text_lines(F.col("text")).alias("lines"),
    )
    same = (F.col("id") == dropped["doc_id"]) & (F.col("hash") == dropped["text_hash"])
    joined = rows.join(dropped, same, "left").select("row", "lines", "positions", F.size("lines").alias("n"))
    kept = F.array_except(F.sequence(F.lit(0), F.col("n") - 1), F.col("positions"))
    left = F.transform(kept, lambda i: F.get("lines", i))
    joined = joined.select(
        "row",
        F.array_join(F.when(F.col("positions").isNull(), F.col("lines")).otherwise(left), "\n").alias("kept"),
        F.col("n").cast("long").alias("before"),
        F.when(F.col("positions").isNull(), 0).otherwise(F.size("positions")).cast("long").alias("dropped"),
    )
    return joined.select(*replaced("row", docs.columns, {
        "text": F.col("kept"), "n_lines": F.col("before"), "n_dropped": F.col("dropped"),
    }))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and the digest of the kept text, for every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
