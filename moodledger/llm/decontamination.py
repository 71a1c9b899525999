"""Benchmark passages in training documents, found with a distributed positional inverted index.

The index holds a posting (document, position) for every occurrence of a word
that the benchmark uses, and each document's length. A benchmark item is a
series of overlapping windows. For each window the posting lists of its rarest
words, shifted by their offsets in the window, are intersected; where they meet,
the window's other words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodledger.llm.text import ascii_lower
from moodledger.scratch import Scratch

WINDOW_WORDS = 10

# Words may be this far from their expected distance in a proximity match.
SLOP = 2

# Benchmarks with at most this many distinct words, or rows for anchor words, are broadcast.
BROADCAST_ROWS = 200_000

# Beyond that, the postings of each word are spread over this many tasks.
SALTS = 32

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOCUMENT = ["doc_id", "document"]


def text_words(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, after A-Z is put in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """One row per window of every item: its number, words, and ``check_1`` and ``check_2``, a 128-bit hash of them."""
    words = items.select("item_id", text_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))).alias("at")
    windows = words.select("item_id", "words", start).select("item_id", F.slice("words", F.col("at"), window_words).alias("words"))
    return windows.distinct().select(
        F.monotonically_increasing_id().alias("window"), "*", F.xxhash64("words").alias("check_1"), F.xxhash64(F.lit(1), "words").alias("check_2")
    )


def small(df: DataFrame) -> bool:
    return df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def broadcast_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if small(df) else df


def document_key() -> Column:
    """One number for a document. Should two share it, their texts still tell which passages each has."""
    return F.xxhash64("doc_id", "text")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of ``terms`` in all documents: ``document``, ``term`` and ``position``.

    Every document also has one for the empty word, with its ``doc_id`` and its number of words as position.
    """
    words = F.concat(text_words(F.col("text")), F.array(F.lit("")))
    occurrences = docs.select("doc_id", document_key().alias("document"), F.posexplode(words).alias("position", "word"))
    doc_id = F.when(F.col("word") == "", F.col("doc_id")).alias("doc_id")
    occurrences = occurrences.select("document", F.xxhash64("word").alias("term"), "position", doc_id)
    return occurrences.join(broadcast_small(terms), "term", "left_semi")


def anchor_words(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """The rarest word of each window (``rank`` 1) and the next one (``rank`` 2), with their offsets.

    The only word of a window is both.
    """
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    words = windows.select("window", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    rarest = Window.partitionBy("window").orderBy("n", "offset")
    ranked = (
        words.withColumn("term", F.xxhash64("word")).join(broadcast_small(counts), "term")
        .withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
    )
    ranks = F.when(F.col("length") == 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array("rank"))
    return ranked.select("window", "term", "offset", F.explode(ranks).alias("rank"))


def intersect(postings: DataFrame, anchors: DataFrame, slop: int) -> DataFrame:
    """Where a window's anchor words meet: ``document``, ``window``, ``start`` and ``distance`` from their right places.

    A document is cut into cells. The starts that an anchor word's places ask for
    are the bits of a number for each cell, so postings are never paired. A start
    close to a cell's edge is in the next cell's bits too.
    """
    if small(anchors):
        found = postings.join(F.broadcast(anchors), "term")
    else:
        salt = F.pmod(F.col("document"), F.lit(SALTS))
        salted = anchors.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        found = postings.withColumn("salt", salt).join(salted, ["term", "salt"])
    width = 63 - 2 * slop
    start = F.col("position") - F.col("offset")
    first_cell, last_cell = (F.floor((start + reach) / width).cast("int") for reach in (-slop, slop))
    cells = F.when(F.col("rank") == 1, F.array(F.floor(start / width).cast("int"))).otherwise(F.sequence(first_cell, last_cell))
    found = found.select("document", "window", "rank", start.alias("at"), F.explode(cells).alias("cell"))
    # Bit ``slop`` stands for the first start of the cell.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") - F.col("cell") * width + slop)
    found = found.groupBy("document", "window", "cell").agg(
        F.bit_or(F.when(F.col("rank") == 1, bit)).alias("first"), F.bit_or(F.when(F.col("rank") == 2, bit)).alias("second")
    )
    near = F.lit(None).cast("int")
    place = F.col("place")
    for distance in range(slop, -1, -1):
        beside = F.getbit("second", place + distance) + F.getbit("second", place - distance)
        near = F.when(beside > 0, F.lit(distance)).otherwise(near)
    met = found.where("first IS NOT NULL AND second IS NOT NULL").select(
        "*", F.explode(F.sequence(F.lit(slop), F.lit(slop + width - 1))).alias("place")
    ).where(F.getbit("first", place) == 1)
    start = F.col("cell") * width + place - slop
    return met.select("document", "window", start.alias("start"), near.alias("distance")).where("distance IS NOT NULL")


def find_benchmark_items(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = SLOP) -> DataFrame:
    """Which words of each document lie in a benchmark passage, and of which items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. An item's windows are all its runs of
    ``window_words`` words, or all of it if it is shorter. One row per document:

    * ``doc_id``, its ``document`` key and ``n_words``,
    * ``n_hit``: words inside an exact occurrence of any window,
    * ``items``: sorted ids, as strings, of the items with such an occurrence,
    * ``near_items``: those of the other items that have a window whose two
      rarest words stand within ``slop`` words (31 at most) of their distance in
      the window.

    NULL texts have no words; items without words match nothing, and items
    without id are not listed. A repeated document gets the same result each
    time. Empty documents give an empty result, an empty benchmark no hits.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    windows = scratch.store(item_windows(items, window_words), "windows")
    words = windows.select(F.explode("words").alias("word")).unionByName(docs.sparkSession.createDataFrame([("",)], "word string"))
    terms = scratch.store(words.select(F.xxhash64("word").alias("term")).distinct(), "terms")
    postings = scratch.store(build_index(docs.select("doc_id", "text"), terms), "postings")
    anchors = scratch.store(anchor_words(windows, postings), "anchors")
    met = scratch.store(intersect(postings, anchors, slop), "met")
    lengths = postings.where(F.col("term") == F.xxhash64(F.lit(""))).select("doc_id", "document", F.col("position").cast("long").alias("n_words"))
    lengths = scratch.store(lengths, "lengths")
    scratch.drop("postings")

    passages = windows.select("window", F.size("words").alias("length"), "check_1", "check_2", F.col("item_id").cast("string").alias("item"))
    places = F.struct("start", "length", "check_1", "check_2", "item", "distance")
    few = small(met)
    by_document = met.join(broadcast_small(passages), "window").groupBy("document").agg(F.collect_list(places).alias("places"))
    by_document = scratch.store(by_document, "places")
    texts = docs.select("doc_id", document_key().alias("document"), "text")
    found = texts.join(F.broadcast(by_document) if few else by_document, "document")
    found = found.select(*DOCUMENT, "places", text_words(F.col("text")).alias("words"))

    def occurs(place: Column) -> Column:
        # slice() needs positive starts; a window that would begin before the text can't occur.
        passage = F.slice("words", F.greatest(place["start"] + 1, F.lit(1)), place["length"])
        same = (F.xxhash64(passage) == place["check_1"]) & (F.xxhash64(F.lit(1), passage) == place["check_2"])
        return (place["distance"] == 0) & (place["start"] >= 0) & same

    found = found.select(*DOCUMENT, "places", F.filter("places", occurs).alias("exact"))
    positions = F.flatten(F.transform("exact", lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1)))
    listed = F.array_sort(F.array_distinct(F.array_compact(F.transform("exact", lambda x: x["item"]))))
    near = F.array_distinct(F.array_compact(F.transform("places", lambda x: x["item"])))
    found = found.select(
        *DOCUMENT, F.size(F.array_distinct(positions)).cast("long").alias("n_hit"), listed.alias("items"), near.alias("near")
    ).dropDuplicates(DOCUMENT)

    nothing = F.array().cast("array<string>")
    return _same_document(lengths, found, "left").select(
        *DOCUMENT, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", nothing).alias("items"),
        F.array_sort(F.coalesce(F.array_except("near", "items"), nothing)).alias("near_items"),
    )


def _same_document(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on document id, which may be NULL, and key."""
    right = right.withColumnsRenamed({"doc_id": "id", "document": "key"})
    return left.join(right, left["doc_id"].eqNullSafe(right["id"]) & (left["document"] == right["key"]), how).drop("id", "key")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, unchanged."""
    found = find_benchmark_items(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("id"), F.col("document").alias("key"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (document_key() == F.col("key"))
    return docs.join(found, same, "left_anti")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits in every row of ``documents``."""
    found = find_benchmark_items(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
