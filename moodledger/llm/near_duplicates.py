"""Near-duplicate documents: a self-join on the Jaccard similarity of word shingles.

Documents with equal shingle sets are one candidate. The rest meet in tiles, by
size band and an equal part of their shingles. Texts that only share passages
meet too, and chains of them can connect much of a corpus. Such large clusters
are first cut apart by hashed bitmaps alone, which are much smaller than the
shingles and bound the overlap from above. What still hangs together is compared
in tiers of sizes and blocks, where intersecting the sorted shingles settles it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodledger.llm.components import connected_components
from moodledger.llm.keyed_joins import HOT_SHARE, SMALL_ROWS, join_groups
from moodledger.llm.shingles import HALF, mix, shingle_set, tile_keys
from moodledger.scratch import Scratch

# Two sets of shingles of so many words link when 100 * intersection >= LINK_PERCENT * union.
SHINGLE_WORDS = 3
LINK_PERCENT = 90

# Shingles compared by one task at most, apart from those of a single pair.
BLOCK_SHINGLES = 4_000_000

# Bits of the bitmaps for each shingle of an average set, and in total.
BITS_PER_SHINGLE = 4
MAX_BITS = 8192

# Documents in a block whose bitmaps are compared by one task.
BLOCK_BITMAPS = 8192

# At most this many tiles are broadcast (three numbers each, 24 MB in all).
SMALL_TILES = 1_000_000

PLACES = "array<struct<cluster: bigint, tier: bigint, block: bigint, blocks: bigint>>"
SETS = "row long, doc_id long, n_shingles long, set_1 long, set_2 long, keys array<long>"


def describe_sets(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Size, 128-bit identity and tile keys of every text's shingle set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), shingle_words) for text in batch.column(2)]
            keys = [tile_keys(s, percent) for s in found]
            identity = [[int(x.view(np.int64)) for x in (mix(s).sum(dtype=np.uint64), mix(s ^ HALF).sum(dtype=np.uint64))] for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(len, found), pa.int64()),
                 *(pa.array([x[i] for x in identity], pa.int64()) for i in (0, 1)), pa.array(keys, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_shingles", "set_1", "set_2", "keys"],
            )

    return rows.select("row", F.col("doc_id").cast("long"), "text").mapInArrow(describe, SETS)


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set; a bit tells whether an odd number of shingles fall on it.

    Two bitmaps differ in at most as many bits as their sets differ in shingles.
    """
    bits = 64
    while bits < min(MAX_BITS, BITS_PER_SHINGLE * np.mean([len(s) for s in sets])):
        bits *= 2
    rows = np.zeros((len(sets), bits), bool)
    for row, shingles in zip(rows, sets):
        row[:] = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(rows, axis=1).view(np.uint64)


def bitmap(shingles: np.ndarray) -> bytes:
    """The bits of one set, as many as its own size asks for."""
    return bitmaps([shingles]).tobytes()


def to_equal_length(maps: list[bytes]) -> np.ndarray:
    """One row per bitmap, folded to the shortest one's length.

    Lengths are powers of two, so folding gives the bits that a shorter bitmap would have had.
    """
    length = min(map(len, maps))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(m, np.uint64).reshape(-1, length // 8), axis=0) for m in maps])


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """The exact test on two sorted sets."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def spanning_links(
    ids: np.ndarray, sizes: np.ndarray, maps: np.ndarray, percent: int, sets: list[np.ndarray] | None = None
) -> list[tuple[int, int]]:
    """The sets that chains of links connect, each as links from its smallest id to the others.

    Without ``sets``, all links count that the sizes and bitmaps leave possible.
    """
    waiting = np.ones(len(ids), bool)
    links = []
    for start in range(len(ids)):
        if not waiting[start]:
            continue
        waiting[start] = False
        chain, done = [start], 0
        while done < len(chain):
            one = chain[done]
            done += 1
            others = np.flatnonzero(waiting)
            total = sizes[others] + sizes[one]
            # differences = union - intersection <= (100 - p) / (100 + p) * (size + size)
            most = total * (100 - percent) // (100 + percent)
            near = np.abs(sizes[others] - sizes[one]) <= most
            others, most = others[near], most[near]
            differing = np.bitwise_count(maps[others] ^ maps[one]).sum(axis=1)
            found = [int(other) for other in others[differing <= most] if sets is None or linked(sets[one], sets[other], percent)]
            waiting[found] = False
            chain += found
        smallest = ids[chain].min()
        links += [(int(smallest), int(i)) for i in ids[chain] if i != smallest]
    return links


def link_within_clusters(members: DataFrame, shingle_words: int, percent: int, exact: bool = True) -> DataFrame:
    """Links (``a``, ``b``) between documents that meet, from ``doc_id``, ``text`` and ``places``.

    A place has a ``cluster``, a ``tier`` of sizes, and one of its ``blocks``. Each
    two blocks of a tier are compared by a task of their own. Unless ``exact``,
    only bitmaps are sent there, and links that they can't rule out come back too.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in batch.column(1)]
            found = [s.tobytes() if exact else bitmap(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(found, pa.binary()), batch.column(2)],
                ["doc_id", "size", "content", "places"],
            )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows.content] if exact else None
        maps = bitmaps(sets) if exact else to_equal_length(list(rows.content))
        links = spanning_links(rows.doc_id.to_numpy(), rows["size"].to_numpy(), maps, percent, sets)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    sets = members.select("doc_id", "text", "places").mapInArrow(hashed, f"doc_id long, size long, content binary, places {PLACES}")
    placed = sets.select("doc_id", "size", "content", F.inline("places"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    return (
        placed.select("*", other)
        .select("cluster", "tier", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "doc_id", "size", "content")
        .groupBy("cluster", "tier", "x", "y").applyInPandas(compare, "a long, b long")
    )


def meeting_places(members: DataFrame, scratch: Scratch, name: str, percent: int, blocks: Column) -> DataFrame:
    """Where the documents of each cluster are compared: ``doc_id`` and ``places``.

    Similar sets differ little in size. The documents of a cluster that is too
    large for one task are dealt into tiers of sizes, each into its own and the
    next one, so that similar ones share a tier. ``blocks`` tells from a tier's
    documents into how many blocks it is cut.
    """
    hot = F.col("n") > HOT_SHARE * members.count()
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n"))
    members = join_groups(members, scratch.store(sizes, f"{name}-sizes"), ["component"], hot)
    # Slightly wider than the largest ratio, so that rounding can't put similar sizes two tiers apart.
    ratio = math.log(100 / min(percent, 99)) * 1.000001
    tier = F.floor(F.log("n_shingles") / ratio)
    tiers = F.when(F.col("total") > BLOCK_SHINGLES, F.array(tier, tier + 1)).otherwise(F.array(F.lit(0).cast("long")))
    members = scratch.store(members.select("component", "node", "n_shingles", F.explode(tiers).alias("tier")), f"{name}-tiers")
    blocks = members.groupBy("component", "tier").agg(F.ceil(blocks).alias("blocks"), F.count("*").alias("n"))
    placed = join_groups(members, scratch.store(blocks, f"{name}-blocks"), ["component", "tier"], hot)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")
    place = F.struct(F.col("component").alias("cluster"), "tier", block, "blocks")
    return placed.groupBy(F.col("node").alias("doc_id")).agg(F.collect_list(place).alias("places"))


def cut_large_clusters(members: DataFrame, docs: DataFrame, scratch: Scratch, shingle_words: int, percent: int) -> DataFrame:
    """Replace each cluster too large for one task by the smaller ones that its documents' bitmaps leave connected."""
    large = members.groupBy("component").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > BLOCK_SHINGLES)
    large = scratch.store(large.select("component"), "large")
    if large.isEmpty():
        return members
    inside = scratch.store(members.join(F.broadcast(large), "component"), "inside")
    placed = scratch.store(meeting_places(inside, scratch, "bitmap", percent, F.count("*") / BLOCK_BITMAPS), "bitmap-placed")
    possible = link_within_clusters(with_texts(placed, docs), shingle_words, percent, exact=False)
    parts = connected_components(possible, scratch, "parts").join(inside.select("node", "n_shingles"), "node")
    rest = members.join(F.broadcast(large), "component", "left_anti")
    return scratch.store(rest.unionByName(parts), "parts")


def with_texts(placed: DataFrame, docs: DataFrame) -> DataFrame:
    few = placed.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(placed) if few else placed, "doc_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = LINK_PERCENT) -> DataFrame:
    """Group documents that chains of near-equal texts connect.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored. Two documents link when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` in a hundred. One row per input row comes back:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links reach. Texts that are NULL or have no words link with nothing.
    Rows that repeat a ``doc_id`` count as one document. A row without
    ``doc_id`` takes the group of the documents with the same shingles, if any.
    An empty table stays empty.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    sets = scratch.store(describe_sets(rows, shingle_words, percent), "sets")

    identity = ["set_1", "set_2"]
    classes = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*identity).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles")
    )
    classes = scratch.store(classes, "classes")

    # Copies bring their keys along, which costs less than a shuffle that takes them out.
    keyed = sets.where("doc_id IS NOT NULL").select("doc_id", F.explode("keys").alias("key"))
    tiles = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    tiles = scratch.store(tiles.where("hub < last"), "tiles")
    larger = tiles.where("n > 2").select("key", "hub", "n")
    met = join_groups(keyed, larger, ["key"], F.col("n") > HOT_SHARE * _total(tiles), small_rows=SMALL_TILES)
    edges = tiles.where("n = 2").select(F.col("hub").alias("a"), F.col("last").alias("b"))
    edges = edges.unionByName(met.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")))
    clusters = connected_components(edges, scratch, "clusters")

    members = scratch.store(
        clusters.join(classes.select(F.col("first").alias("node"), "n_shingles"), "node"), "members"
    )
    members = cut_large_clusters(members, docs, scratch, shingle_words, percent)
    placed = scratch.store(meeting_places(members, scratch, "set", percent, F.sum("n_shingles") / BLOCK_SHINGLES), "placed")
    groups = connected_components(link_within_clusters(with_texts(placed, docs), shingle_words, percent), scratch, "groups")

    result = classes.select(*identity, "first", "copies").join(
        groups.withColumnRenamed("node", "first"), "first", "left"
    ).where("copies > 1 OR component IS NOT NULL")
    result = scratch.store(result.select(*identity, "copies", F.coalesce("component", "first").alias("component_id")), "result")
    found = join_groups(sets.select("row", *identity), result, identity, F.col("copies") > HOT_SHARE * sets.count())
    return sets.select("row", "doc_id", "n_shingles").join(found.select("row", "component_id"), "row", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _total(groups: DataFrame) -> int:
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
