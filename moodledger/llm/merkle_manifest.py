"""A Merkle tree over a table of documents, and proofs that each document is unchanged.

Every document is a leaf. The leaves of a language form a tree in which up to
eight neighbours are hashed into one parent, and the roots of the languages form
a last tree in the same way. Nodes are stored as rows that name their parent, so
that one recursive query climbs from every leaf to the root.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodledger.operators.ordering import number_rows
from moodledger.scratch import Scratch

FANOUT = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# The tree over the languages; those of the languages are numbered from 1.
TOP = 0

NODE = "struct<tree: bigint, level: int, number: bigint>"

# Digests are stored as 32 bytes and hashed as hexadecimal text.
CLIMB = """
WITH RECURSIVE climb AS (
    SELECT position, 0 AS level, parent, place, current AS digest, CAST(NULL AS BINARY) AS siblings
    FROM {leaves} WHERE current IS NOT NULL
    UNION ALL
    SELECT
        below.position,
        below.level + 1,
        above.parent,
        above.place,
        unhex(sha2(lower(hex(concat(
            substring(above.children, 1, 32 * below.place), below.digest, substring(above.children, 32 * below.place + 33)
        ))), 256)),
        concat(substring(above.children, 1, 32 * below.place), substring(above.children, 32 * below.place + 33))
    FROM climb AS below JOIN {nodes} AS above ON below.parent = above.node
)
SELECT position, level, IF(parent IS NULL, digest, NULL) AS folded, siblings FROM climb LIMIT ALL
"""


class Manifest(NamedTuple):
    """The tree of one state of a table.

    ``leaves`` has a row per document: its ``position`` in the order of leaves,
    ``doc_id``, ``leaf``, ``tree``, ``parent`` and ``place`` among the parent's
    children. ``nodes`` has a row per inner node: ``node``, ``parent``,
    ``place`` and ``children``, their digests in order. ``subroots`` has the
    ``subroot`` of every language's ``tree``. Digests are bytes. ``root`` is
    NULL for an empty table.
    """

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: bytes | None


def row_digest() -> Column:
    """SHA-256 of a document's row: each value with its number of bytes in front, ``-`` for NULL."""
    values = [F.col(c).cast("string") for c in COLUMNS]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def hexadecimal(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def node(tree: Column, level: int, number: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), number.cast("long").alias("number"))


def with_parent(rows: DataFrame, level: int, trees: int) -> DataFrame:
    """Add the ``parent`` of the nodes of one level and their ``place`` among its children; the root has none.

    The last node of a language's tree is a child in the tree over all ``trees`` languages.
    """
    tree, number = F.col("tree"), F.col("number")
    joins = (tree != TOP) & F.lit(trees > 1)
    parent = F.when(F.col("size") > 1, node(tree, level + 1, F.floor(number / FANOUT)))
    parent = parent.when(joins, node(F.lit(TOP), 1, F.floor((tree - 1) / FANOUT)))
    place = F.when(F.col("size") > 1, number).otherwise(tree - 1) % FANOUT
    return rows.withColumns({"parent": parent, "place": place.cast("int")})


def grow(scratch: Scratch, name: str, rows: DataFrame, trees: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash neighbours into parents until every tree has one node left: the new nodes by level, and what is left.

    ``rows`` has the ``tree``, ``number``, ``digest`` and tree's ``size`` of every leaf.
    """
    levels, left = [], [rows.where("size = 1")]
    while not (rows := rows.where("size > 1")).isEmpty():
        child = F.struct((F.col("number") % FANOUT).alias("place"), "digest")
        parents = rows.groupBy(
            "tree", F.floor(F.col("number") / FANOUT).alias("number"), F.ceil(F.col("size") / FANOUT).alias("size")
        ).agg(F.array_sort(F.collect_list(child)).alias("run"))
        children = F.aggregate("run", F.lit(b""), lambda joined, child: F.concat(joined, child["digest"]))
        parents = parents.select("tree", "number", "size", children.alias("children"))
        parents = parents.withColumn("digest", F.unhex(F.sha2(hexadecimal("children"), 256)))
        level = len(levels) + 1
        parents = with_parent(parents, level, trees).withColumn("node", node(F.col("tree"), level, F.col("number")))
        rows = scratch.store(parents, f"{name}-{level}")
        levels.append(rows.select("node", "parent", "place", "children"))
        left.append(rows.where("size = 1"))
    return levels, reduce(DataFrame.unionByName, [r.select("tree", "digest") for r in left])


def build_manifest(docs: DataFrame) -> Manifest:
    """Hash a table with the columns of ``COLUMNS``; others are ignored.

    Languages stand in the order of their UTF-8 bytes and documents in that of
    their ids, NULL first; rows that share an id, in that of their digests.
    """
    scratch = Scratch(docs.sparkSession, "merkle-manifest")
    order = [F.col("lang"), F.col("doc_id"), F.col("leaf")]
    ordered = number_rows(docs.select("lang", "doc_id", row_digest().alias("leaf")), order)
    languages = ordered.groupBy("lang").agg(F.min("position").alias("start"), F.count("*").alias("size"))
    languages = scratch.store(number_rows(languages, [F.col("lang")], "tree").withColumnRenamed("lang", "of"), "languages")
    trees = languages.count()
    leaves = ordered.join(languages, F.col("lang").eqNullSafe(F.col("of"))).withColumn("number", F.col("position") - F.col("start"))
    leaves = with_parent(leaves, 0, trees)
    leaves = scratch.store(leaves.select("position", "doc_id", "leaf", "tree", "number", "size", "parent", "place"), "leaves")

    levels, subroots = grow(scratch, "nodes", leaves.withColumnRenamed("leaf", "digest"), trees)
    subroots = scratch.store(subroots.withColumnRenamed("digest", "subroot"), "subroots")
    top = subroots.select(
        F.lit(TOP).alias("tree"), (F.col("tree") - 1).alias("number"), F.lit(trees).alias("size"), F.col("subroot").alias("digest")
    )
    top_levels, root = grow(scratch, "top", top, trees)
    none = docs.sparkSession.createDataFrame([], f"node {NODE}, parent {NODE}, place int, children binary")
    nodes = reduce(DataFrame.unionByName, [none, *levels, *top_levels])
    found = root.first()
    return Manifest(leaves.drop("number", "size"), nodes, subroots, bytes(found.digest) if found else None)


def verify_documents(manifest: Manifest, current: DataFrame) -> DataFrame:
    """Check every document of a manifest against a ``current`` state of its table.

    Each current row is hashed and folded with the siblings on its way to the
    root; only an unchanged row ends at the manifest's root. One row per leaf:

    * ``doc_id``, ``leaf``, ``subroot`` and ``root`` of the manifest,
    * ``siblings``: digests of the proof, joined from the leaf's level to the root,
    * ``folded_root``: where the current row leads, and ``verified``.

    A document that is gone has no ``siblings`` and ``folded_root`` and isn't
    verified. Of current rows that share an id, the one with the smallest digest
    speaks for all. An empty manifest gives an empty result.
    """
    spark = current.sparkSession
    now = current.groupBy(F.col("doc_id").alias("id")).agg(F.min(row_digest()).alias("current"))
    leaves = manifest.leaves.join(now, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
    leaves = Scratch(spark, "merkle-proof").store(leaves, "leaves")
    steps = spark.sql(CLIMB, leaves=leaves, nodes=manifest.nodes)
    proofs = steps.groupBy("position").agg(
        F.max("folded").alias("folded_root"), F.array_sort(F.collect_list(F.struct("level", "siblings"))).alias("steps")
    )
    joined = F.aggregate("steps", F.lit(b""), lambda before, step: F.concat(before, F.coalesce(step["siblings"], F.lit(b""))))
    root = F.lit(manifest.root).cast("binary")
    return (
        leaves.join(manifest.subroots, "tree").join(proofs.withColumn("siblings", joined), "position", "left")
        .select(
            "doc_id", "leaf", "subroot", root.alias("root"), "siblings", "folded_root",
            F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
        )
    )


def verification_digests(manifest: Manifest, current: DataFrame) -> DataFrame:
    """``verify_documents`` with all digests as hexadecimal text and the proof as a digest of its digests."""
    digests = {name: hexadecimal(name) for name in ("leaf", "subroot", "root", "folded_root")}
    found = verify_documents(manifest, current).withColumns(digests)
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(hexadecimal("siblings"), 256).alias("proof_sha256"), "folded_root", "verified"
    )
