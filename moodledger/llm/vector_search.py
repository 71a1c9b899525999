"""Exact search for the vectors with the largest inner products.

Every vector is keyed by its nearest pivot and its distance from it. Vectors
with neighbouring keys form a ring around the pivot. A query first looks at the
rings that its own distances from the pivots fall into, then at the others,
unless the triangle inequality shows that a ring can't hold a better vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodledger.operators.ordering import number_rows
from moodledger.scratch import Scratch

# Components are multiplied by this and rounded down before vectors are compared.
SCALE = 1024

# Pivots are chosen among about SAMPLE_VECTORS vectors, taken by the hash of their id.
PIVOTS = 64
SAMPLE_VECTORS = 2048

RING_VECTORS = 2048

# The queries of one pass have this many components together, so that they can be broadcast.
PASS_COMPONENTS = 1 << 22

# Scores that a task holds at a time.
SCORES = 1 << 22

LARGEST = (1 << 63) - 1
RING = ["pivot", "inner", "outer", "longest"]


class Queries(NamedTuple):
    """The queries of one pass; ``least`` is the lowest score that can still be among the best."""

    ids: np.ndarray
    vectors: np.ndarray
    least: np.ndarray


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """Scaled vectors as the rows of a matrix, with zeros behind those shorter than ``width``."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) == len(column) * width:
        rows = values.reshape(len(column), width)
    else:
        sizes = column.value_lengths().to_numpy(zero_copy_only=False)
        rows = np.zeros((len(column), width))
        rows[np.arange(width) < sizes[:, None]] = values
    with np.errstate(over="ignore"):
        return np.clip(np.floor(rows * SCALE), -1e150, 1e150)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (points**2).sum(1) - 2 * (vectors @ points.T)
    return np.sqrt(np.maximum(squares, 0))


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers, held within the range of a long."""
    norms = [np.sqrt((side**2).sum(1)).max(initial=0) for side in (left, right)]
    if norms[0] * norms[1] < 2.0**53:  # every sum on the way is a whole number that a double holds
        return (left @ right.T).astype(np.int64)
    left, right = (np.array([[int(x) for x in row] for row in side], object) for side in (left, right))
    return np.clip(left @ right.T, -LARGEST, LARGEST).astype(np.int64)


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors of the sample that lie far from each other."""
    chosen, nearest = [0], distances(sample, sample[:1])[:, 0]
    while len(chosen) < PIVOTS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
        nearest[chosen] = 0
    return sample[chosen]


def usable(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have both, with finite components only."""
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def build_index(scratch: Scratch, vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """All vectors sorted by nearest pivot and distance from it, each with the bounds of its ring.

    A ring has an ``inner`` and ``outer`` distance and the squared norm of its ``longest`` vector.
    """
    width, kind = pivots.shape[1], vectors.schema["vector"].dataType.simpleString()

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(whole_numbers(batch.column(1), width), pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(away.argmin(1), pa.int32()), pa.array(away.min(1))], ["id", "vector", "pivot", "distance"]
            )

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            squares = (whole_numbers(batch.column(1), width) ** 2).sum(1)
            starts = np.flatnonzero(np.diff(pivot, prepend=-1) != 0)
            starts = np.unique(np.concatenate([np.arange(a, b, RING_VECTORS) for a, b in zip(starts, [*starts[1:], len(pivot)])] or [starts]))
            sizes = np.diff(starts, append=len(pivot))
            of_ring = [f.reduceat(x, starts).repeat(sizes) if len(starts) else x for f, x in (
                (np.minimum, distance), (np.maximum, distance), (np.maximum, squares))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, of_ring)], ["id", "vector", *RING])

    keyed = vectors.mapInArrow(key, f"id long, vector {kind}, pivot int, distance double")
    order = ["pivot", "distance", "id"]
    rings = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return scratch.store(rings.mapInArrow(bound, f"id long, vector {kind}, pivot int, inner double, outer double, longest double"), "index")


def search(index: DataFrame, pivots: np.ndarray, queries: Queries, count: int, crossed: bool) -> DataFrame:
    """The best vectors that each task finds for each query: ``query`` (its place), ``id`` and ``score``.

    ``crossed`` selects the rings that a query's distance from their pivot falls into, otherwise the others are searched.
    """
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, least = shared.value
        least, away, squares = least.copy(), distances(vectors, pivots), (vectors**2).sum(1)
        found = np.empty((3, 0), np.int64)
        for batch in batches:
            candidates, rows = batch.column(0).to_numpy(), whole_numbers(batch.column(1), pivots.shape[1])
            ring = np.stack([column.to_numpy() for column in batch.columns[2:]])
            starts = np.flatnonzero((np.diff(ring, prepend=-1) != 0).any(0))
            for start, end in zip(starts, [*starts[1:], len(candidates)]):
                pivot, inner, outer, longest = ring[:, start]
                distance = away[:, int(pivot)]
                gap = np.maximum(np.maximum(inner - distance, distance - outer), 0)
                # No vector of the ring is nearer than the gap; the last factor covers rounding.
                bound = (squares + longest - gap**2) / 2 + (squares + longest) * 1e-5
                chosen = np.flatnonzero(((gap == 0) == crossed) & (np.maximum(bound, -LARGEST) >= least))
                step = max(1, SCORES // (end - start))
                for part in (chosen[at : at + step] for at in range(0, len(chosen), step)):
                    scores = inner_products(vectors[part], rows[start:end])
                    other = ids[part][:, None] != candidates[start:end]
                    if end - start > count:
                        # One more than asked for, since the query itself may be among them.
                        lowest = np.partition(scores, end - start - count - 1, 1)[:, end - start - count - 1]
                        least[part] = np.maximum(least[part], lowest)
                    query, at = np.nonzero(other & (scores >= least[part][:, None]))
                    found = np.hstack([found, (part[query], candidates[start:end][at], scores[query, at])])
                if found.shape[1] > SCORES // 8:
                    found = best(found, count)
        found = best(found, count)
        for at in range(0, found.shape[1], 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found[:, at : at + 10_000]], ["query", "id", "score"])

    return index.mapInArrow(look, "query long, id long, score long")


def best(found: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` highest scores of each query, ties to the smaller id."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    first = np.flatnonzero(np.diff(found[0], prepend=-1) != 0)
    rank = np.arange(found.shape[1]) - first.repeat(np.diff(first, append=found.shape[1]))
    return found[:, rank < count]


def largest_inner_products(
    vectors: DataFrame, queries: DataFrame, count: int, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query, exactly.

    Both tables need an id and a vector column; others are ignored. Components
    are scaled and rounded down to whole numbers first. A query never finds
    vectors with its own id. One row per query and rank: ``query_id``, ``rank``
    from 1, ``id`` and ``score``; on equal scores the smaller id comes first. A
    query finds fewer if there are no more.

    Rows take no part if the id, the vector or a component is NULL, or a
    component isn't finite. A shorter vector counts as filled up with zeros.
    Repeated vectors are found each time, repeated queries answered each time.
    Scores beyond the range of a long are held at its ends. Empty tables give an
    empty result.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-search")
    vectors, queries = usable(vectors, id_column, vector_column), usable(queries, id_column, vector_column)
    queries = scratch.store(number_rows(queries, [F.col("id"), F.col("vector")]), "queries")
    size = F.max(F.size("vector"))
    total, width = vectors.agg(F.count("*"), size).first()
    asked, wider = queries.agg(F.count("*"), size).first()
    found = spark.createDataFrame([], "query_id long, rank int, id long, score long")
    if not total or not asked:
        return found
    width = max(width, wider, 1)
    unit = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    sample = vectors.where(unit < SAMPLE_VECTORS / total).select("vector").toArrow().column(0).combine_chunks()
    pivots = choose_pivots(whole_numbers(sample, width))
    index = build_index(scratch, vectors, pivots)

    per_pass = max(1, PASS_COMPONENTS // width)
    for start in range(0, asked, per_pass):
        part = queries.where(F.col("position").between(start + 1, start + per_pass)).select("position", "id", "vector")
        rows = part.toArrow().combine_chunks().sort_by("position")
        block = Queries(rows["id"].to_numpy(), whole_numbers(rows["vector"].combine_chunks(), width), np.full(len(rows), -LARGEST))
        near = scratch.store(search(index, pivots, block, count, crossed=True), f"near-{start}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = near.withColumn("rank", F.row_number().over(order))
        for row in ranked.where(F.col("rank") == count).select("query", "score").toLocalIterator():
            block.least[row.query] = row.score
        others = search(index, pivots, block, count, crossed=False)
        ranked = near.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        ids = part.select((F.col("position") - start - 1).alias("query"), F.col("id").alias("query_id"))
        found = found.unionByName(scratch.store(ranked.join(ids, "query").select(found.columns), f"found-{start}"))
        scratch.drop(f"near-{start}")
    return found


def hundredth_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector of ``embeddings`` among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return largest_inner_products(vectors, vectors.where("vec_id % 100 = 0"), 10).withColumnRenamed("id", "vec_id")
