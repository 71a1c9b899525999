"""Account clustering: k-means with restarts, Euclidean silhouette, profiles and archetype names.

* ``fit_kmeans`` starts k-means from several seeds, with MLlib's first centres.
  All starts share one pass over the points per step, and for all numbers of
  clusters. It keeps the lowest-cost start, then refines
  the assignment until every point sits with its nearest cluster mean. The
  nearest-centre rule is a column expression over at most k literal centres,
  so no join is needed.
* ``silhouette`` is the exact Euclidean silhouette. Points are hashed into
  blocks; each pair of blocks is one pandas task computing dense distances
  and reducing them at once to one row per point, with a sum per cluster.
  Blocks grow with the number of points instead of becoming more, so what is
  shuffled grows no faster than the points; only the distances are quadratic.
  ``sample_fraction`` scores a hash-chosen sample of points against all points.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ARCHETYPE_RULES_DOC = """First rule that holds, quantiles taken across the cluster rows:
1. avg_daily_trades >= q75 and avg_leverage >= q75: Aggressive High-Volume
2. avg_daily_pnl > 0 and avg_win_rate >= q65: Consistent Winners
3. avg_daily_trades <= q25: Low-Activity Traders
4. pnl_volatility >= q75: Volatile Opportunists
5. otherwise: Balanced Swing Traders"""

POINTS_PER_PARTITION = 50_000

# Points of both sides whose distances are computed at a time within a pair of blocks, to stay in the processor's cache.
CACHED_ROWS, CACHED_COLUMNS = 64, 512

# Each point is copied once per block. There are more blocks than this only where they would exceed the largest size.
FEW_BLOCKS, LARGEST_BLOCK = 24, 1 << 16

# The eight profile features, in order.
PROFILE_FEATURES = [
    "active_days", "avg_daily_trades", "avg_daily_volume", "avg_daily_pnl", "pnl_volatility", "avg_win_rate",
    "avg_leverage", "avg_coin_diversity",
]


def _nearest(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the smaller index."""
    d2 = [
        sum(((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(features)), F.lit(0.0)) for c in centers
    ]
    best = F.least(*d2) if len(d2) > 1 else d2[0]
    expr = F.lit(len(d2) - 1)
    for j in range(len(d2) - 2, -1, -1):
        expr = F.when(d2[j] == best, F.lit(j)).otherwise(expr)
    return expr.cast("int")


def _first_centers(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """Where MLlib's k-means begins with this seed."""
    return np.array(KMeans(k=k, seed=seed, maxIter=0, featuresCol="__v", predictionCol="__c").fit(vectors).clusterCenters())


def nearest_sums(points: np.ndarray, centers: Sequence[np.ndarray]) -> np.ndarray:
    """What one step of k-means needs, for several sets of centres at once.

    One row per centre, set after set: the coordinate sums of the points nearest to
    it (ties to the first centre of the set), their number and their squared distances.
    """
    every = np.vstack(centers)
    ends = np.cumsum([len(c) for c in centers])
    by_size = [(k, np.flatnonzero([len(c) == k for c in centers])) for k in sorted({len(c) for c in centers})]
    # Centres of equally large sets side by side: first all first ones, then all second ones.
    order = np.concatenate([(ends[sets] - k + np.arange(k)[:, None]).ravel() for k, sets in by_size])
    arranged = every[order]
    offset, factors = (arranged**2).sum(axis=1)[:, None], -2 * arranged
    found = np.zeros((len(every), points.shape[1] + 2))
    for at in range(0, len(points), CACHED_COLUMNS):
        part = points[at : at + CACHED_COLUMNS]
        norms = (part * part).sum(axis=1)
        distances = factors @ part.T + offset
        member, missed = np.zeros(distances.shape), np.zeros(len(order))
        start = 0
        for k, sets in by_size:
            rows = slice(start, start + k * len(sets))
            near = distances[rows].reshape(k, len(sets), -1)
            best, free = near.min(axis=0), np.ones(near.shape[1:], bool)
            for j, chosen in enumerate(member[rows].reshape(near.shape)):
                hit = (near[j] == best) & free
                free &= ~hit
                chosen[:] = hit
                missed[start + j * len(sets) : start + (j + 1) * len(sets)] = (np.maximum(best + norms, 0) * hit).sum(axis=1)
            start = rows.stop
        found[order] += np.column_stack([member @ np.column_stack([part, np.ones(len(part))]), missed])
    return found


def _step(points: DataFrame, centers: list[np.ndarray]) -> list[np.ndarray]:
    """``nearest_sums`` over all points, cut up by set of centres. Each partition sends one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(nearest_sums(np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]), centers) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    found = [np.frombuffer(r["sums"]) for r in points.mapInArrow(run, "sums binary").collect()]
    total = np.sum(found, axis=0).reshape(-1, len(points.columns) + 2)
    return np.split(total, np.cumsum([len(c) for c in centers])[:-1])


def kmeans_starts(
    points: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    n_init: int = 20,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-4,
    parallelism: int | None = None,
) -> dict[int, list[list[float]]]:
    """Centres of the lowest-cost start per k; starts use seeds ``seed .. seed + n_init - 1``.

    MLlib chooses each start's first centres. All starts then move together, one
    pass over the points per step, by MLlib's rules: a start ends when none of its
    centres moves farther than ``tol``, and a centre without points stays.

    The input is cut into partitions of about ``POINTS_PER_PARTITION`` points
    (at least one, at most the default parallelism), so the many small jobs of
    a restart do not pay for idle tasks on small inputs.
    """
    n = points.count()
    cores = points.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, math.ceil(n / POINTS_PER_PARTITION)))
    # Choosing first centres is a chain of small jobs; twice as many submitters as cores keeps the cores busy.
    parallelism = parallelism or max(8, min(32, 2 * cores))
    vectors = (
        VectorAssembler(inputCols=list(features), outputCol="__v").transform(points)
        .select("__v", *[F.col(f).cast("double").alias(f) for f in features]).repartition(parts).persist()
    )
    try:
        starts = [(k, i) for k in ks for i in range(n_init)]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            centers = list(pool.map(lambda ki: _first_centers(vectors.select("__v"), ki[0], seed + ki[1]), starts))
        costs, moving = [0.0] * len(starts), list(range(len(starts)))
        for _ in range(max_iter):
            if not moving:
                break
            still = []
            for s, sums in zip(moving, _step(vectors.select(*features), [centers[s] for s in moving])):
                members = sums[:, -2:-1]
                moved = np.where(members > 0, sums[:, :-2] / np.maximum(members, 1), centers[s])
                if (((moved - centers[s]) ** 2).sum(axis=1) > tol * tol).any():
                    still.append(s)
                centers[s], costs[s] = moved, sums[:, -1].sum()
            moving = still
    finally:
        vectors.unpersist()
    best = {k: min((s for s in range(len(starts)) if starts[s][0] == k), key=costs.__getitem__) for k in ks}
    return {k: centers[s].tolist() for k, s in best.items()}


def refine(points: DataFrame, features: Sequence[str], centers: list[list[float]], max_rounds: int = 10_000) -> DataFrame:
    """Reassign to the nearest mean until no account changes cluster; returns (account, features, cluster).

    A cluster that empties takes over the point farthest from its own mean, so
    their number stays the same while there are distinct points left. Raises an
    error if accounts still move after ``max_rounds``.
    """
    current = [list(c) for c in centers]
    before = None
    for _ in range(max_rounds):
        cluster = _nearest(features, current)
        moved = F.count_if(cluster != _nearest(features, before)) if before else F.count(F.lit(1))
        rows = points.groupBy(cluster.alias("cluster")).agg(moved.alias("moved"), *[F.avg(f).alias(f) for f in features]).collect()
        if not rows:
            return points.withColumn("cluster", cluster)
        means = {int(r["cluster"]): [float(r[f]) for f in features] for r in rows}
        empty = [j for j in range(len(current)) if j not in means]
        far = _farthest(points, features, current) if empty else None
        if not sum(r["moved"] for r in rows) and (far is None or far in current):
            return points.withColumn("cluster", cluster)
        before, current = current, [means.get(j, current[j]) for j in range(len(current))]
        if far is not None and far not in current:
            current[empty[0]] = far
    raise RuntimeError(f"accounts still change cluster after {max_rounds} rounds")


def _farthest(points: DataFrame, features: Sequence[str], centers: list[list[float]]) -> list[float]:
    """The point with the largest distance to its nearest centre."""
    distance = F.array_min(F.array(*[
        sum(((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(features)), F.lit(0.0)) for c in centers
    ]))
    return [float(x) for x in points.agg(F.max_by(F.array(*features), distance)).first()[0]]


def renumber(assigned: DataFrame) -> DataFrame:
    """Clusters numbered 0.. by member count descending, then by smallest member account."""
    # One row per cluster (at most k), so the unpartitioned window is tiny.
    order = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.min("account").alias("first"))
    mapping = order.select(
        "cluster",
        (F.row_number().over(Window.orderBy(F.desc("n"), F.asc("first"))) - 1).cast("int").alias("__new"),
    )
    return assigned.join(F.broadcast(mapping), "cluster").drop("cluster").withColumnRenamed("__new", "cluster")


def fit_kmeans(points: DataFrame, features: Sequence[str], k: int, n_init: int = 20, seed: int = 42) -> DataFrame:
    """Best-of-``n_init`` k-means assignment: (account, features..., cluster), renumbered."""
    centers = kmeans_starts(points, features, [k], n_init=n_init, seed=seed)[k]
    return renumber(refine(points, features, centers))


def distance_sums(a: np.ndarray, b: np.ndarray, belongs: np.ndarray) -> np.ndarray:
    """Euclidean distances from each row of ``a`` to the rows of ``b``, summed by the columns of ``belongs``.

    Squared distances come from one matrix product, ``|x|^2 - 2xy + |y|^2``. It
    loses digits where points are much closer than they are far from the origin,
    so these pairs are computed again from their differences.
    """
    sums = np.zeros((len(a), belongs.shape[1]))
    norms = (a * a).sum(axis=1)
    left = np.column_stack([a, norms, np.ones(len(a))])
    right = np.column_stack([-2 * b, np.ones(len(b)), (b * b).sum(axis=1)]).T
    for start in range(0, len(b), CACHED_COLUMNS):
        others = slice(start, start + CACHED_COLUMNS)
        columns, members = np.ascontiguousarray(right[:, others]), belongs[others]
        for at in range(0, len(a), CACHED_ROWS):
            rows = slice(at, at + CACHED_ROWS)
            squares = left[rows] @ columns
            i, j = np.divmod(np.flatnonzero(squares <= 1e-3 * norms[rows, None]), squares.shape[1])
            squares[i, j] = ((a[at + i] - b[start + j]) ** 2).sum(axis=1)
            sums[rows] += np.sqrt(squares, out=squares) @ members
    return sums


def _block_sums(features: list[str], labels: list[str], clusters: list[tuple[int, int]]):
    """Distances from each left point to the points of the right block, summed for each (labelling, cluster)."""
    names = [f"d{i}" for i in range(len(clusters))]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({name: [] for name in ["account", *labels, *names]})
        belongs = np.column_stack([right[labels[i]].to_numpy() == cluster for i, cluster in clusters]).astype(float)
        sums = distance_sums(left[features].to_numpy(dtype=float), right[features].to_numpy(dtype=float), belongs)
        return pd.concat([left[["account", *labels]], pd.DataFrame(sums, columns=names, index=left.index)], axis=1)

    return run


def block_count(points: int, block_rows: int) -> int:
    return max(1, min(math.ceil(points / block_rows), FEW_BLOCKS), math.ceil(points / LARGEST_BLOCK))


def silhouette_by_point(
    assigned: DataFrame,
    features: Sequence[str],
    block_rows: int = 2048,
    sample_fraction: float | None = None,
    seed: int = 42,
    labels: Sequence[str] = ("cluster",),
) -> DataFrame:
    """Per scored point: ``a``, ``b`` and its silhouette ``s`` (0 when alone or ``max(a, b) = 0``).

    ``labels`` names the columns that each hold one clustering of the points.
    All are scored from the same distances; ``labelling`` is the place in ``labels``.
    Blocks have about ``block_rows`` points, or more where there are many points.
    """
    features, labels = list(features), list(labels)
    base = assigned.select(
        "account", *[F.col(c).cast("int").alias(c) for c in labels], *[F.col(f).cast("double") for f in features]
    )

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("account", F.lit(seed)), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    each = F.explode(F.array(*[F.struct(F.lit(i).alias("labelling"), F.col(c).alias("cluster")) for i, c in enumerate(labels)]))
    # One row per cluster.
    sizes = {(r["labelling"], r["cluster"]): r["count"] for r in base.select(each.alias("m")).groupBy("m.labelling", "m.cluster").count().collect()}
    if not sizes:
        return assigned.sparkSession.createDataFrame([], "account string, labelling int, cluster int, a double, b double, s double")
    clusters = sorted(sizes)
    right_blocks = left_blocks = block_count(sum(n for (i, _), n in sizes.items() if i == 0), block_rows)
    left = base
    if sample_fraction is not None and sample_fraction < 1.0:
        chosen = F.pmod(F.xxhash64("account", F.lit(seed + 1)), F.lit(1 << 53)) < F.lit(sample_fraction * (1 << 53))
        left = base.where(chosen)
        # All points are copied once per block of the sample, not once per block of all points.
        left_blocks = block_count(left.count(), block_rows)
    left = left.withColumn("bl", block(left_blocks)).withColumn("br", every(right_blocks))
    # Fresh aliases keep the two sides of the block self-join distinct for the analyzer.
    right = base.select(*[F.col(c).alias(c) for c in base.columns])
    right = right.withColumn("br", block(right_blocks)).withColumn("bl", every(left_blocks))
    schema = ", ".join(["account string", *[f"`{c}` int" for c in labels], *[f"d{i} double" for i in range(len(clusters))]])
    sums = (
        left.groupBy("bl", "br")
        .cogroup(right.groupBy("bl", "br"))
        .applyInPandas(_block_sums(features, labels, clusters), schema)
        .groupBy("account", *labels)
        .agg(*[F.sum(f"d{i}").alias(f"d{i}") for i in range(len(clusters))])
    )

    def scored(labelling: int) -> Column:
        """The point's cluster, its size, and the mean distances to the point's own and the nearest other cluster."""
        own = F.col(labels[labelling])
        found = [(F.col(f"d{i}"), c, sizes[l, c]) for i, (l, c) in enumerate(clusters) if l == labelling]
        return F.struct(
            F.lit(labelling).alias("labelling"),
            own.alias("cluster"),
            F.coalesce(*[F.when(own == c, F.lit(n)) for _, c, n in found]).alias("own_n"),
            F.coalesce(*[F.when(own == c, F.try_divide(d, F.lit(n - 1))) for d, c, n in found]).alias("a"),
            F.array_min(F.array(*[F.when(own != c, d / F.lit(n)) for d, c, n in found])).alias("b"),
        )

    per_point = sums.select("account", F.explode(F.array(*[scored(i) for i in range(len(labels))])).alias("p")).select("account", "p.*")
    s = F.when(
        (F.col("own_n") <= 1) | F.col("b").isNull() | (F.greatest("a", "b") == 0), F.lit(0.0)
    ).otherwise(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")))
    return per_point.select("account", "labelling", "cluster", "a", "b", s.alias("s"))


def _scores() -> list[Column]:
    """Mean silhouette, accounts and clusters of scored points."""
    return [
        F.avg("s").alias("silhouette"),
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("cluster").cast("int").alias("clusters"),
    ]


def silhouette(assigned: DataFrame, features: Sequence[str], block_rows: int = 2048) -> DataFrame:
    """One row: mean Euclidean silhouette over accounts, accounts, clusters."""
    return silhouette_by_point(assigned, features, block_rows).agg(*_scores())


def sampled_silhouette(
    assigned: DataFrame, features: Sequence[str], fraction: float, block_rows: int = 2048, seed: int = 42
) -> DataFrame:
    """Silhouette estimated on a hash-chosen sample of points, each scored against all points."""
    scored = silhouette_by_point(assigned, features, block_rows, sample_fraction=fraction, seed=seed)
    total = assigned.agg(F.count(F.lit(1)).alias("accounts"), F.count_distinct("cluster").cast("int").alias("clusters"))
    est = scored.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("sample_size"))
    # Both sides are single aggregate rows.
    return est.withColumn("sample_fraction", F.lit(float(fraction))).join(F.broadcast(total), how="inner")


def choose_k(
    points: DataFrame,
    features: Sequence[str],
    k_min: int = 2,
    k_max: int = 6,
    n_init: int = 20,
    seed: int = 42,
    block_rows: int = 2048,
):
    """Try k in ``k_min .. min(k_max, max(k_min, n - 1))``; best silhouette wins, ties to the smaller k.

    Fits with a single non-empty cluster are skipped; ``k_min`` is returned when
    nothing is scored. Returns ``(best_k, {k: score}, assignment of best k, centres by k)``.
    """
    n = points.count()
    ks = list(range(k_min, min(k_max, max(k_min, n - 1)) + 1))
    centers = kmeans_starts(points, features, ks, n_init=n_init, seed=seed)

    def assign(k: int) -> DataFrame:
        assigned = renumber(refine(points, features, centers[k])).persist()
        assigned.count()
        return assigned

    # The k values are independent jobs; run them concurrently.
    with ThreadPoolExecutor(max_workers=max(1, len(ks))) as pool:
        assignments = dict(zip(ks, pool.map(assign, ks)))
    labels = {k: f"cluster_{k}" for k in ks}
    together = points.select("account", *features)
    for k, assigned in assignments.items():
        together = together.join(assigned.select("account", F.col("cluster").alias(labels[k])), "account")
    scored = silhouette_by_point(together, features, block_rows, labels=list(labels.values()))
    rows = scored.groupBy("labelling").agg(*_scores()).collect()
    scores = {ks[r["labelling"]]: float(r["silhouette"]) for r in sorted(rows, key=lambda r: r["labelling"]) if r["clusters"] > 1}
    best = max(scores, key=lambda k: (scores[k], -k), default=None)
    for k, assigned in assignments.items():
        if k != best:
            assigned.unpersist()
    return (k_min, scores, None, centers) if best is None else (best, scores, assignments[best], centers)


def cluster_profiles(accounts: DataFrame) -> DataFrame:
    """Member count and plain means of the eight profile features per cluster, by cluster."""
    return (
        accounts.groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("accounts"), *[F.avg(f).alias(f) for f in PROFILE_FEATURES])
        .orderBy("cluster")
    )


def archetype_names(profiles: DataFrame) -> DataFrame:
    """Name each cluster by the first matching rule (see ``ARCHETYPE_RULES_DOC``)."""
    q = profiles.agg(
        F.percentile("avg_daily_trades", 0.75).alias("t75"),
        F.percentile("avg_daily_trades", 0.25).alias("t25"),
        F.percentile("avg_leverage", 0.75).alias("l75"),
        F.percentile("avg_win_rate", 0.65).alias("w65"),
        F.percentile("pnl_volatility", 0.75).alias("v75"),
    ).collect()[0]  # taken over at most k cluster rows
    if q["t75"] is None:
        return profiles.select("cluster", F.lit(None).cast("string").alias("archetype"))
    name = (
        F.when((F.col("avg_daily_trades") >= q["t75"]) & (F.col("avg_leverage") >= q["l75"]), "Aggressive High-Volume")
        .when((F.col("avg_daily_pnl") > 0) & (F.col("avg_win_rate") >= q["w65"]), "Consistent Winners")
        .when(F.col("avg_daily_trades") <= q["t25"], "Low-Activity Traders")
        .when(F.col("pnl_volatility") >= q["v75"], "Volatile Opportunists")
        .otherwise("Balanced Swing Traders")
    )
    return profiles.select("cluster", name.alias("archetype"))


def save_clustering(
    points: DataFrame, assigned: DataFrame, scaling: dict, best_k: int, scores: dict, path: str, names: DataFrame | None = None
) -> None:
    """Persist centroids (in scaled space), scaling statistics, best k, all scores and the clusters' names.

    ``position`` orders the features as they are in the centroids.
    """
    spark = points.sparkSession
    cols = [c for c in points.columns if c != "account"]
    centroids = assigned.groupBy("cluster").agg(F.array(*[F.avg(c) for c in cols]).alias("centroid"))
    centroids = centroids.join(F.broadcast(names), "cluster", "left") if names is not None else centroids.withColumn("archetype", F.lit(None).cast("string"))
    centroids.write.mode("overwrite").parquet(os.path.join(path, "centroids"))
    spark.createDataFrame([(cols.index(c), c, m, s) for c, (m, s) in scaling.items()], "position int, feature string, mean double, std double").write.mode(
        "overwrite").parquet(os.path.join(path, "scaling"))
    spark.createDataFrame([(int(k), float(v), int(k) == int(best_k)) for k, v in scores.items()] or [(int(best_k), None, True)],
                          "k int, silhouette double, chosen boolean").write.mode("overwrite").parquet(os.path.join(path, "selection"))


def load_clustering(spark, path: str) -> dict[str, DataFrame]:
    """The saved centroids, scaling statistics and k selection."""
    return {n: spark.read.parquet(os.path.join(path, n)) for n in ("centroids", "scaling", "selection")}


def assign_saved(accounts: DataFrame, saved: dict[str, DataFrame]) -> DataFrame:
    """Scale accounts with saved statistics; add the nearest saved centroid's ``cluster`` and ``archetype``."""
    scaling = {r["feature"]: (r["mean"], r["std"]) for r in saved["scaling"].orderBy("position").collect()}
    features = list(scaling)
    scaled = accounts.select("account", *[
        (F.lit(0.0) if scaling[f][1] == 0 else (F.col(f) - F.lit(scaling[f][0])) / F.lit(scaling[f][1])).alias(f)
        for f in features
    ])
    rows = sorted(saved["centroids"].collect(), key=lambda r: r["cluster"])
    ids = [r["cluster"] for r in rows]
    nearest = _nearest(features, [list(r["centroid"]) for r in rows])
    names = F.array(*[F.lit(r["archetype"]).cast("string") for r in rows])
    return scaled.withColumns({"cluster": F.array(*[F.lit(i) for i in ids])[nearest], "archetype": names[nearest]})
