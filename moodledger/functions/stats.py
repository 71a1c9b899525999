"""Global quantiles of one or more columns.

``exact_quantiles`` returns the exact, linearly interpolated quantile (the
definition of ``percentile`` / ``quantile_cont``: position ``(n - 1) * p``)
without gathering all values in one task. It runs three small jobs:

1. approximate split points per column (``percentile_approx``), giving about
   ``buckets`` value ranges of similar size;
2. a count per (column, range), returned to the driver (``columns x buckets``
   numbers), which locates the ranges holding the wanted ranks;
3. inside those ranges only, a count per distinct value and a running sum over
   the sorted values, which yields the values at the wanted ranks.

Each range holds about ``n / buckets`` values, and a value repeated many times
collapses to one row in step 3, so no task sorts more than one range. The
driver only sees split points, range counts and the picked values.

``approx_quantiles`` is the one-job alternative for very large inputs, with a
rank error of about ``1 / accuracy`` of the count.

Callers should persist the input frame, which is scanned up to four times.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_INF = float("inf")


def _interpolate(lo_val: float, hi_val: float, position: float) -> float:
    lower = math.floor(position)
    if lo_val == hi_val or position == lower:
        return lo_val
    return lo_val + (position - lower) * (hi_val - lo_val)


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    buckets: int = 512,
) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles ``probs`` of each column in ``cols``.

    NULL values are ignored; a column without values gives ``None`` for every
    probability. Returns ``{column: [value per prob]}``.
    """
    cols = list(cols)
    probs = [float(p) for p in probs]
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    fractions = [i / buckets for i in range(1, buckets)]

    counted = values.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)]).collect()[0]
    counts = {c: int(counted[f"n{i}"]) for i, c in enumerate(cols)}
    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    live = [c for c in cols if counts[c] > 0]
    if not live:
        return result

    # Step 1: split points per column, one row. One task merges the sketches of all partitions, which takes
    # minutes if they are finer than the ranges need. An error of a tenth of a range only makes ranges uneven.
    first = values.agg(
        *[F.percentile_approx(c, fractions, 10 * buckets).alias(f"s{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    splits = {}
    for i, c in enumerate(cols):
        if c in live:
            inner = sorted({float(s) for s in first[f"s{i}"] if s is not None and math.isfinite(s)})
            splits[c] = [-_INF, *inner, _INF]

    bucket_names = {c: f"__bucket_{i}" for i, c in enumerate(live)}
    bucketed = Bucketizer(
        splitsArray=[splits[c] for c in live],
        inputCols=live,
        outputCols=[bucket_names[c] for c in live],
        handleInvalid="keep",
    ).transform(values.select(*live))
    long = bucketed.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("name"), F.col(bucket_names[c]).cast("int").alias("b"), F.col(c).alias("x"))
                for c in live
            ])
        ).alias("v")
    ).select("v.*").where(F.col("x").isNotNull())

    # Step 2: count per (column, range); small.
    per_bucket = {}
    for row in long.groupBy("name", "b").count().collect():
        per_bucket.setdefault(row["name"], {})[row["b"]] = int(row["count"])

    # Ranks (0-based) wanted per column, and the range holding each.
    wanted = []  # (name, b, local_rank)
    for c in live:
        n = counts[c]
        offsets, running = {}, 0
        for b in sorted(per_bucket.get(c, {})):
            offsets[b] = running
            running += per_bucket[c][b]
        for p in probs:
            pos = (n - 1) * p
            for rank in {math.floor(pos), math.ceil(pos)}:
                for b in sorted(offsets):
                    if offsets[b] <= rank < offsets[b] + per_bucket[c][b]:
                        wanted.append((c, b, rank - offsets[b], rank))
                        break

    targets = long.sparkSession.createDataFrame(
        [(c, b, lr, r) for c, b, lr, r in wanted], "name string, b int, local_rank long, rank long"
    ).dropDuplicates()
    target_buckets = targets.select("name", "b").distinct()

    # Step 3: running counts over the distinct values of the wanted ranges only.
    w = Window.partitionBy("name", "b").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dist = (
        long.join(F.broadcast(target_buckets), ["name", "b"], "left_semi")
        .groupBy("name", "b", "x").count()
        .withColumn("upto", F.sum("count").over(w))
        .withColumn("from", F.col("upto") - F.col("count"))
    )
    picked = (
        dist.join(F.broadcast(targets), ["name", "b"])
        .where((F.col("local_rank") >= F.col("from")) & (F.col("local_rank") < F.col("upto")))
        .select("name", "rank", "x")
        .collect()
    )
    at_rank = {(r["name"], int(r["rank"])): float(r["x"]) for r in picked}
    for c in live:
        n = counts[c]
        out = []
        for p in probs:
            pos = (n - 1) * p
            out.append(_interpolate(at_rank[(c, math.floor(pos))], at_rank[(c, math.ceil(pos))], pos))
        result[c] = out
    return result


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Approximate quantiles in one job (rank error about ``count / accuracy``)."""
    cols = list(cols)
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"q{i}") for i, c in enumerate(cols)]
    ).collect()[0]
    return {c: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs)) for i, c in enumerate(cols)}


def quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], method: str = "exact"
) -> dict[str, list[float | None]]:
    """Dispatch to ``exact_quantiles`` or ``approx_quantiles``."""
    if method == "exact":
        return exact_quantiles(df, cols, probs)
    if method == "approx":
        return approx_quantiles(df, cols, probs)
    raise ValueError(f"unknown quantile method {method!r}")
