import math

import numpy as np
import pytest

from moodledger.llm import vector_search
from moodledger.llm.vector_search import hundredth_vector_report, largest_inner_products

SCHEMA = "vec_id long, embedding array<double>, id string, score int, rank int, query int"


def brute_force(vectors, queries, count):
    """Every query against every vector, in whole numbers of any size."""
    def whole(rows):
        ok = [(i, v) for i, v, *_ in rows if None not in (i, v) and all(x is not None and math.isfinite(x) for x in v)]
        return [(i, [math.floor(x * 1024) for x in v]) for i, v in ok]

    rows, limit = [], 2**63 - 1
    for query_id, query in whole(queries):
        scores = [(max(-limit, min(limit, sum(a * b for a, b in zip(query, v)))), i) for i, v in whole(vectors) if i != query_id]
        for rank, (score, i) in enumerate(sorted(scores, key=lambda s: (-s[0], s[1]))[:count], 1):
            rows.append((query_id, rank, i, score))
    return sorted(rows)


@pytest.fixture
def small_rings(monkeypatch):
    """Many small rings and passes, so that a small table needs several of each."""
    for name, value in {"RING_VECTORS": 16, "PIVOTS": 8, "PASS_COMPONENTS": 60, "SAMPLE_VECTORS": 100, "SCORES": 200}.items():
        monkeypatch.setattr(vector_search, name, value)


def test_matches_brute_force(frame, small_rings):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 6))
    rows = [(i, [float(x) for x in centres[i % 5] * (1 + i % 3) + rng.normal(size=6) * 0.05], "x", 1, 1, 1) for i in range(600)]
    rows += [(i, [0.5, -0.25, 0.0, 0.0, 1.0, 0.125], "x", 1, 1, 1) for i in range(600, 900)]  # a third are the same
    queries = rows[::37]
    got = largest_inner_products(frame(rows, SCHEMA), frame(queries, SCHEMA), 10)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, queries, 10)


def test_odd_vectors(frame):
    vectors = [
        [1.0, 2.0], [1.0, 2.0], None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [0.5], [-1.0, 0.0, 7.0],
        [1e12, -3.0], [1e300, 1.0], [-1e300, 1.0], [0.0, 0.0],
    ]
    rows = [(i, v, "x", 1, 1, 1) for i, v in enumerate(vectors)] + [(None, [9.0], "x", 1, 1, 1)] + [(50, [2.0, 2.0], "x", 1, 1, 1)] * 2
    rows = [r for r in rows if r[1] is None or not any(x is not None and abs(x) == 1e300 for x in r[1])]
    got = largest_inner_products(frame(rows, SCHEMA), frame(rows, SCHEMA), 4)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, rows, 4)


def test_scores_are_held_within_the_range_of_a_long(frame):
    rows = [(i, v, "x", 1, 1, 1) for i, v in enumerate([[1e300, 1.0], [1e300], [-1e300], [1.0]])]
    got = sorted(map(tuple, largest_inner_products(frame(rows, SCHEMA), frame(rows[:1], SCHEMA), 4).collect()))
    assert [(r[2], r[3]) for r in got] == [(1, 2**63 - 1), (3, 2**63 - 1), (2, 1 - 2**63)]


def test_empty_tables(frame):
    some, none = frame([(1, [1.0], "x", 1, 1, 1)], SCHEMA), frame([], SCHEMA)
    for vectors, queries in ((some, none), (none, some), (none, none), (some, some)):
        assert largest_inner_products(vectors, queries, 3).collect() == []


def test_every_hundredth_vector(spark, small_dir):
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected = brute_force(rows, [r for r in rows if r[0] % 100 == 0], 10)
    got = hundredth_vector_report(spark, small_dir)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected
