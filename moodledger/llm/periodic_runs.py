"""Passages that repeat with a fixed period, such as a phrase said over and over.

A word inside such a run occurs in it at least three times. Words rarer than
that split their text, and the pieces are split again by the words that have
become rare in them, until nothing more falls off. Only what survives is scanned
for lags at which it equals itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least this many periods and this many words.
MIN_PERIODS = 3
MIN_WORDS = 24

# Aligned windows of a quarter of the lag that a run of three periods always holds in a row.
WINDOWS_IN_A_ROW = 7

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the pieces that can hold a run.

    A piece that keeps nearly all words of its segment isn't split again, so
    that no text takes more than about ``n log n`` steps. The scan is exact on
    any piece.
    """
    found, pending = [], [(0, len(words))]
    while pending:
        start, end = pending.pop()
        _, inverse, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[inverse] < MIN_PERIODS) + start
        edges = [start - 1, *rare.tolist(), end]
        for left, right in zip(edges, edges[1:]):
            size = right - left - 1
            if size >= MIN_WORDS:
                stable = size > (end - start) * 15 // 16
                (found if stable else pending).append((left + 1, right))
    return found


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences have in common from their beginning."""
    done, step, end = 0, 64, min(len(left), len(right))
    while done < end:
        stop = min(done + step, end)
        differ = left[done:stop] != right[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, step = stop, step * 2
    return end


def scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Every run of a segment as start, length and smallest period.

    Lags are taken in ranges from ``low`` to twice that. Within a range, hashes
    of aligned windows tell which lags are worth comparing word by word. A
    stretch inside a run of a smaller period only repeats that period.
    """
    size = len(words)
    runs: list[tuple[int, int, int]] = []
    reach = np.zeros(size + 1, np.int64)  # furthest end of the runs that start at or before each word

    def compare(at: int, lag: int) -> None:
        start = at - agreement(words[:at][::-1], words[: at + lag][::-1])
        end = at + lag + agreement(words[at : size - lag], words[at + lag :])
        if end - start >= max(MIN_WORDS, MIN_PERIODS * lag) and reach[start] < end:
            runs.append((start, end - start, lag))

    def remember(since: int) -> None:
        for start, length, _ in runs[since:]:
            reach[start] = max(reach[start], start + length)
        np.maximum.accumulate(reach, out=reach)

    for lag in range(1, 4):
        since = len(runs)
        same = np.concatenate(([False], words[:-lag] == words[lag:], [False]))
        starts, ends = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
        for start in starts[ends - starts + lag >= MIN_WORDS].tolist():
            compare(start, lag)
        remember(since)

    hashes, window, low = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1), 1, 4
    while MIN_PERIODS * low <= size:
        since = len(runs)
        later = np.concatenate((hashes, np.zeros(2 * low, np.uint64)))[low:]
        same = sliding_window_view(later, low)[: len(hashes) : window] == hashes[::window, None]
        for step in (1, 2, 3):
            same = same[:-step] & same[step:]
        same[1:] &= ~same[:-1].copy()
        row, lag = np.nonzero(same)
        at, lag = row * window, lag + low
        inside = reach[at] >= at + lag + WINDOWS_IN_A_ROW * window
        for place, distance in zip(at[~inside].tolist(), lag[~inside].tolist()):
            compare(place, distance)
        remember(since)
        hashes = (hashes[:-window] ^ (hashes[:-window] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[window:]
        window, low = window * 2, low * 2
    return runs


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs of a text's words as start, length and period, by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    text = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    return sorted((at + start, *rest) for at, end in segments(text) for start, *rest in scan(text[at:end]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that lie in a run after its first period."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole ``text`` and take their repetitions out.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    what ASCII white space separates, numbered from 0. A run is a stretch with
    smallest period p (words p apart are equal) of at least 24 words and three
    periods that can't be extended. One row per input row comes back:

    * ``doc_id``,
    * ``runs``: ``start``, ``length`` and ``period`` of every run, by start, then period,
    * ``collapsed``: the words joined by one space, without those that a run
      holds after its first period.

    NULL and empty texts have no runs and collapse to an empty text. Repeated
    rows are judged one by one. An empty table gives an empty result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                found = find_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(collapse(words, found)))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            columns = [batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with most periods, and digests of all runs and of the collapsed text, per document.

    The run has the greatest exact ratio of length to period; on a tie, the
    first, then the one with the smallest period. Without runs its columns are NULL.
    """
    best = F.expr("""get(array_sort(runs, (l, r) -> CASE
        WHEN l.length * r.period > r.length * l.period THEN -1
        WHEN l.length * r.period < r.length * l.period THEN 1
        WHEN l.start < r.start OR (l.start = r.start AND l.period < r.period) THEN -1
        ELSE 1 END), 0)""")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
