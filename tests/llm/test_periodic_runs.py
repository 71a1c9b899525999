import hashlib
import random
import time

import numpy as np

from moodledger.llm.periodic_runs import collapse, find_runs, periodic_runs, run_digests

SCHEMA = "doc_id long, text string, runs string, start int"


def brute_force(words):
    """Every run, found by comparing all words at every lag."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - lag + 1):
            if i < len(words) - lag and words[i] == words[i + lag]:
                start = i if start is None else start
            elif start is not None:
                if i - start + lag >= max(24, 3 * lag) and not any(s <= start and i + lag <= e for s, e in found):
                    found[start, i + lag] = lag
                start = None
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def invented_text(rng):
    """Random words with phrases repeated in between, some of them broken or nested."""
    words = []
    for _ in range(rng.randint(1, 6)):
        words += [str(rng.randrange(rng.choice([2, 5, 300]))) for _ in range(rng.randrange(40))]
        phrase = [str(rng.randrange(rng.choice([2, 4, 50]))) for _ in range(rng.randint(1, 30))]
        if rng.random() < 0.3:
            phrase = phrase[:3] * rng.randint(2, 9) + phrase
        words += (phrase * 12)[: rng.randrange(12 * len(phrase))]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "broken"
    return words


def test_runs_match_a_brute_force_search():
    rng = random.Random(5)
    found = 0
    for _ in range(1500):
        words = invented_text(rng)
        runs = brute_force(words)
        assert find_runs([w.encode() for w in words]) == runs, words
        found += len(runs)
    assert found > 1000


def test_digests(frame):
    phrase = "one two three four five six seven eight"
    texts = {
        1: f"so {phrase} {phrase}\n{phrase} end", 2: f"{phrase} {phrase} seven", 3: None, 4: "", 5: " \t ",
        6: "\u00a0a " * 30 + "x " + "b c " * 15, 7: "no no", 8: "no no",
    }
    rows = sorted(run_digests(frame([*((i, t, "r", 1) for i, t in texts.items()), (8, "no no", "r", 1)], SCHEMA)).collect())
    assert [tuple(r)[1:6] for r in rows] == [
        (1, 1, 24, 8, 3000), *[(0, None, None, None, None)] * 4, (2, 0, 30, 1, 30000), *[(0, None, None, None, None)] * 3,
    ]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [r.runs_sha256 for r in rows[:2]] == [sha("1,24,8\n"), sha("")]
    assert rows[5].runs_sha256 == sha("0,30,1\n31,30,2\n")
    assert [r.collapsed_sha256 for r in rows[:6]] == [
        sha(f"so {phrase} end"), sha(f"{phrase} {phrase} seven"), sha(""), sha(""), sha(""), sha("\u00a0a x b c"),
    ]


def test_most_periods_by_exact_ratio_then_first(frame):
    text = "a b " * 14 + "x " + "c d e " * 14 + "y " + "f g " * 14
    row = run_digests(frame([(1, text, "r", 1)], SCHEMA)).first()
    assert (row.n_runs, row.start, row.length, row.period) == (3, 0, 28, 2)


def test_empty_table(frame):
    got = periodic_runs(frame([], SCHEMA))
    assert got.columns == ["doc_id", "runs", "collapsed"] and got.collect() == []


def test_overlapping_runs_lose_each_word_once():
    assert collapse(list("abcdefgh"), [(0, 5, 2), (1, 6, 1)]) == list("abh")


def test_very_long_texts_take_little_time():
    size = 400_000
    rng = np.random.default_rng(3)
    steps = np.zeros(size, int)
    steps[:: 1 << 9] = np.arange(len(steps[:: 1 << 9]))  # equal words between ever new ones
    blocks = np.where(np.arange(size) % 97 == 0, rng.integers(1, 9, size), 0)
    # Each piece holds the third occurrence of a word of the next, so they fall off one by one.
    peeled = [f"{i // 25 + (i % 25 == 0)}" for i in range(size)]
    for words in (["a"] * size, steps, blocks, rng.integers(0, 50, size), peeled, ["a", "b", "c", "d", "e"] * (size // 5)):
        begun = time.perf_counter()
        runs = find_runs([str(w).encode() for w in words])
        assert time.perf_counter() - begun < 20
        assert all(length >= 24 for _, length, _ in runs)
