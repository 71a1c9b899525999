import random
from collections import defaultdict

from moodledger.llm.line_dedup import drop_shared_lines
from moodledger.llm.text import ASCII_SPACE

SCHEMA = "doc_id long, text string, lines string, n_lines string"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(ASCII_SPACE))


def brute_force(rows, min_chars, min_documents):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or doc_id == max(holders[key(x)])]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_dropped_lines_match_a_brute_force_version(frame):
    rng = random.Random(5)
    pool = [f"{'Line ÉÀ' if i % 2 else 'LINE éà'} number {i // 2:03}" for i in range(60)] + ["", "short", "\x0b pad  "]
    rows = [
        (i, "\n".join(" " * rng.randrange(3) + rng.choice(pool) + "\t" * rng.randrange(2) for _ in range(rng.randrange(12))), "c", "d")
        for i in range(150)
    ] + [(500, None, "c", "d"), (501, "", "c", "d"), (502, "\n" * 3000 + pool[0], "c", "d")]
    for batches, fanout in ((4, 4), (5, 2), (1, 2)):
        got = drop_shared_lines(frame(rows, SCHEMA), min_chars=15, batches=batches, fanout=fanout)
        assert got.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped"]
        assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == brute_force(rows, 15, 3)


def test_rows_without_an_id_lose_nothing(frame):
    line = "a line that everyone has in common"
    rows = [(i, line, "c", "d") for i in (1, 2, 3)] + [(None, line, "c", "d")]
    got = {r.doc_id: r.n_dropped for r in drop_shared_lines(frame(rows, SCHEMA)).collect()}
    assert got == {1: 1, 2: 1, 3: 0, None: 0}


def test_empty_table(frame):
    assert drop_shared_lines(frame([], SCHEMA)).collect() == []
