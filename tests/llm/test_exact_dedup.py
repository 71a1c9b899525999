import hashlib
import re
from collections import defaultdict

from moodledger.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, row string, size int"


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )


def test_groups_match_a_brute_force_grouping(frame):
    long = "né " * 90_000
    texts = [
        None, "", "a", "a ", " a", "a\t\n", "b  c", "b c", "b c", long, long, long + "x", long[:-1],
        "p" * 32, "p" * 32, "p" * 33, "p" * 256, "p" * 256, "p" * 288, "p" * 288, "p" * 289, "b\nc", None,
        "p" * 2304, "p" * 2304, "p" * 2305, "p" * 256 + "q", "p" * 256 + "q",
    ]
    rows = [(i * 7 % 29, t, "r", 1) for i, t in enumerate(texts)]
    got = exact_duplicates(frame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_one_of_several_equal_rows_stays(frame):
    rows = [(1, "same", "r", 1)] * 3 + [(None, "same", "r", 1), (None, "other", "r", 1)]
    got = exact_duplicates(frame(rows, SCHEMA)).collect()
    assert [r.keep_id for r in got if r.group_size == 4] == [1] * 4
    assert sum(r.kept for r in got) == 2


def test_empty_table(frame):
    assert exact_duplicates(frame([], SCHEMA)).collect() == []
