import random
import re

import pytest

from moodledger.llm import decontamination as module
from moodledger.llm.decontamination import find_benchmark_items, remove_contaminated

DOCS = "doc_id long, text string, item_id string, position int"
ITEMS = "item_id int, text string, doc_id string"


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(docs, items, size):
    out = []
    for doc_id, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item, *_ in items:
            whole = words(item)
            for at in range(max(1, len(whole) - size + 1)) if whole else []:
                window = whole[at : at + size]
                for i in range(len(own) - len(window) + 1):
                    if own[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out)


def invented():
    rng = random.Random(6)
    vocabulary = ["The", "of", "a", "É", "x1", "mañana", "tree", "house", "2024", "to"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n)), "d") for i, n in enumerate([0, 1, 2, 3, 4, 5, 9, 12, 15])]
    items += [(100, None, "d"), (7, items[7][1], "d")]
    docs = []
    for i in range(80):
        text = rng.choices(vocabulary, k=rng.randrange(40))
        if i % 3 == 0:
            at = rng.randrange(len(text) + 1)
            text[at:at] = (items[rng.randrange(9)][1] or "").upper().replace("É", "É").split()
        docs.append((i, ", ".join(text) + rng.choice(["", ".", "\n"]), "i", 0))
    return [*docs, (200, None, "i", 0), (201, "", "i", 0), (202, items[8][1] * 200, "i", 0)], items


@pytest.mark.parametrize("broadcast", [module.BROADCAST_ROWS, 0])
def test_hits_match_a_brute_force_search(frame, monkeypatch, broadcast):
    monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast)
    docs, items = invented()
    got = find_benchmark_items(frame(docs, DOCS), frame(items, ITEMS), window_words=5).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == brute_force(docs, items, 5)


def test_proximity_matches_and_removal(frame):
    items = frame([(1, "zebra one two three quagga", "d")], ITEMS)
    rows = ["zebra one two three quagga", "zebra one two quagga", "zebra quagga", "quagga one two three zebra"]
    docs = frame([(i, t, "i", 0) for i, t in enumerate(rows)] + [(None, rows[0], "i", 0), (None, None, "i", 0)], DOCS)
    found = {r.doc_id: r for r in find_benchmark_items(docs, items).where("doc_id IS NOT NULL").collect()}
    assert [found[i].n_hit for i in range(4)] == [5, 0, 0, 0]
    assert found[0].near_items == []
    left = remove_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "2", "3", "None"]


def test_empty_tables(frame):
    assert find_benchmark_items(frame([], DOCS), frame([(1, "a", "d")], ITEMS)).collect() == []
    assert [r.n_hit for r in find_benchmark_items(frame([(1, "a", "i", 0)], DOCS), frame([], ITEMS)).collect()] == [0]
