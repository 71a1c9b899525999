import random
import re

import numpy as np
import pytest

from moodledger.llm import near_duplicates as module
from moodledger.llm.components import connected_components
from moodledger.llm.near_duplicates import near_duplicates
from moodledger.llm.shingles import shingle_set, tile_keys
from moodledger.scratch import Scratch

SCHEMA = "doc_id long, text string, row string, n int"


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest_reachable(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def brute_force(rows, n=3, percent=90):
    sets = {i: shingles(text, n) for i, text, *_ in rows}
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = smallest_reachable(sets, edges)
    return sorted((i, len(sets[i]), root[i]) for i in sets)


def invented_rows():
    rng = random.Random(8)
    vocabulary = [f"W{i}É" if i % 9 == 0 else f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one two\tthree", "One two  three", "É", "é"]
    for length in (5, 11, 12, 21, 40, 90, 200, 700):
        text = rng.choices(vocabulary, k=length)
        texts.append(" ".join(text))
        for _ in range(14):  # a walk away from the first text, so that chains matter
            if rng.random() < 0.3:
                text = text + rng.choices(vocabulary, k=1)
            for _ in range(rng.randrange(1 + length // 45) + rng.randrange(2)):
                text = [*text]
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            texts.append(" ".join(text))
    ids = rng.sample(range(10_000), len(texts))
    return [(i, t, "r", 1) for i, t in zip(ids, texts)]


@pytest.mark.parametrize("block", [module.BLOCK_SHINGLES, 900])
def test_groups_match_a_brute_force_join(frame, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(module, "BLOCK_BITMAPS", max(5, block // 500))
    rows = invented_rows()
    got = near_duplicates(frame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows)
    assert len({r.component_id for r in got}) < len(got) - 30


def test_longer_shingles_and_a_looser_link(frame):
    rows = invented_rows()
    got = near_duplicates(frame(rows, SCHEMA), shingle_words=5, percent=80).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute_force(rows, 5, 80)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_share_a_key(percent):
    rng = np.random.default_rng(2)
    for size in [*range(1, 60), 100, 333, 1000, 5000]:
        whole = rng.integers(0, 1 << 63, size * 2, np.uint64)
        changes = rng.integers(0, size * (100 - percent) // percent + 1)
        added = rng.integers(0, changes + 1)
        a = np.unique(whole[:size])
        b = np.unique(np.concatenate([whole[changes - added : size], whole[size : size + added]]))
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= percent * (len(a) + len(b) - shared):
            assert set(tile_keys(a, percent)) & set(tile_keys(b, percent))


def test_repeated_rows_and_missing_ids(frame):
    rows = [(2, "a b c d", "r", 1)] * 2 + [(None, "a b c d", "r", 1), (None, "x", "r", 1), (1, "A b c d", "r", 1)]
    got = near_duplicates(frame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got if r.n_shingles == 2) == [("1", 1), ("2", 1), ("2", 1), ("None", 1)]
    assert [r.component_id for r in got if r.n_shingles == 1] == [None]
    assert near_duplicates(frame([], SCHEMA)).collect() == []
    assert len(shingle_set("a")) == 1


def test_components_of_long_chains_and_stars(spark, frame):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(300, 299), (5, 5)]
    got = connected_components(frame(edges, "a long, b long"), Scratch(spark, "components-test"), "c").collect()
    want = smallest_reachable({n for e in edges[:-1] for n in e}, edges[:-1])
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_texts_that_only_share_passages_are_not_compared_by_their_shingles(frame, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 900)
    compared = []

    def watch(members, *args, exact=True):
        if exact:
            compared.extend(r.doc_id for r in members.select("doc_id").collect())
        return link_within_clusters(members, *args, exact=exact)

    link_within_clusters = module.link_within_clusters
    monkeypatch.setattr(module, "link_within_clusters", watch)
    passage = [" ".join(f"p{i}w{j}" for j in range(200)) for i in range(21)]
    rows = [(i, f"{passage[i]} {passage[i + 1]}", "r", 1) for i in range(20)]
    rows.append((20, rows[7][1] + " end", "r", 1))
    got = near_duplicates(frame(rows, SCHEMA), shingle_words=5, percent=80).collect()
    assert {r.doc_id: r.component_id for r in got} == {**{i: i for i in range(20)}, 20: 7}
    assert sorted(compared) == [7, 20]


def test_folded_bitmaps_equal_shorter_ones():
    long, short = (np.random.default_rng(n).integers(0, 1 << 63, n, np.uint64) for n in (900, 100))
    maps = module.to_equal_length([module.bitmap(long), module.bitmap(short)])
    bits = maps.shape[1] * 64
    for row, shingles in zip(maps, (long, short)):
        odd = np.bincount((shingles % np.uint64(bits)).astype(int), minlength=bits) & 1
        assert (np.unpackbits(row.view(np.uint8)) == odd).all()
