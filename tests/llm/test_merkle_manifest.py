import hashlib

import pytest

from moodledger.llm.merkle_manifest import build_manifest, verification_digests, verify_documents

SCHEMA = "n_chars int, doc_id long, source string, lang string, text string, leaf string, position int, tree int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    n_chars, doc_id, source, lang, text, *_ = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """Root of a list of digests, and the siblings of each on the way up."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            proofs[i] += run[: at % 8] + run[at % 8 + 1 :]
        place = [at // 8 for at in place]
        nodes = [sha(*nodes[at : at + 8]) for at in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    """Leaf, subroot, root and proof digest of every row, worked out in memory."""
    by_language = {}
    for row in rows:
        by_language.setdefault(row[3], []).append(row)
    languages = sorted(by_language, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in languages:
        ordered = sorted(by_language[lang], key=lambda r: (r[1] is not None, r[1] or 0, leaf(r)))
        trees.append((ordered, *climb([leaf(r) for r in ordered])))
    root, above = climb([subroot for _, subroot, _ in trees])
    return sorted(
        (str(row[1]), leaf(row), subroot, root, sha(*proof, *top))
        for (ordered, subroot, proofs), top in zip(trees, above) for row, proof in zip(ordered, proofs)
    )


def documents(sizes):
    """Invented rows, ``sizes[lang]`` for each language."""
    rows, doc_id = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            doc_id += 1
            text = None if doc_id % 7 == 0 else f"Ünïcode Text {doc_id}\n" * (doc_id % 5)
            rows.append((None if doc_id % 5 == 0 else doc_id, doc_id * 37 % 1009, "Web", lang, text, "x", 1, 2))
    return rows


@pytest.mark.parametrize(
    "sizes", [{"en": 1}, {"en": 9}, {None: 1, "": 2, "de": 8, "en": 73, "é": 65, "z": 1}, {str(i): 1 + i % 9 for i in range(70)}]
)
def test_matches_a_tree_built_in_memory(frame, sizes):
    rows = documents(sizes)
    table = frame(rows, SCHEMA)
    got = verification_digests(build_manifest(table), table).collect()
    assert sorted((str(r.doc_id), *r[1:5]) for r in got) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_finds_changed_and_missing_documents(frame):
    rows = documents({"en": 30, None: 5})
    changed = {rows[3][1], rows[31][1]}
    current = [(*r[:4], (r[4] or "") + "!", *r[5:]) if r[1] in changed else r for r in rows if r[1] != rows[8][1]]
    got = verify_documents(build_manifest(frame(rows, SCHEMA)), frame(current, SCHEMA)).collect()
    assert {r.doc_id for r in got if not r.verified} == changed | {rows[8][1]}
    assert [r.folded_root for r in got if r.doc_id == rows[8][1]] == [None]


def test_repeated_rows_and_rows_without_id(frame):
    rows = [(1, 5, "s", "en", "same", "x", 1, 1)] * 3 + [(1, None, "s", "en", "same", "x", 1, 1)] * 2
    table = frame(rows, SCHEMA)
    got = verification_digests(build_manifest(table), table).collect()
    assert sorted((str(r.doc_id), *r[1:5]) for r in got) == expected(rows)
    assert all(r.verified for r in got)


def test_empty_table(frame):
    table = frame([], SCHEMA)
    manifest = build_manifest(table)
    assert manifest.root is None and verify_documents(manifest, table).collect() == []
