import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from moodledger.llm.packing import best_filling, pack_documents, packing_plan
from moodledger.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, length string, part int"


def test_a_filling_leaves_the_least_slack():
    assert best_filling({7: 1, 5: 2, 3: 1}, 12) == {7: 1, 5: 1}
    assert best_filling({9: 2, 2: 5}, 15) == {9: 1, 2: 3}
    assert best_filling({6: 1, 2: 1, 1: 1}, 100) == {6: 1, 2: 1, 1: 1}


def test_a_plan_places_every_piece_once():
    rng = random.Random(3)
    counts = {length: rng.randrange(40) for length in rng.sample(range(1, 257), 90)}
    filled, places = defaultdict(list), Counter()
    for length, first, end, times, sequence, at in packing_plan(dict(counts), 256):
        for number in range(first, end):
            i = number - first
            filled[sequence + i // times].append((at + i % times * length, length))
            places[length, number] += 1
    assert sorted(places) == sorted((length, i) for length, n in counts.items() for i in range(n))
    assert set(places.values()) == {1}
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    tokens = sum(length * n for length, n in counts.items())
    longer_than_half = sum(n for length, n in counts.items() if length > 128)
    assert len(filled) <= 1.02 * max(tokens / 256, longer_than_half) + 1


def test_pieces_hold_all_ids_once(frame):
    rng = random.Random(4)
    words = ["Tree", "house,", "été", "don't", "12", "x.y", "münchen!", "the"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 50, 400]))), "c", 1) for i in range(60)]
    rows += [(100, None, "c", 1), (101, "tree " * 5000, "c", 1), (102, "\n \t", "c", 1)]
    reference = Tokenizer.from_file(tokenizer_file())
    ids = {i: reference.encode(text or "", add_special_tokens=False).ids + [1] for i, text, *_ in rows}
    got = pack_documents(frame(rows, SCHEMA), window=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.length == len(piece) and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == ids.keys()
    for spans, size in [(by_doc[i], len(ids[i])) for i in ids] + [(s, None) for s in by_sequence.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == size if size else at <= 256


@pytest.mark.parametrize("rows, pieces", [([], 0), ([(None, "a", "c", 1), (None, "a", "c", 1)], 2)])
def test_no_rows_and_repeated_rows_without_id(frame, rows, pieces):
    assert pack_documents(frame(rows, SCHEMA)).count() == pieces
