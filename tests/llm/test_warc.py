import base64
import gzip
import hashlib
from collections import defaultdict

import numpy as np
import pytest

from moodledger.llm.warc import archive_round_trip, read_archives, reachable, write_archives
from moodledger.scratch import Scratch

SCHEMA = "page_id long, url string, html string, digest string, holder int"
INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def rows():
    texts = [None, "", "x", "x", INNER, f"é{INNER}{INNER}", "a\r\n\r\nb", "\r\n\r\n", "WARC/1.1\r\n", "long " * 50_000, "x", INNER]
    return [(i, f"http://e.example/{i}\r\nX: y", t, "d", 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("least", [0, 2])
def test_round_trip_matches_the_pages(frame, least):
    holders = defaultdict(list)
    for i, _, text, *_ in rows():
        holders[text or ""].append(i)
    want = []
    for text, ids in holders.items():
        data = text.encode()
        for i in ids:
            holder = max(ids) if len(data) >= least and i != max(ids) else None
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            want.append((i, len(data), digest, "response" if holder is None else "revisit", holder))
    got = archive_round_trip(frame(rows(), SCHEMA), least).drop("url").collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)


def test_payloads_come_back_as_written(spark, frame):
    scratch = Scratch(spark, "warc-test")
    write_archives(frame(rows(), SCHEMA), scratch.path("archives"), scratch)
    stored = {r.page_id: r.payload for r in read_archives(spark, scratch.path("archives")).collect() if r.record_type == "response"}
    assert all(stored[i] == (text or "") for i, _, text, *_ in rows() if i in stored) and len(stored) == 8


def test_repeated_rows_and_missing_ids(frame):
    got = archive_round_trip(frame([(None, None, "x", "d", 1), (1, None, "y", "d", 1), (1, None, "y", "d", 1)], SCHEMA)).collect()
    assert sorted(str(r.page_id) for r in got) == ["1", "1", "None"]
    assert archive_round_trip(frame([], SCHEMA)).collect() == []


def test_rows_that_share_an_id_keep_their_own_payloads(spark, frame):
    pages = [(1, "a"), (1, "b"), (2, "b"), (3, "c"), (3, "d"), (4, "c"), (5, "d")]
    scratch = Scratch(spark, "warc-test")
    write_archives(frame([(i, None, text, "d", 1) for i, text in pages], SCHEMA), scratch.path("archives"), scratch)
    got = [(r.page_id, r.payload, r.refers_to) for r in read_archives(spark, scratch.path("archives")).collect()]
    want = [(1, "a", None), (1, None, 2), (2, "b", None), (3, None, 4), (3, None, 5), (4, "c", None), (5, "d", None)]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("name, packed", [("a.warc", bytes), ("a.warc.gz", gzip.compress)])
def test_archives_written_by_others(spark, tmp_path, name, packed):
    """Made-up records: names in any case, blocks that are no HTTP messages, compressed one by one."""
    def record(kind, content_type, block):
        head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-TARGET-URI:http://e.example/\r\ncontent-TYPE: {content_type}\r\n"
        return packed(f"{head}Content-length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode())

    http = "application/http; msgtype=response"
    records = [
        ("warcinfo", "application/warc-fields", "software: x\r\n"), ("resource", "text/plain", "hello\r\n\r\nworld"),
        ("response", http, f"HTTP/1.1 200 OK\r\nA: b\r\n\r\n{INNER}"),
    ]
    (tmp_path / name).write_bytes(b"".join(record(*r) for r in records))
    got = {r.record_type: r.payload for r in read_archives(spark, str(tmp_path)).collect()}
    assert got == {"warcinfo": "software: x\r\n", "resource": "hello\r\n\r\nworld", "response": INNER}


def test_only_the_chain_from_the_start_counts():
    positions, successors = np.array([0, 4, 10, 12, 20]), np.array([10, 9, 20, 20, 30])
    assert reachable(positions, successors, 30).tolist() == [True, False, True, False, True]
    with pytest.raises(ValueError):
        reachable(positions, np.array([11, 9, 20, 20, 30]), 30)
