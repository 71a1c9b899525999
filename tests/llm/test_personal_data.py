"""All personal data here is made up for the tests."""

import hashlib
import os
import re

import pytest

from moodledger.llm.personal_data import KINDS, find_personal_data, personal_data_report

SCHEMA = "doc_id long, text string, email string, personal_data int"

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for i, digit in enumerate(map(int, reversed(number))):
        total += digit if i % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def base_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(part) <= 255 for part in m[0].split("."))
                or kind == "card" and 13 <= len(number) <= 19 and luhn(number)
                or kind == "phone" and 9 <= len(number) <= 15
            ):
                found.append((kind, m.start(), m.end()))
    return found


TEXTS = [
    None, "", "a@b.c@d.e", "a@b.c_x@d.e.", "x@y a.b+c%d@sub-1.example.org, é🙂 me@here.example",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.00.1.001 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111 7",
    "+49 (30) 123-456.78 +1 +12 345 +123456789012345678", "9" * 30_000, "a" * 60_000 + "@x.y", "1 " * 30_000, "+1" + "(" * 20_000,
    "a@" + "b." * 20_000 + "c", "call +44 20 7946 0958 " * 50,
]


def test_base_spans_match_plain_patterns(frame):
    got = find_personal_data(frame([(i, t, "e", 1) for i, t in enumerate(TEXTS)], SCHEMA))
    assert got.columns == ["doc_id", "text", "email", "personal_data"]
    base = {kind.name for kind in KINDS if kind.base}
    for r in got.collect():
        assert [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in base] == base_spans(TEXTS[r.doc_id])


def test_very_many_matches_ties_and_repeated_rows(frame):
    text = "é a@b.c, " * 100_000
    got = find_personal_data(frame([(1, text, "e", 1), (1, text, "e", 1), (1, "a@b.c", None, None)], SCHEMA)).collect()
    starts = sorted([s.start for s in r.personal_data if s.kind == "email"] for r in got)
    assert starts == [[0], [2 + 9 * i for i in range(100_000)], [2 + 9 * i for i in range(100_000)]]


def test_base_spans_of_invented_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001/documents.parquet"))
    for r in find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in PATTERNS] == base_spans(r.text)


def test_report_of_invented_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = personal_data_report(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = base_spans(texts[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)
        assert [r[f"n_{kind}"] for kind in PATTERNS] == [sum(s[0] == kind for s in base) for kind in PATTERNS]


@pytest.mark.parametrize("text, kinds", [
    ("my IBAN is GB82 WEST 1234 5698 7654 32.", ["iban"]),
    ("my IBAN is GB82 WEST 1234 5698 7654 33.", []),
    ("social security number 078-05-1120", ["ssn"]),
    ("part number 078-05-1120", []),
])
def test_checks_and_context(frame, text, kinds):
    found = find_personal_data(frame([(1, text, "e", 1)], SCHEMA)).first().personal_data
    assert [s.kind for s in found if s.kind not in PATTERNS] == kinds


def test_empty_table(frame):
    assert find_personal_data(frame([], SCHEMA)).collect() == []
