"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodledger.llm.text import replaced

# Characters before a span in which context words count, and what they add.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4

# Kinds other than the four base ones need at least this score.
MIN_SCORE = 0.6


@dataclass(frozen=True)
class Kind:
    """One kind of span. Patterns never step back into a repeated group, so long runs can't exhaust the stack."""

    name: str
    pattern: str
    score: float
    context: str
    base: bool = True


LOCAL = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

KINDS = [
    # A match starts where its run of characters does, or right after the match before it.
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.6, r"mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.5, r"\bip\b|address|server|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.6, r"card|visa|master|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.5, r"phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.7, r"iban|account|bank", base=False),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"ssn|social security|taxpayer", base=False),
]


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(number)), F.lit(0), add) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Whether an IBAN's check digits are right: moved to the end, with letters as 10 to 35, it leaves 1 modulo 97."""
    compact = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 34), F.substring(compact, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(moved)), F.lit(0), add) == 1


def confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.regexp_like(match, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    if kind == "card":
        return F.char_length(digits(match)).between(13, 19) & passes_luhn(digits(match))
    if kind == "phone":
        return F.char_length(digits(match)).between(9, 15)
    if kind == "iban":
        return passes_mod_97(match)
    return F.lit(True)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data`` to every row of ``docs``: an array of ``kind``, ``start``, ``end`` and ``score``.

    The whole ``text`` is searched. Positions count code points, ``end`` is
    exclusive, and spans are ordered by kind and start. Matches of one kind do
    not overlap and are not retried when a check fails. E-mail addresses, IP
    addresses, card numbers and phone numbers are always reported once
    confirmed; IBANs and social security numbers only with a score of at least
    ``MIN_SCORE``, which the latter reach by a context word. NULL and empty text
    have no spans. An input column named ``personal_data`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), text.alias("text"),
        *(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias(kind.name) for kind in KINDS),
    )
    # Texts without a match are not cut again.
    gaps = [
        F.when(F.size(kind.name) > 0, F.split("text", kind.pattern, -1)).otherwise(F.array(F.lit(""))).alias(f"{kind.name}_gaps")
        for kind in KINDS
    ]
    rows = rows.select("row", *(kind.name for kind in KINDS), *gaps)
    rows = rows.select("row", *(kind.name for kind in KINDS), *(f"{kind.name}_gaps" for kind in KINDS),
                       *(starts(kind.name).alias(f"{kind.name}_starts") for kind in KINDS))
    rows = rows.select("row", reduce(F.concat, map(spans, KINDS)).alias("found"))
    return rows.select(*replaced("row", docs.columns, {"personal_data": F.col("found")}))


def starts(kind: str) -> Column:
    """Where each match begins: after the matches and gaps before it.

    An array is copied whenever something is appended, so the matches are
    placed in about as many blocks as each holds, and then the blocks.
    """
    count = F.size(kind)
    width = F.ceil(F.sqrt(count)).cast("int")

    def state(end: Column, found: Column) -> Column:
        return F.struct(end.alias("end"), found.alias("starts"))

    def add_match(before: Column, i: Column) -> Column:
        start = before["end"] + F.char_length(F.get(f"{kind}_gaps", i))
        return state(start + F.char_length(F.get(kind, i)), F.array_append(before["starts"], start))

    def block(first: Column) -> Column:
        places = F.sequence(first, F.least(first + width, count) - 1)
        return F.aggregate(places, state(F.lit(0), F.array().cast("array<int>")), add_match)

    def add_block(before: Column, block: Column) -> Column:
        moved = F.transform(block["starts"], lambda start: start + before["end"])
        return state(before["end"] + block["end"], F.array_append(before["starts"], moved))

    blocks = F.transform(F.sequence(F.lit(0), count - 1, width), block)
    nothing = state(F.lit(0), F.array().cast("array<array<int>>"))
    placed = F.flatten(F.aggregate(blocks, nothing, add_block, lambda last: last["starts"]))
    return F.when(count > 0, placed).otherwise(F.array().cast("array<int>"))


def spans(kind: Kind) -> Column:
    """The confirmed spans of one kind, scored by the words before them."""
    def span(start: Column, i: Column) -> Column:
        match = F.get(kind.name, i)
        before = F.lower(F.right(F.get(f"{kind.name}_gaps", i), F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(F.regexp_like(before, F.lit(kind.context)), CONTEXT_SCORE).otherwise(0.0)
        value = F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.char_length(match)).alias("end"),
            F.least(score, F.lit(1.0)).alias("score"),
        )
        return F.when(confirmed(kind.name, match), value)

    found = F.array_compact(F.transform(f"{kind.name}_starts", span))
    return found if kind.base else F.filter(found, lambda x: x["score"] >= MIN_SCORE)


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def count_of(kind: str, found: Column) -> Column:
    return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = F.col("personal_data")
    base = [kind.name for kind in KINDS if kind.base]
    return find_personal_data(docs).select(
        "doc_id",
        *(count_of(name, found).alias(f"n_{name}") for name in base),
        F.sha2(listed(F.filter(found, lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        listed(found).alias("spans"),
    )
