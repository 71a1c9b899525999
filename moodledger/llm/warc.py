"""Web pages in WARC archives: writing with revisit records, and reading by boundary-chain verification.

A reader can't tell a record's first line from the same bytes inside a payload.
So every place that looks like a record is a candidate with the offset where its
successor would begin, and only candidates that the chain from the start of the
archive reaches are records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodledger.llm.keyed_joins import HOT_SHARE, join_groups
from moodledger.scratch import Scratch

# An archive is read by one task, so records go to a new file at about this size.
ARCHIVE_BYTES = 16 << 20

GZIP = b"\x1f\x8b"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PAGE_ID = "urn:x-page:"

RECORD = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
# Field names in lower case, as they may come in any.
FIELDS = {
    "type": b"warc-type", "id": b"warc-record-id", "refers": b"warc-refers-to", "uri": b"warc-target-uri",
    "digest": b"warc-payload-digest", "payload_length": b"x-payload-length",
}
RECORDS = (
    "archive string, position long, successor long, type string, id string, refers string, uri string, digest string,"
    " payload_length long, payload string"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits make four characters."""
    def characters(i: Column) -> Column:
        bits = F.conv(F.substring(F.sha1(payload), i * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.concat(*(
            F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)
        ))

    return F.concat(*(characters(F.lit(i)) for i in range(8)))


def write_archives(pages: DataFrame, folder: str, scratch: Scratch, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files in ``folder``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the largest ``page_id`` holds the payload and the others refer to it.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = scratch.store(
        pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")), "digests"
    )
    total, size = digests.agg(F.count("*"), F.sum("bytes")).first()
    groups = (
        digests.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    )
    groups = scratch.store(groups, "payload-groups")
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    revisits = join_groups(digests, groups, ["digest"], F.col("n") > HOT_SHARE * total).where("page_id < holder")
    revisits = scratch.store(revisits.select("page_id", "digest", "holder").distinct(), "revisits")
    rows = rows.join(revisits, ["page_id", "digest"], "left")

    revisit = F.col("holder").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("payload").cast("string")),
        F.concat(F.lit(f"WARC-Refers-To: <{PAGE_ID}"), F.col("holder").cast("string"), F.lit(">")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    # The writer ends each row with the line feed that is the last byte of a record.
    record = F.concat(header, F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))
    each = max(1, int(ARCHIVE_BYTES * total / ((size or 0) + 500 * total))) if total else 1
    rows.select(record).write.option("lineSep", "\n").option("maxRecordsPerFile", each).text(folder)


def candidates(content: bytes) -> Iterator[tuple]:
    """Every place in an archive that looks like a record, with the offset where the next would begin."""
    for found in RECORD.finditer(content):
        fields = {name.lower(): value for name, value in re.findall(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n", found[1])}
        length = fields.get(b"content-length", b"").strip()
        if not length.isdigit():
            continue
        end = found.end() + int(length)
        if content[end : end + 4] == b"\r\n\r\n":
            values = {key: fields[name].decode(errors="replace") if name in fields else None for key, name in FIELDS.items()}
            block = content[found.end() : end]
            if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
                block = block.partition(b"\r\n\r\n")[2]
            yield found.start(), end + 4, values, block


def reachable(positions: np.ndarray, successors: np.ndarray, length: int) -> np.ndarray:
    """Which candidates the chain from offset 0 reaches, by pointer jumping over sorted ``positions``.

    The chain must end where the archive does; otherwise the archive is damaged.
    """
    places = np.append(positions, length)
    jump = np.append(np.searchsorted(places, successors), len(positions))
    lost = (jump > len(positions)) | (places[np.minimum(jump, len(positions))] != np.append(successors, length))
    jump = np.where(lost, len(places), jump)
    jump = np.append(jump, len(places))  # a last place for chains that break off
    found = np.zeros(len(jump), bool)
    found[0 if places[0] == 0 else -1] = True
    for _ in range(len(jump).bit_length()):
        found[jump[found]] = True
        jump = jump[jump]
    if found[-1]:
        raise ValueError("the chain of records breaks off before the end of the archive")
    return found[: len(positions)]


def page_number(name: str) -> Column:
    """The page id in a record id, or NULL."""
    return F.regexp_extract(name, f"{PAGE_ID}([^>]+)", 1).try_cast("long")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files in ``folder``, plain or compressed with gzip as a whole or by record.

    One row per record: ``page_id``, ``url``, ``record_type``, ``refers_to``
    (the ``page_id`` of the record that a revisit refers to), ``payload_bytes``
    and ``payload_digest`` of the full payload, and the stored ``payload`` if
    ``payloads`` is true (NULL for revisits). The payload is what follows the
    HTTP header, or the whole block of a record that isn't an HTTP message. A
    damaged archive raises an error.
    """
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = content.as_py()
                if content.startswith(GZIP):
                    content = gzip.decompress(content)
                rows = []
                for position, successor, found, payload in candidates(content):
                    if found["type"] != "revisit":
                        found["digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        found["payload_length"] = len(payload)
                    found["digest"] = (found["digest"] or "").removeprefix("sha1:")
                    found["payload_length"] = int(found["payload_length"] or 0)
                    stored = payload.decode(errors="replace") if payloads and found["type"] != "revisit" else None
                    rows.append((archive, position, successor, *(found[k] for k in names[3:-1]), stored))
                rows.append((archive, len(content), None, *[None] * 7))  # where the chain must end
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string()]

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        found, length = rows[rows.successor.notna()], rows.position.iloc[-1]
        return found[reachable(found.position.to_numpy(), found.successor.to_numpy(np.int64), length)]

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    records = files.mapInArrow(propose, RECORDS).groupBy("archive").applyInPandas(verify, RECORDS)
    return records.select(
        page_number("id").alias("page_id"), F.col("uri").alias("url"), F.col("payload_length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), page_number("refers").alias("refers_to"),
        *(["payload"] if payloads else []),
    )


def archive_round_trip(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` and return what the archives hold, without the payloads.

    Every input row gives one record; other columns than ``page_id``, ``url``
    and ``html`` are ignored. NULL html is an empty payload. Rows that repeat a
    ``page_id`` are records of their own; a NULL ``page_id`` comes back as NULL.
    An empty table gives no records.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "warc")
    write_archives(pages, scratch.path("archives"), scratch, min_revisit_bytes)
    records = scratch.store(read_archives(spark, scratch.path("archives"), payloads=False), "records")
    scratch.drop("archives", "digests", "payload-groups", "revisits")
    return records


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, size, digest and reference of the record that each row of ``pages`` has in the archives."""
    records = archive_round_trip(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
