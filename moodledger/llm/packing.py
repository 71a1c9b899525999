"""Packing of token sequences into fixed windows with minimum bin slack.

Documents are cut into pieces of at most one window. Only the number of pieces
of each length matters for the plan, so the plan is made from a histogram that
has one count per possible length. For each window a bitset subset-sum program
finds the multiset of remaining lengths that fills it best; the same filling is
then repeated as often as the counts allow. Pieces are numbered within their
length by Spark and take the places that the plan has for that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodledger.llm.tokens import ID_BYTES, packed, tokenizer_model, word_encoder
from moodledger.scratch import Scratch

WINDOW = 2048
END_OF_DOCUMENT = 1

PIECES = "doc_id long, doc_tokens long, start long, length int, ids_crc32 long"


def best_filling(counts: dict[int, int], window: int) -> dict[int, int]:
    """The lengths, with counts, that leave the least slack in a window that has the longest remaining piece."""
    longest = max(counts)
    mask = (1 << (window + 1)) - 1
    reached = 1 << longest
    steps = []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), (window - longest) // length)
        times = 1
        while left > 0 and not reached >> window & 1:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << (length * times) & mask
            left -= times
            times *= 2
    total = reached.bit_length() - 1
    filling = {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            filling[length] = filling.get(length, 0) + times
    return filling


def packing_plan(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: length, first and end number of the pieces, how many go in a sequence, first sequence, offset.

    Each filling is repeated until one of its lengths runs out, so there are no
    more fillings than lengths, and the work does not depend on the number of pieces.
    """
    counts = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(counts, 0)
    plan, sequence = [], 0
    while counts:
        filling = best_filling(counts, window)
        repeats = min(counts[length] // times for length, times in filling.items())
        offset = 0
        for length, times in filling.items():
            plan.append((length, used[length], used[length] + repeats * times, times, sequence, offset))
            used[length] += repeats * times
            counts[length] -= repeats * times
            if not counts[length]:
                del counts[length]
            offset += length * times
        sequence += repeats
    return plan


def token_pieces(docs: DataFrame, window: int, tokenizer: str | None) -> DataFrame:
    """The pieces of every document: consecutive windows of its ids and the rest, with a checksum of the ids."""
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_model(tokenizer))
    end = packed([END_OF_DOCUMENT])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                size = ID_BYTES * window
                for at in range(0, len(ids), size):
                    piece = ids[at : at + size]
                    rows.append((doc_id, len(ids) // ID_BYTES, at // ID_BYTES, len(piece) // ID_BYTES, zlib.crc32(piece)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "doc_tokens", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, window: int = WINDOW, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens with little padding.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored. A document is its token ids and an end mark, so NULL or empty text
    is one token long. One row per piece comes back: ``doc_id``, ``start`` (ids
    of the document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens`` (of the whole
    document), ``sequence_id`` and ``offset`` in the sequence. Repeated rows are
    packed each time; a NULL ``doc_id`` is kept. An empty table gives no pieces.
    ``tokenizer`` is a file that the driver reads; see ``tokens`` for its default.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    pieces = token_pieces(docs, window, tokenizer).select("*", F.spark_partition_id().alias("part"))
    pieces = scratch.store(pieces, "pieces")

    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # `window` rows at most
    plan = spark.createDataFrame(
        packing_plan(counts, window), "length int, first long, end long, times int, sequence long, at int"
    )

    own = Window.partitionBy("part", "length").orderBy("doc_id", "start")
    numbered = pieces.withColumn("own", F.row_number().over(own) - 1).join(firsts, ["part", "length"])
    place = F.col("number") - F.col("first")
    return (
        numbered.withColumn("number", F.col("own") + F.col("earlier"))
        .join(F.broadcast(plan), "length")
        .where("number >= first AND number < end")
        .select(
            "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
            (F.col("sequence") + F.floor(place / F.col("times"))).cast("long").alias("sequence_id"),
            (F.col("at") + place % F.col("times") * F.col("length")).cast("long").alias("offset"),
        )
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every row of ``documents`` lies when packed for a context of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
