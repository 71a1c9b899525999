"""Language identification by compression.

A text costs fewest bytes when it is compressed with a dictionary of its own
language. Each language's dictionary is raw text from a bounded, hash-chosen
sample of labelled documents; every whole text is then compressed once per
language, in chunks, so that a dictionary helps with all parts of it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A dictionary is made of pieces from anywhere in about SAMPLE_DOCUMENTS labelled documents of its language.
SAMPLE_DOCUMENTS = 400
PIECES = 50
PIECE_CHARS = 1000

# What is compressed at a time. A dictionary saves only so many bytes each time
# it is used, so over larger chunks the languages would cost nearly the same.
CHUNK_BYTES = 16 << 10

# A verdict is too narrow when the second language doesn't cost this share more,
# give or take some bytes, which is what single matches make of chance.
MIN_MARGIN = 0.01
CHANCE_BYTES = 4

NO_LANGUAGE = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")

# Numerals such as ½ and Ⅷ are word characters, but no letters. They are blanked
# beforehand, since a pattern that lists them all tries each one on every character.
NUMERALS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
BLANKS = dict.fromkeys(map(ord, NUMERALS), " ")


def letters(text: str | None) -> bytes:
    """The words of a text in lower case, with one space around each; empty if it has no letter."""
    text = (text or "").lower()
    if not text.isascii() and not NUMERALS.isdisjoint(text):
        text = text.translate(BLANKS)
    words = NOT_LETTERS.sub(" ", text).strip()
    return f" {words} ".encode() if words else b""


def sample_dictionaries(labelled: DataFrame) -> list[tuple[str, bytes]]:
    """Language and dictionary text, most frequent language first, from rows with ``doc_id``, ``text`` and ``lang``."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return []
    # A text's hash decides whether it is looked at, so the sample doesn't depend on partitions.
    unit = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE_DOCUMENTS / n)))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length("text"), F.lit(1)), F.lit(PIECE_CHARS))
    pieces = labelled.where(unit < share[F.col("lang")]).select("lang", "text", F.explode(starts).alias("at"))
    pieces = pieces.select("lang", F.substring("text", F.col("at"), F.lit(PIECE_CHARS)).alias("text"), F.xxhash64("text", "at").alias("order"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    rows = pieces.withColumn("place", first).where(F.col("place") <= PIECES).collect()
    found: dict[str, bytes] = dict.fromkeys(sorted(counts, key=lambda lang: (-counts[lang], lang)), b"")
    for row in sorted(rows, key=lambda r: r.place):
        found[row.lang] += letters(row.text)
    return [(lang, text) for lang, text in found.items() if len(text) >= 8]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor that looks for short matches in one language's text."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, dict_size=len(dictionary), write_content_size=False, min_match=4, search_log=3,
        strategy=zstandard.STRATEGY_LAZY,
    )
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=raw)


def identify_languages(docs: DataFrame, dictionaries: list[tuple[str, bytes]]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row of ``docs``, judging its whole ``text``.

    ``lang_pred`` is the language whose dictionary compresses the text best; on
    a tie, the one that comes first. ``score`` is the share of bytes saved over
    the second-best, from 0 to 1. Text that is NULL or has no letter gets
    ``und`` and score 0, as does everything if there are no dictionaries.
    ``rejected`` marks those and texts with a narrow margin. Input columns with
    one of the three names are replaced. Repeated rows get the same verdict. An
    empty table stays empty.
    """
    known = docs.sparkSession.sparkContext.broadcast(dictionaries)  # DICTIONARY_BYTES for each language
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    at = [c.lower() for c in kept].index("text")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [(lang, compressor(text)) for lang, text in known.value]
        for batch in batches:
            verdicts = [verdict(letters(text.as_py()), compressors) for text in batch.column(at)]
            languages, scores, rejected = zip(*verdicts) if verdicts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                [*batch.schema.names, "lang_pred", "score", "rejected"],
            )

    docs = docs.select(*kept)
    schema = StructType(list(docs.schema)).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return docs.mapInArrow(identify, schema)


def verdict(text: bytes, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float, bool]:
    """Best language, its margin over the next, and whether to reject the text."""
    if not text or not compressors:
        return NO_LANGUAGE, 0.0, True
    chunks = [text[at : at + CHUNK_BYTES] for at in range(0, len(text), CHUNK_BYTES)]
    costs = [(sum(len(c.compress(chunk)) for chunk in chunks), i) for i, (_, c) in enumerate(compressors)]
    best, second = sorted([*costs, *([(2 * costs[0][0], 1)] if len(costs) == 1 else [])])[:2]
    narrow = second[0] - best[0] + CHANCE_BYTES < MIN_MARGIN * second[0]
    return compressors[best[1]][0], 1 - best[0] / second[0], narrow


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: about a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learnt from the rows that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dictionaries = sample_dictionaries(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    predicted = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
