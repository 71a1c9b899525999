"""Exact document deduplication by distributed most-significant-digit radix partitioning.

Documents are split into groups by their first bytes, each group by the next
bytes, and so on, until a group has one document left or its texts end. Equal
texts are the ones that end together, so no digest decides equality. Digits
widen from round to round, which keeps the number of rounds logarithmic in the
length of the longest repeated text. Texts whose first digit nothing else has
are settled without being moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodledger.llm.keyed_joins import HOT_SHARE, join_groups
from moodledger.scratch import Scratch

FIRST_DIGIT_BYTES = 256
DIGIT_GROWTH = 8

# First digits that occur twice are remembered by this many bits, a broadcast of 8 MB.
BITS = 1 << 26

# The digits that are broadcast in one round take at most this many bytes.
BROADCAST_BYTES = 8 << 20


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal up to white space, and keep one of each group.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    compared after each run of ASCII white space is replaced by one space; NULL
    counts as empty. One row per input row comes back:

    * ``doc_id``, and ``keep_id``: the smallest ``doc_id`` of the group,
    * ``group_size``: rows in the group, and ``kept``: true for the row that stays,
    * ``text_sha256``: digest of the compared text, for reference only.

    Rows that repeat a ``doc_id`` are documents of their own, and one of them
    stays. A NULL ``doc_id`` stays only if its group has no other. An empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    body = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"[ \t-\r]+", " ").cast("binary")
    bodies = docs.select("doc_id", body.alias("body")).withColumn("digit", F.substring("body", 1, FIRST_DIGIT_BYTES))
    can_repeat = scratch.store(_repeated_digits(bodies), "repeated-digits")
    going = F.coalesce(F.getbit(_byte("bits", "place"), F.col("place") % 8) == 1, F.lit(False))
    texts = (
        bodies.withColumns({"row": F.monotonically_increasing_id(), "slot": F.bitmap_bucket_number(_bit("digit")),
                            "place": F.bitmap_bit_position(_bit("digit"))})
        .join(F.broadcast(can_repeat), "slot", "left")
        .select(
            "row", "doc_id", F.sha2("body", 256).alias("text_sha256"),
            # Only texts that may have a copy are kept.
            F.when(going, F.col("digit")).alias("digit"), F.when(going, _after("body", FIRST_DIGIT_BYTES)).alias("rest"),
        )
    )
    texts = scratch.store(texts, "texts")
    total = texts.count()
    width = FIRST_DIGIT_BYTES
    state = texts.where("digit IS NOT NULL").select("row", "doc_id", F.lit(0).cast("long").alias("group"), "digit", "rest")
    finished = []
    while True:
        done, going = _split(scratch, state, len(finished), width, total)
        finished.append(done)
        if going.isEmpty():
            break
        width *= DIGIT_GROWTH
        state = going.select("row", "doc_id", "group", F.substring("rest", 1, width).alias("digit"), _after("rest", width).alias("rest"))

    groups = finished[0]
    for more in finished[1:]:
        groups = groups.unionByName(more)
    return (
        texts.select("row", "doc_id", "text_sha256")
        .join(groups, "row", "left")
        .select(
            "doc_id",
            F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
            "text_sha256",
        )
    )


def _bit(digit: str) -> Column:
    return F.pmod(F.xxhash64(digit), F.lit(BITS)) + 1


def _repeated_digits(bodies: DataFrame) -> DataFrame:
    """Bitmaps of the hashes of all first digits that occur more than once; ``slot`` numbers the bitmaps."""
    repeated = bodies.groupBy("digit").agg(F.count("*").alias("size")).where("size > 1")
    return repeated.groupBy(F.bitmap_bucket_number(_bit("digit")).alias("slot")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_bit("digit"))).alias("bits")
    )


def _byte(bits: str, place: str) -> Column:
    """The byte of a bitmap that holds the bit at ``place``."""
    byte = F.substring(F.col(bits), (F.col(place) / 8).cast("int") + 1, F.lit(1))
    return F.conv(F.hex(byte), 16, 10).cast("int")


def _after(column: str, width: int) -> Column:
    return F.expr(f"substring({column}, {width + 1})")


def _split(scratch: Scratch, state: DataFrame, step: int, width: int, total: int) -> tuple[DataFrame, DataFrame]:
    """Split every group by one digit: the groups whose texts ended, and the rows of those that go on."""
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    groups = (
        state.groupBy("group", "digit")
        .agg(F.count("*").alias("size"), F.min(order).alias("first"), F.min("row").alias("next"))
        .where("size > 1")
    )
    groups = scratch.store(groups, f"groups-{step}")
    most = max(1, BROADCAST_BYTES // width)
    hot = F.col("size") > max(HOT_SHARE, 1 / most) * total
    members = join_groups(state, groups, ["group", "digit"], hot, small_rows=0)
    members = scratch.store(
        members.select("row", "doc_id", F.col("next").alias("group"), "size", "first",
                       (F.octet_length("digit") < width).alias("ended"), "rest"),
        f"members-{step}",
    )
    done = scratch.store(members.where("ended").select("row", "size", "first"), f"ended-{step}")
    scratch.drop(f"groups-{step}", f"members-{step - 1}")
    return done, members.where("NOT ended")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
