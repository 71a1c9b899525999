"""Token totals for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodledger.llm.tokens import ID_BYTES, tokenizer_model, word_encoder
from moodledger.scratch import Scratch

# Lengths are summed in blocks of this many, so that no task needs all of them.
BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``length`` in tokens and the number of ``documents`` that have it, over whole texts; NULL text has length 0."""
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_model(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model.value)
        for batch in batches:
            found = Counter(len(encoder.encode(text.as_py())) // ID_BYTES for text in batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["length", "documents"]
            )

    lengths = docs.select("text").mapInArrow(count, "length long, documents long")
    return lengths.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row per length that occurs, taken as the limit.

    * ``context_limit``, and ``documents`` of exactly that length,
    * ``documents_longer``: those that the limit cuts,
    * ``quantile``: share of documents that fit,
    * ``tokens_fitting``: tokens of the documents that fit whole,
    * ``tokens_kept``: all tokens left when longer documents are cut at the limit,
    * ``tokens_total``: tokens without any limit.

    For a limit between two lengths, add ``documents_longer`` tokens to the
    ``tokens_kept`` of the length below for each token between them. An empty
    histogram gives an empty result.
    """
    block = F.floor(F.col("length") / BLOCK)
    tokens = F.col("length") * F.col("documents")
    blocks = histogram.groupBy(block.alias("block")).agg(
        F.sum("documents").alias("block_documents"), F.sum(tokens).alias("block_tokens")
    )
    after = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(after), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("block_tokens").over(after), F.lit(0)).alias("later_tokens"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy("length").rowsBetween(1, Window.unboundedFollowing)
    summed = histogram.withColumn("block", block).select(
        "block", "length", "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
    )
    documents_longer = F.col("documents_longer") + F.col("later_documents")
    fitting = F.col("all_tokens") - F.col("tokens_longer") - F.col("later_tokens")
    return summed.join(blocks, "block").select(
        F.col("length").alias("context_limit"),
        "documents",
        documents_longer.alias("documents_longer"),
        (1 - documents_longer / F.col("all_documents")).alias("quantile"),
        fitting.alias("tokens_fitting"),
        (fitting + documents_longer * F.col("length")).alias("tokens_kept"),
        F.col("all_tokens").alias("tokens_total"),
    )


def context_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps, over the whole ``documents`` table."""
    histogram = length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return context_totals(Scratch(spark, "token-counts").store(histogram, "histogram"))
