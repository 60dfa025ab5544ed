"""From raw documents to training sequences: filter, de-duplicate, decontaminate, mask and pack.

``run(spark, folder)`` applies ``STAGES`` in order to the folder's ``documents``. Each stage takes
the session, the documents its predecessor kept and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm import importance, leaks, neardup, packing, private
from netpulse.llm.queries import SEQUENCE_TOKENS, read, send_package, word_tokenizer
from netpulse.session import run_dir


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents drawn for their likeness to those labelled good and without words of toxic ones.

    Null and empty texts go, repeated ones are drawn one by one.
    """
    model = importance.fit(docs, read(spark, folder, "labels"), F.col("quality") == 1, F.col("toxic") == 1)
    return importance.resample(docs, model).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; null and empty texts are like no other and stay."""
    send_package(spark)
    return neardup.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none."""
    return leaks.drop_leaks(docs, read(spark, folder, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by their kind; null and empty texts stay as they are."""
    send_package(spark)
    return private.redact(docs, private.fit(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token pieces, ids included, and place them in training sequences; a null or empty text is one end id."""
    send_package(spark)
    return packing.pack_documents(docs, word_tokenizer(), SEQUENCE_TOKENS)


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("private data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is written to the shared work folder and read again."""
    docs, out = read(spark, folder, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
