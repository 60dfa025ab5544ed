"""Corpus queries: each applies one operator to whole tables of a folder.

``folder`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm import archives, audit, codes, html, importance, language, leaks, lines, neardup, packing, private, repeats, rules
from netpulse.session import run_dir

SEQUENCE_TOKENS = 4096
# Texts differ much in length, so batches for Python are bounded by their size and not only by
# their rows: executors and their Python workers keep the memory that the largest one took.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors once per session, so that it need not be installed there.

    Also bounds the batches of texts sent to Python, unless the session has its own bound.
    """
    context = spark.sparkContext
    if spark.conf.get(BATCH_BYTES[0], None) is None:
        spark.conf.set(*BATCH_BYTES)
    if not getattr(context, "_netpulse_sent", False):
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="netpulse-code-"), "netpulse"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        context.addPyFile(archive)
        context._netpulse_sent = True


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    send_package(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, each with its place in a training sequence of 4096 tokens."""
    docs = read(spark, folder, "documents")
    pieces = packing.token_pieces(docs, word_tokenizer(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, expected=packing.expected_pieces(docs, SEQUENCE_TOKENS))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from the three quarters of the documents that are not held out."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    docs = read(spark, folder, "documents")
    return rules.judge(docs, rules.order_rules(docs))


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for their likeness to those labelled good and without words of toxic ones, with their log importance weight."""
    docs = read(spark, folder, "documents")
    model = importance.fit(docs, read(spark, folder, "labels"), F.col("quality") == 1, F.col("toxic") == 1)
    return importance.resample(docs.select("doc_id", "text"), model).select("doc_id", F.col(importance.WEIGHT).alias("log_importance"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts per pattern, a digest of the pattern spans, and all spans as text."""
    docs = read(spark, folder, "documents")
    found = private.find(docs, private.fit(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "secret")
    counts = [number(kind) for kind in private.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.size("spans").cast("long").alias("n_spans"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that occurs in it."""
    return leaks.find(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    return html.extract(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record gives it back: size and digest of the payload, and the page it refers to."""
    path = run_dir(spark, "archives")
    archives.write(read(spark, folder, "pages"), path)
    field, revisit = F.col("fields"), F.col("fields")["warc-type"] == "revisit"
    page = F.regexp_extract(field["warc-record-id"], r"page:(-?\d+)", 1).try_cast("long")
    return archives.read(spark, path).select(
        page.alias("page_id"),
        F.when(revisit, field["x-payload-length"].cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(field["warc-payload-digest"], ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        field["warc-type"].alias("record_type"),
        F.when(revisit, F.regexp_extract(field["warc-refers-to"], r"page:(-?\d+)", 1).cast("long")).alias("refers_to"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates by four-word shingles and a similarity of 0.85."""
    return neardup.link(read(spark, folder, "documents"), size=4, percent=85)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words and those removed as repeated passages, with a digest of what is kept."""
    cut = repeats.remove_repeats(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines and those dropped because ten documents or more have them, with a digest of what is kept."""
    cut = lines.remove_shared_lines(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's code, its error, the error of its label and a digest of the codebooks."""
    coded, codebooks = codes.compress(read(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()
    return codes.with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, for every order in which they can run.

    A: under 100 words; B: under 80% distinct words; C: over 10% capitals; D: markup signs; E: a copy of an earlier document.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = read(spark, folder, "documents").select("doc_id", "lang", text.alias("text"))
    words = docs.withColumn("_words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    number, capitals = F.size("_words"), F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    filters = {
        "A": number < 100,
        "B": 100 * F.size(F.array_distinct("_words")).cast("long") < 80 * number.cast("long"),
        "C": 100 * capitals.cast("long") > 10 * F.length("text").cast("long"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    labels = read(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    counts = audit.count_failures(words, F.coalesce(F.col("lang").cast("string"), F.lit("")), filters, "E", labels)
    return audit.audit(counts, [*filters, "E"], {"good_lost": "good", "toxic_lost": "toxic"})
