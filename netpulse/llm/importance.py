"""Importance resampling: keep the documents that look most like a target set.

Two hashed n-gram models, one of target texts and one of all texts, give each
document a log importance weight. Gumbel noise on the weights and a cut at the
top k then draw k documents without replacement, those of greater weight first.

Averages over a text hide a few telling words, such as insults in a text that is
fine otherwise. Words that only unwanted texts use are therefore weighed by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from netpulse.llm.words import TOKENS, Words, mix, word_blocks

BUCKETS = 1 << 14
TARGET_ROWS = 20_000
PRIOR_COUNT = 3.0
INDEPENDENT = 10  # n-grams of a text that count as independent evidence; the words of one text go together
NOISE = 0.1  # scale of the Gumbel noise; at 1 documents are drawn in plain proportion to their weights
CUTS = 2000  # the number drawn is met to within one in so many documents
EVIDENCE = 12.0  # only one word in e**12 is tied to unwanted texts as closely by chance
RARER = 20  # and it's that much rarer in other texts
WEIGHT = "_log_importance"


@dataclass
class ImportanceModel:
    """Log ratio of target to raw probability per n-gram bucket, and the target's share among labelled documents.

    ``shunned`` holds the sorted hashes of words that only unwanted texts use, and ``penalties`` their log ratios.
    """

    log_ratios: np.ndarray
    target_share: float
    shunned: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    penalties: np.ndarray = field(default_factory=lambda: np.empty(0))


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of single tokens and of token pairs, and where each text's pairs start."""
    pairs, _ = words.windows(2)
    both = mix(words.hashes[pairs] * np.uint64(3) + words.hashes[pairs + 1]) if len(pairs) else np.empty(0, np.uint64)
    counts = np.maximum(words.counts - 1, 0)
    return (np.concatenate([words.hashes, both]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([[0], np.cumsum(counts)])


def _counts(docs: DataFrame) -> np.ndarray:
    """N-gram count per bucket over all texts; tasks add up their own before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, words in word_blocks(batch["text"], kinds=TOKENS):
                total += np.bincount(_buckets(words)[0], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    rows = (docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(BUCKETS)
    total[rows["bucket"].to_numpy(int)] = rows["n"].to_numpy(float)
    return total


def _contexts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words, and for each a set of the words before its first use in a text, as 64 bits.

    One long text gives a word one context, and so do many copies of a text.
    """
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes])
    before[words.bounds[:-1]] = 0
    text = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    _, uses = np.unique(words.hashes ^ mix(text), return_index=True)
    uses = uses[np.argsort(words.hashes[uses])]
    distinct, firsts = np.unique(words.hashes[uses], return_index=True)
    bits = np.uint64(1) << (mix(before[uses]) >> np.uint64(58))
    return distinct, np.bitwise_or.reduceat(bits, firsts) if len(firsts) else bits


def _shunned_words(docs: DataFrame, labelled: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words of many contexts in unwanted texts and of next to none in other labelled ones, with their log ratios."""
    share = float(labelled["_unwanted"].mean()) if len(labelled) else 0.0
    if not 0 < share < 1:
        return np.empty(0, np.uint64), np.empty(0)
    flags = docs.sparkSession.createDataFrame(
        [(int(i), bool(u)) for i, u in labelled.groupby("doc_id")["_unwanted"].max().items()], "doc_id long, _unwanted boolean")

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unwanted in (True, False):
                for _, _, words in word_blocks(batch.filter(pc.equal(batch["_unwanted"], unwanted))["text"], kinds=TOKENS):
                    distinct, contexts = _contexts(words)
                    bits, none = pa.array(contexts.view(np.int64)), pa.array(np.zeros(len(distinct), np.int64))
                    yield pa.record_batch([pa.array(distinct.view(np.int64)), bits if unwanted else none, none if unwanted else bits],
                                          ["word", "unwanted", "other"])

    rows = (docs.join(F.broadcast(flags), "doc_id").select(F.col("text").cast("string").alias("text"), "_unwanted")
            .mapInArrow(seen, "word long, unwanted long, other long").groupBy("word")
            .agg(F.bit_count(F.bit_or("unwanted")).alias("unwanted"), F.bit_count(F.bit_or("other")).alias("other"))
            .filter((F.col("unwanted") * -float(np.log(share)) >= EVIDENCE) & (F.col("other") * RARER <= F.col("unwanted"))).toPandas())
    hashes = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.log((rows["other"].to_numpy(float) + 1) / (rows["unwanted"].to_numpy(float) + 1))[order]


def fit(docs: DataFrame, labels: DataFrame, is_target: Column, is_unwanted: Column | None = None,
        target_rows: int = TARGET_ROWS) -> ImportanceModel:
    """Model the target texts and all texts.

    ``labels`` has ``doc_id`` and what ``is_target`` needs; the target model learns from at
    most ``target_rows`` labelled documents, drawn by hashed id, the raw model from all
    texts. Null labels count as not target, and labels without a ``doc_id`` not at all. Without any target row every ratio is zero.
    Words that tell the documents of ``is_unwanted`` from the other labelled ones count against every text that uses them.
    """
    unwanted = F.lit(False) if is_unwanted is None else F.coalesce(is_unwanted, F.lit(False))
    labelled = (labels.filter("doc_id is not null")
                .select("doc_id", F.coalesce(is_target, F.lit(False)).alias("_target"), unwanted.alias("_unwanted"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows).toPandas())
    chosen = labelled.loc[labelled["_target"], "doc_id"].drop_duplicates().tolist()
    if not chosen:
        return ImportanceModel(np.zeros(BUCKETS, np.float32), 1.0)
    ids = docs.sparkSession.createDataFrame([(int(i),) for i in chosen], "doc_id long")  # at most target_rows numbers
    target, raw = _counts(docs.join(F.broadcast(ids), "doc_id", "left_semi")), _counts(docs)
    # Counts are compared with those expected at the raw rate. The prior keeps ratios near one where either
    # is small, so that a clean text isn't marked down for words that happen to miss from the target texts.
    expected = raw * target.sum() / max(raw.sum(), 1)
    ratios = np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    return ImportanceModel(ratios.astype(np.float32), float(labelled["_target"].mean()), *_shunned_words(docs, labelled))


def weigh(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """``docs`` with each text's log importance weight in ``_log_importance``; null and empty texts get minus infinity.

    The weight takes the place of a column of that name.
    """
    docs = docs.drop(WEIGHT)
    shared = docs.sparkSession.sparkContext.broadcast((model.log_ratios, model.shunned, model.penalties))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_ratios, shunned, penalties = shared.value
        for batch in batches:
            weights = np.empty(batch.num_rows)
            for row, end, words in word_blocks(batch["text"].cast(pa.string()), kinds=TOKENS):
                buckets, pair_bounds = _buckets(words)
                ratios = np.concatenate([[0.0], np.cumsum(log_ratios[buckets], dtype=np.float64)])
                singles = len(words.hashes)
                total = (ratios[words.bounds[1:]] - ratios[words.bounds[:-1]]
                         + ratios[singles + pair_bounds[1:]] - ratios[singles + pair_bounds[:-1]])
                n = words.counts + np.diff(pair_bounds)
                weights[row:end] = total / np.maximum(n, 1) * np.minimum(n, INDEPENDENT)
                if len(shunned):
                    used = np.flatnonzero(np.isin(words.hashes, shunned))
                    texts = np.searchsorted(words.bounds, used, "right") - 1
                    np.add.at(weights[row:end], texts, penalties[np.searchsorted(shunned, words.hashes[used])])
                weights[row:end][words.counts == 0] = -np.inf
            yield batch.append_column(WEIGHT, pa.array(weights))

    return docs.mapInArrow(weighed, StructType([*docs.schema.fields, StructField(WEIGHT, DoubleType())]))


def resample(docs: DataFrame, model: ImportanceModel, seed: int = 0) -> DataFrame:
    """Draw the documents that look like the target; all columns of ``docs`` stay, and ``_log_importance`` comes last.

    As many are drawn as the two models expect to be of the target kind: those whose
    weight times the target's share among labelled documents is at least one half. Noise
    depends on ``doc_id`` and ``seed`` alone, so a lost task or a rerun draws the same.
    Texts are scored twice, to find the cut and to apply it, rather than shuffled. Null and
    empty texts are never drawn.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = F.col(WEIGHT) - NOISE * F.log(-F.log(uniform))
    weighed = weigh(docs, model)
    usable = F.col(WEIGHT) > float("-inf")
    expected, total, cuts = weigh(docs.select("doc_id", "text"), model).filter(usable).agg(
        F.count_if(F.col(WEIGHT) + float(np.log(model.target_share)) >= float(np.log(0.5))), F.count("*"),
        F.percentile_approx(key, [i / CUTS for i in range(CUTS + 1)], 100_000)).first()
    if not expected:
        return weighed.limit(0)
    below = int(CUTS * (1 - expected / total))
    return weighed.filter(usable & (key > cuts[below] if below else F.lit(True)))
