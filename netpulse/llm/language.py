"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SIZES = (2, 3)
UNKNOWN = "und"
_BLOCK_CHARS = 1 << 18


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ngrams(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """By ranges of texts: the bucket of each n-gram, each text's bounds, and whether each text has a letter.

    Case and non-letters are levelled; blanks around each text mark its ends and are as many
    as keep every n-gram within one text.
    """
    row = 0
    while row < len(texts):
        end, size = row, 0
        while end < len(texts) and (end == row or size + len(texts[end]) <= _BLOCK_CHARS):
            size += len(texts[end]) + 2
            end += 1
        lowered = [t.lower() for t in texts[row:end]]
        blanks = " " * (max(SIZES) - 1)
        points = np.frombuffer((blanks + blanks.join(lowered) + 2 * blanks).encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[points]
        points = np.where(letter, points, 32)
        bounds = np.concatenate([[0], np.cumsum([len(blanks) + len(t) for t in lowered])])
        n = bounds[-1]
        hashed = points[:n] * np.uint32(0x9E3779B1)
        buckets = []
        for k in range(1, max(SIZES)):
            hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B) + points[k:n + k] * np.uint32(0xC2B2AE35)
            if k + 1 in SIZES:
                buckets.append((hashed ^ (hashed >> np.uint32(13))) * np.uint32(0x27D4EB2F) >> np.uint32(16))
        yield row, end, np.stack(buckets), bounds, np.logical_or.reduceat(letter[:n], bounds[:-1])
        row = end


@dataclass
class LanguageModel:
    """Languages, and the log probability of each n-gram bucket (rows) in each language (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def train(docs: DataFrame) -> LanguageModel:
    """Learn from every row with a ``text`` and a ``lang``.

    Tasks add up their n-gram counts before the shuffle; what reaches the caller is one
    count per language and bucket, whatever the number of documents. Rows with nulls
    are left out. Without any row the model has no language.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for row, end, buckets, bounds, _ in _ngrams(texts):
                names = sorted(set(langs[row:end]))
                which = np.array([names.index(x) for x in langs[row:end]])
                keys = buckets + np.repeat(which * BUCKETS, np.diff(bounds))
                found = np.bincount(keys.ravel(), minlength=len(names) * BUCKETS).reshape(len(names), BUCKETS)
                for i, name in enumerate(names):
                    total = seen.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    total[:BUCKETS] += found[i]
                    total[BUCKETS] += (which == i).sum()
        for name, total in seen.items():
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(used)), pa.array(used), pa.array(total[used])],
                                  ["lang", "bucket", "n"])

    rows = (docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
            .mapInArrow(counts, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[rows["bucket"].to_numpy(int), [languages.index(x) for x in rows["lang"]]] = rows["n"].to_numpy(float)
    smoothed = table[:-1] + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(0)).astype(np.float32),
                         np.log(table[-1] / max(table[-1].sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of every text and its probability.

    Reads ``doc_id`` and ``text``; returns doc_id, lang_pred and score. A null text, one
    without a letter, or a model without languages gives ``und`` with score 0. Of equally
    likely languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for _, _, buckets, bounds, lettered in _ngrams([t or "" for t in batch["text"].to_pylist()]):
                if not model.languages:
                    names += [UNKNOWN] * len(lettered)
                    scores += [0.0] * len(lettered)
                    continue
                likely = np.stack([np.add.reduceat(sum(column[b] for b in buckets), bounds[:-1], dtype=np.float64)
                                   for column in np.ascontiguousarray(model.log_probabilities.T)], 1) + model.log_priors
                best = likely.argmax(1)
                share = 1 / np.exp(likely - likely.max(1, keepdims=True)).sum(1)
                names += [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]
                scores += np.where(lettered, share, 0.0).tolist()
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(scored, "doc_id long, lang_pred string, score double"))
