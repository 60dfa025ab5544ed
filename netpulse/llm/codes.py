"""Vectors compressed to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined in rounds. A part keeps, besides its entry, a lower bound on the
distance to every other entry and the round in which the bound was measured. With all
earlier codebooks at hand, the bound is lowered only by how far entries have moved on
balance since that round, not by the sum of their moves in between. Only parts whose own
entry is no longer closer than that are compared with the whole codebook again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.session import run_dir

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
LARGEST = float(1 << 16)  # with components below this, squared distances of scaled integers are exact in double precision
SALTS = 64


def usable(vector: str, parts: int) -> F.Column:
    """Whether a vector can be cut into equal parts and holds only finite numbers under 65,536 in size."""
    small = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))  # NaN is larger than any number here
    return F.coalesce((F.size(vector) > 0) & (F.size(vector) % parts == 0) & small, F.lit(False))


def scaled(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as integers, floor(256 * x), by vector, part and component."""
    values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.floor(values * SCALE).reshape(len(column), parts, -1)


def assign(vectors: np.ndarray, history: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray,
           stamps: np.ndarray) -> tuple[np.ndarray, int]:
    """Update each part's nearest entry of the last codebook; its squared distance is returned, with the number of full comparisons.

    ``history`` holds the codebooks of all rounds (part, entry, component). ``codes``,
    ``bounds`` and ``stamps`` (vector, part) are updated in place; a stamp of -1 means that
    nothing is known yet. Of equally near entries the first wins.
    """
    now, compared = len(history) - 1, 0
    distances = np.empty(codes.shape)
    for part in range(codes.shape[1]):
        x, entries, code = vectors[:, part], history[now][part], codes[:, part]
        distance = ((x - entries[code]) ** 2).sum(1)
        # Farthest net move of any entry but the part's own, for each round that a bound may stem from.
        moved = np.sqrt(((entries - np.stack([h[part] for h in history])) ** 2).sum(2))
        farthest = np.full((now + 1, len(entries)), 0.0)
        if len(entries) > 1:
            top = np.argsort(moved, 1)[:, -2:]
            rounds = np.arange(now + 1)
            farthest[:] = moved[rounds, top[:, 1]][:, None]
            farthest[rounds, top[:, 1]] = moved[rounds, top[:, 0]]
        stamp = stamps[:, part]
        sure = (stamp >= 0) & (np.sqrt(distance) < (bounds[:, part] - farthest[stamp, code]) * (1 - 1e-6) - 1e-6)
        rest = np.flatnonzero(~sure)
        compared += len(rest)
        if len(rest):
            x = x[rest]
            squares = (x ** 2).sum(1)[:, None] - 2 * (x @ entries.T) + (entries ** 2).sum(1)
            nearest = squares.argmin(1)
            rows = np.arange(len(rest))
            distance[rest] = squares[rows, nearest]
            squares[rows, nearest] = np.inf
            codes[rest, part], bounds[rest, part], stamps[rest, part] = nearest, np.sqrt(squares.min(1)), now
        distances[:, part] = distance
    return distances, compared


def _assigned(rows: DataFrame, history: list[np.ndarray], path: str) -> DataFrame:
    """``rows`` with codes, bounds and stamps brought up to the last codebook, written to ``path`` and read back."""
    shared = rows.sparkSession.sparkContext.broadcast(history)
    first, schema = len(history) == 1, "vec_id long, label string, embedding array<float>, codes binary, bounds binary, stamps binary, error long, compared long"
    if first:
        rows = rows.select("vec_id", "label", "embedding")

    def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = history[0].shape[0]
        for batch in batches:
            if not batch.num_rows:
                continue

            def state(name: str, kind: str, start: float) -> np.ndarray:
                if first:
                    return np.full((batch.num_rows, parts), start, kind)
                return np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(-1, parts).copy()

            codes, bounds, stamps = state("codes", "u1", 0), state("bounds", "<f4", 0), state("stamps", "i1", -1)
            distances, compared = assign(scaled(batch["embedding"], parts), shared.value, codes, bounds, stamps)
            columns = [pa.array([row.tobytes() for row in a], pa.binary()) for a in (codes, bounds, stamps)]
            counts = np.zeros(batch.num_rows, np.int64)
            counts[0] = compared
            yield pa.record_batch([batch["vec_id"], batch["label"], batch["embedding"], *columns, pa.array(distances.sum(1).astype(np.int64)), pa.array(counts)],
                                  ["vec_id", "label", "embedding", "codes", "bounds", "stamps", "error", "compared"])

    rows.mapInArrow(updated, schema).write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def _moved(rows: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """The codebook with each used entry at the floored mean of its parts.

    Tasks add up their parts, so what reaches the caller is a few numbers per entry, whatever the number of vectors.
    """
    parts, entries, width = codebook.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
            vectors = scaled(batch["embedding"], parts)
            for part in range(parts):
                cells = total[part * entries:(part + 1) * entries]
                cells[:, width] += np.bincount(codes[:, part], minlength=entries)
                for i in range(width):  # sums of integers this small are exact in double precision
                    cells[:, i] += np.bincount(codes[:, part], vectors[:, part, i], entries).astype(np.int64)
        used = np.flatnonzero(total[:, width])
        yield pa.record_batch([pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))), pa.array(total[used].ravel())],
                              ["entry", "component", "total"])

    total = np.zeros((parts * entries, width + 1), object)
    for entry, component, value in (rows.select("codes", "embedding").mapInArrow(sums, "entry long, component long, total long")
                                    .groupBy("entry", "component").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()):
        total[entry, component] = int(value)
    moved = codebook.reshape(-1, width).copy()
    used = np.flatnonzero(total[:, width])
    moved[used] = (total[used, :width] // total[used, width:]).astype(float)
    return moved.reshape(codebook.shape)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component) that they refer to.

    Reads ``vec_id``, ``embedding`` and ``label``; returns vec_id, label (as text), codes (one byte
    per part), error (squared distance between the scaled vector and its entries) and
    compared (full comparisons of parts in the last round, counted on one row per batch).
    Left out are null vectors and those with a null, infinite, undefined or huge
    component, of no length, or of another length than the smallest id's. ``parts`` divides
    the length, or no vector is usable; at most 256 ``entries``. The codebooks start as the
    vectors with the smallest ids (those without an id come last; of equal ids the smaller
    vectors), fewer if there are fewer. Each round is written to the shared work folder, so a
    lost executor costs no earlier round. Without any usable vector both results are empty.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "codes")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<float>")).filter(usable("embedding", parts))
    order = [F.asc_nulls_last("vec_id"), F.size("embedding"), "embedding"]
    start = rows.orderBy(*order).limit(entries).collect()
    if not start:
        return rows.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("compared")), np.empty((parts, 0, 0))
    length = len(start[0]["embedding"])
    rows = rows.filter(F.size("embedding") == length)
    if any(len(r["embedding"]) != length for r in start):
        start = rows.orderBy(*order).limit(entries).collect()
    first = scaled(pa.array([r["embedding"] for r in start], pa.list_(pa.float32())), parts)
    history = [np.ascontiguousarray(first.transpose(1, 0, 2))]
    for i in range(rounds):
        rows = _assigned(rows, history, f"{folder}/{i}")
        history.append(_moved(rows, history[-1]))
    return _assigned(rows, history, f"{folder}/{rounds}").select("vec_id", "label", "codes", "error", "compared"), history[-1]


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``group``, nulls together, in ``total``.

    A group's total is copied and its rows are dealt over the copies, so a large group doesn't end up in one task.
    """
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total))
    copies = sums.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("_deal", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    return dealt.join(copies, (F.col("_deal") == F.col("_copy")) & F.col(group).eqNullSafe(F.col("_group"))).drop("_group", "_copy", "_deal")
