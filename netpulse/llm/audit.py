"""What each filter of a cascade really removes, whatever the order in which the filters run.

The sets of filters already applied form a lattice; an order of the filters is a path
through it, and a step of the order is an edge. Counting the orders that reach an edge's
start (forward) and leave its end (backward) says how many orders run over it, so a
filter's removals summed over all orders, its Shapley value times their number, need one
pass over the edges. The steps of each single order are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For every set of ``n`` filters, as a bit mask: the orders of its own filters, and those of the filters left."""
    forward, backward = [1] + [0] * ((1 << n) - 1), [0] * ((1 << n) - 1) + [1]
    for state in range(1 << n):
        for i in range(n):
            if not state >> i & 1:
                forward[state | 1 << i] += forward[state]
    for state in reversed(range(1 << n)):
        for i in range(n):
            if state >> i & 1:
                backward[state & ~(1 << i)] += backward[state]
    return forward, backward


def count_failures(docs: DataFrame, part: Column, filters: dict[str, Column], copies: str, marks: DataFrame) -> DataFrame:
    """Documents by part and by the set of filters they fail: part, failed, documents and a count per mark.

    ``failed`` is a bit mask in the order of ``filters``, whose columns are true where a document
    fails (null: it passes). The filter named ``copies`` comes last: a document fails it if
    one with a smaller id has the same text; of rows with equal ids and texts all but one
    fail. Documents without an id come after all others. ``marks`` has ``doc_id`` and any number of Boolean
    columns; a document without a row there has no mark. A null text counts as an empty one.

    Texts are compared by digest. Rows with equal texts are counted before and after the
    shuffle, so a text with very many copies is a few rows, not a large group.
    """
    names = [c for c in marks.columns if c != "doc_id"]
    marked = marks.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[F.max(F.coalesce(c, F.lit(False))).alias(f"mark_{c}") for c in names])
    columns = [f"mark_{c}" for c in names]
    failed = sum((F.when(failing, 1 << i).otherwise(0) for i, failing in enumerate(filters.values())), F.lit(0))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.alias("part"), failed.alias("failed"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
            .join(marked, "doc_id", "left").fillna(False, columns))
    kinds = ["digest", "part", "failed", *columns]
    same = rows.groupBy(*kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    # One row per text, part and marks is left, so these groups are small.
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", *columns))
    original = F.when(place == 1, 1).otherwise(0)
    split = same.select("part", *columns, "failed", "n", original.alias("original")).select("part", *columns, F.inline(F.array(
        F.struct(F.col("failed"), F.col("original").cast("long").alias("n")),
        F.struct((F.col("failed") + (1 << len(filters))).alias("failed"), (F.col("n") - F.col("original")).alias("n")))))
    return (split.filter("n > 0").groupBy("part", "failed")
            .agg(F.sum("n").alias("documents"), *[F.sum(F.when(F.col(f"mark_{c}"), F.col("n")).otherwise(0)).alias(c) for c in names]))


def audit(counts: DataFrame, filters: list[str], losses: dict[str, str]) -> DataFrame:
    """Every step of every order of ``filters``, per part.

    Reads what ``count_failures`` returns. Returns part, filter_order (the filters' names in
    a row), step (from 1), and of that step's filter: kept, removed, redundant (failing
    documents already removed), unique_fails (documents that fail it alone), one column per
    loss (documents removed with that mark; ``losses`` maps column to mark) and shapley (its
    removals summed over all orders). Without documents there are no rows. The rows grow
    with the factorial of the number of filters.
    """
    n = len(filters)
    forward, backward = path_counts(n)
    masks = np.arange(1 << n)
    states = masks[:, None]
    alive = (masks & states) == 0  # by set applied and set failed: whether a document is still there
    edges = [(state, i) for state in range(1 << n) for i in range(n) if not state >> i & 1]
    edge_of = {edge: k for k, edge in enumerate(edges)}
    removes = np.array([alive[state] & (masks >> i & 1 == 1) for state, i in edges])
    orders = np.array([forward[state] * backward[state | 1 << i] for state, i in edges], object)
    steps = []
    for order in permutations(range(n)):
        state = 0
        for step, i in enumerate(order):
            steps.append(("".join(filters[j] for j in order), step + 1, i, edge_of[state, i], state | 1 << i))
            state |= 1 << i
    names, numbers, which, edge, after = (list(c) for c in zip(*steps))
    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              + "".join(f"{c} long, " for c in losses) + "shapley long")

    def of_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        def by_mask(column: str) -> np.ndarray:
            total = np.zeros(1 << n, np.int64)
            total[rows["failed"]] = rows[column]
            return total

        documents = by_mask("documents")
        removed, kept = removes @ documents, alive @ documents
        failing = np.array([documents[masks >> i & 1 == 1].sum() for i in range(n)])
        total = [int(sum(w * r for (_, j), w, r in zip(edges, orders, removed.tolist()) if j == i)) for i in range(n)]
        return pd.DataFrame({
            "part": key[0], "filter_order": names, "step": numbers, "kept": kept[after], "removed": removed[edge],
            "redundant": failing[which] - removed[edge], "unique_fails": documents[[1 << i for i in which]],
            **{c: (removes @ by_mask(mark))[edge] for c, mark in losses.items()}, "shapley": np.array(total)[which]})

    return counts.groupBy("part").applyInPandas(of_part, schema)
