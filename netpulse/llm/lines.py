"""Lines that many documents share, such as menus, notices and licences: found once, removed everywhere.

Only hashes of lines travel. They are dealt to tasks by ranges of the hash and sorted by
document and position, so that a task streams a line's occurrences, the first one first,
and holds no more of them than it takes to call the line common. What comes back is one
compressed bitmap of lines to keep per document, which is applied to the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.words import WORDS, blocks, mix, run_hashes, string_bytes, with_ids

LEAST_DOCUMENTS = 10
# What is known of a row: nothing yet, that its line is common, or that its lines go whatever else is found.
OPEN, COMMON, GONE = 0, 1, 2


def line_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position and hash of every line with more than white space in the texts ``data[bounds[i]:bounds[i + 1]]``.

    White space at both ends of a line and the case of A-Z don't count.
    """
    data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    breaks = np.flatnonzero(data == 10)
    counts = np.diff(np.searchsorted(breaks, bounds)) + 1
    text = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    inked = np.flatnonzero(WORDS[data])
    first = np.searchsorted(inked, np.sort(np.concatenate([bounds[:-1], breaks + 1])))
    last = np.searchsorted(inked, np.sort(np.concatenate([bounds[1:], breaks])))
    full = first < last
    return text[full], position[full], run_hashes(data, inked[first[full]], inked[last[full] - 1] + 1, lower=True)


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(cuts, len(values)), pa.int32()), pa.array(values, pa.int32()))


def _batch(columns: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def keep_bitmaps(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Which lines to keep of every document that loses some: doc_id, version, n_dropped and ``keep``.

    A line found in at least ``least_documents`` documents goes everywhere; with
    ``keep_first`` its first occurrence stays, by document id and then position. ``keep`` is a
    zlib-compressed bitmap of the lines up to the last one that goes; those after it stay.
    ``version`` tells apart different texts under one id: equal rows count as one document
    and lose the same lines. Documents without an id are left alone and don't count.

    A line common within one batch of documents is settled there and sends on a single row,
    so no task gets all occurrences of a line that a large share of the documents has.
    """
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_ids(batches):
            data, bounds = string_bytes(batch["text"])
            parts = [(row, *line_hashes(data, bounds[row:end + 1])) for row, end in blocks(bounds)]
            if not parts:
                continue
            text = np.concatenate([row + t for row, t, _, _ in parts])
            position, line = (np.concatenate([p[i] for p in parts]) for i in (2, 3))
            if not len(line):
                continue
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            order = np.lexsort((text, ids[text], line))
            text, position, line = text[order], position[order], line[order]
            rows = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (text[1:] != text[:-1])]))
            state = np.full(len(rows), OPEN, np.int8)
            text, line = text[rows], line[rows]
            starts, sizes, found_in = _runs(line, ids[text])
            common = found_in >= least_documents
            state[np.repeat(common, sizes)] = GONE
            state[starts[common]] = COMMON
            spread = mix(ids[text].view(np.uint64))  # settled rows need no company
            yield _batch({"line": np.where(state == GONE, spread, line).view(np.int64), "doc_id": ids[text], "version": versions[text],
                          "positions": _lists(position, rows), "state": state})

    def common_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "version", "positions"]
        held = common = None  # the last line's rows, until it ends or proves common, and the last line if it has
        for batch in batches:
            settled = pa.array(batch["state"].to_numpy() == GONE)
            yield batch.filter(settled).select(names)
            batch = batch.filter(pa.array(~settled.to_numpy(zero_copy_only=False)))
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if not batch.num_rows:
                continue
            line = batch["line"].to_numpy()
            starts, sizes, found_in = _runs(line, batch["doc_id"].to_numpy())
            many = (found_in >= least_documents) | (np.maximum.reduceat(batch["state"].to_numpy(), starts) == COMMON)
            going_on = int(common is not None and line[0] == common)
            many[0] |= bool(going_on)
            end = len(line) if many[-1] else int(starts[-1])
            common, held = line[-1] if many[-1] else None, batch.slice(end) if end < len(line) else None
            gone = batch.slice(0, end).select(names)
            if keep_first and end:
                lists = gone["positions"]
                values, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
                stays = np.zeros(len(values), bool)
                stays[offsets[starts[going_on:][starts[going_on:] < end]]] = True
                left = np.concatenate([[0], np.cumsum(~stays)])[offsets]
                gone = gone.set_column(2, "positions", _lists(values[~stays], left[:-1]))
            yield gone.filter(pa.array(np.repeat(many, sizes)[:end]))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, dropped = [], []
            for positions in batch["positions"]:
                gone = np.unique(positions.values.to_numpy())
                bits = np.ones((gone[-1] // 8 + 1) * 8 if len(gone) else 0, bool)
                bits[gone] = False
                dropped.append(len(gone))
                keep.append(zlib.compress(np.packbits(bits).tobytes(), 1))
            yield _batch({"doc_id": batch["doc_id"], "version": batch["version"], "n_dropped": np.array(dropped, np.int64), "keep": pa.array(keep, pa.binary())})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.shiftright(F.shiftrightunsigned("line", 33) * parts, 31).cast("int")  # even ranges, as hashes are spread evenly
    return (_versions(docs).mapInArrow(occurrences, "line long, doc_id long, version int, positions array<int>, state byte")
            .repartitionById(parts, part).sortWithinPartitions("line", "doc_id", "version")
            .mapInArrow(common_lines, "doc_id long, version int, positions array<int>")
            .groupBy("doc_id", "version").agg(F.flatten(F.collect_list("positions")).alias("positions"))
            .mapInArrow(bitmaps, "doc_id long, version int, n_dropped long, keep binary"))


def _runs(line: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each run of equal lines, and its number of different ids; both columns are sorted."""
    fresh = np.concatenate([[True], line[1:] != line[:-1]])
    starts = np.flatnonzero(fresh)
    fresh[1:] |= ids[1:] != ids[:-1]
    return starts, np.diff(np.append(starts, len(line))), np.add.reduceat(fresh, starts, dtype=np.int64)


def _versions(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.hash(text).alias("version"))


def remove_shared_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Every document without the lines that many documents share: doc_id, n_lines, n_dropped and text.

    Reads ``doc_id`` and ``text``; see ``keep_bitmaps`` for what goes. Lines are what line feeds
    separate, so a null or empty text is one empty line; lines of white space alone always stay.
    """
    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, texts = [], []
            for text, keep in zip(batch["text"].to_pylist(), batch["keep"].to_pylist()):
                text = text or ""
                counts.append(text.count("\n") + 1)
                if keep is not None:
                    lines = text.split("\n")
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].astype(bool)
                    bits = np.append(bits, np.ones(len(lines) - len(bits), bool))
                    text = "\n".join([line for line, stays in zip(lines, bits.tolist()) if stays])
                texts.append(text)
            yield _batch({"doc_id": batch["doc_id"], "n_lines": np.array(counts, np.int64), "n_dropped": batch["n_dropped"], "text": pa.array(texts, pa.string())})

    return (_versions(docs).join(keep_bitmaps(docs, least_documents, keep_first), ["doc_id", "version"], "left")
            .select("doc_id", "text", "keep", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
            .mapInArrow(applied, "doc_id long, n_lines long, n_dropped long, text string"))
