"""Passages that repeat across documents: every word in a 20-word window that also starts earlier is removed.

Each window is filed under its anchor, the four words in it with the smallest hash, so
equal windows share an anchor. Words around anchors that occur once are left alone; the
others go to shards by anchor. A shard indexes its passages as an FM-index, a wavelet
matrix over their Burrows-Wheeler transform, and backward search over it finds for every
window the occurrences in the shard, the earliest of which stays. Windows of an anchor too
common for one shard are filed one by one under their own hash, where the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.words import Words, mix, with_ids, word_blocks

WINDOW_WORDS = 20
COMMON_SHARE = 0.01  # an anchor in more of a batch's documents than this, and in 32 more, is common
ANCHOR_WORDS = 4  # enough to be rare by chance, so that few anchors repeat without a repeated passage
SHARD_WORDS = 1 << 17
# What is known of an anchor's row, in sorting order: that the anchor is common, nothing yet, or that the row is settled.
COMMON, OPEN, SETTLED = 0, 1, 2


def anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash and word, and the run's first window and number of windows."""
    firsts, text = words.windows(size)
    if not len(firsts):
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    grams = words.window_hashes(np.arange(len(words.hashes) - ANCHOR_WORDS + 1), ANCHOR_WORDS)
    bits = np.uint64(len(grams).bit_length())
    least = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the first word wins
    span, reach = 1, size - ANCHOR_WORDS + 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - reach + span], least[reach - span:])
    at = (least[firsts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    cuts = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])]))
    return grams[at[cuts]], at[cuts], firsts[cuts], np.diff(np.append(cuts, len(at)))


class FMIndex:
    """Full-text index of a sequence of small numbers: suffix order and a wavelet matrix of the transformed sequence.

    Suffixes are ordered by their first ``depth`` symbols at least, enough for patterns up to that length.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        n = len(symbols)
        rank, span = symbols.astype(np.int64), 1
        while True:
            keys = rank * (int(rank.max()) + 2)
            keys[:n - span] += rank[span:] + 1
            order = np.argsort(keys, kind="stable")
            ordered = keys[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            span *= 2
            if span >= depth or rank[order[-1]] == n - 1 or span >= n:
                break
        self.suffixes = order
        # Ties beyond ``depth`` must not break the mapping from a symbol to its place among the suffixes.
        transformed = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        for bit in range(max(int(symbols.max()).bit_length(), 1) - 1, -1, -1):
            ones = transformed >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), int(n - ones.sum())))
            transformed = np.concatenate([transformed[ones == 0], transformed[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol occurs in the transformed sequence before each of two places."""
        base = np.zeros(len(symbols), np.int32)
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit & 1).astype(bool)
            places = []
            for place in (base, starts, ends):
                high = ones[place]
                places.append(np.where(up, zeros + high, place - high))
            base, starts, ends = places
        return starts - base, ends - base

    def search(self, text: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with ``text[first:first + size]``, for every ``first`` at once."""
        starts, ends = np.zeros(len(firsts), np.int64), np.full(len(firsts), len(text), np.int64)
        for step in range(size - 1, -1, -1):
            symbols = text[firsts + step]
            low, high = self.rank(symbols, ends, starts)
            starts, ends = self.before[symbols] + low, self.before[symbols] + high
        return starts, ends


def seen_before(passages: list[np.ndarray], size: int) -> list[np.ndarray]:
    """For each passage, which of its windows of ``size`` words also start earlier in the list."""
    lengths = np.array([len(p) for p in passages])
    starts = np.cumsum(lengths + 1) - lengths - 1
    _, codes = np.unique(np.concatenate(passages), return_inverse=True)
    text = np.zeros(int((lengths + 1).sum()), np.int64)
    inside = np.ones(len(text), bool)
    inside[starts + lengths] = False
    text[inside] = codes + 1
    counts = lengths - size + 1
    firsts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)
    index = FMIndex(text, size)
    low, high = index.search(text, firsts, size)
    order = np.argsort(low, kind="stable")
    fresh = np.concatenate([[True], low[order][1:] != low[order][:-1]])
    bounds = np.stack([low[order][fresh], high[order][fresh]], 1).ravel()
    earliest = np.minimum.reduceat(np.append(index.suffixes, len(text)), bounds)[::2]  # a range may end with the last suffix
    first = np.empty(len(firsts), np.int64)
    first[order] = earliest[np.cumsum(fresh) - 1]
    return np.split(first < firsts, np.cumsum(counts)[:-1])


def _ranges(flags: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).reshape(-1, 2)


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Windows that also start earlier, as ranges of their first words: doc_id, version, start and end (exclusive).

    Earlier means in a document with a smaller id, or before in the same one. ``docs`` has
    ``doc_id``, ``text`` and ``version``, which tells apart different texts under one id.
    An anchor common within one batch of documents is settled there and sends on a single
    row, so no task gets all rows of an anchor that a large share of the documents has.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_ids(batches):
            ids, versions, parts = batch["doc_id"].to_numpy(), batch["version"].to_numpy(), []
            for row, _, words in word_blocks(batch["text"]):
                hashes, at, _, _ = anchors(words, size)
                text = np.searchsorted(words.bounds, at, "right") - 1
                parts.append((hashes, row + text, at - words.bounds[text]))
            if not parts:
                continue
            hashes, text, at = (np.concatenate(p) for p in zip(*parts))
            found, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            common = counts > 32 + COMMON_SHARE * len(ids)
            settled = common[which]
            # A settled row needs no company, so it is spread by document; one more row tells the other batches of the anchor.
            key = np.where(settled, mix(ids[text].view(np.uint64)), hashes)
            tell = first[common]
            rows = np.append(np.arange(len(at)), tell)
            state = np.append(np.where(settled, SETTLED, OPEN), np.full(len(tell), COMMON)).astype(np.int8)
            yield pa.record_batch([pa.array(np.append(key, hashes[tell]).view(np.int64)), pa.array(state), pa.array(ids[text][rows]), pa.array(versions[text][rows]),
                                   pa.array(at[rows])], ["anchor", "state", "doc_id", "version", "at"])

    most = shard_words // (2 * size - ANCHOR_WORDS)  # as many of the longest passages fill a shard

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last anchor's rows wait until it ends or proves too common
        common = None  # the last anchor, if it has proved so
        names = ["doc_id", "version", "at"]
        for batch in batches:
            settled = batch["state"].to_numpy() == SETTLED
            if settled.any():
                rows = batch.filter(pa.array(settled))
                yield pa.record_batch([rows["doc_id"], rows["version"], pa.array(~rows["at"].to_numpy())], names)
                batch = batch.filter(pa.array(~settled))
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            anchor, at = batch["anchor"].to_numpy(), batch["at"].to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            counts = np.diff(np.append(cuts, len(anchor)))
            told = batch["state"].to_numpy() == COMMON
            many = (counts > most) | told[cuts]
            many[0] |= anchor[0] == common
            end = len(anchor) if many[-1] else int(cuts[-1])
            common, held = anchor[-1] if many[-1] else None, batch.slice(end)
            keep = np.repeat(many | (counts > 1), counts)[:end] & ~told[:end]
            at = np.where(np.repeat(many, counts), ~at, at)[:end]  # the complement marks a too common anchor
            yield pa.record_batch([batch["doc_id"].slice(0, end), batch["version"].slice(0, end), pa.array(at)], names).filter(pa.array(keep))
        if held is not None and held.num_rows > 1:
            yield held.select(names)

    names = ["anchor", "doc_id", "version", "first", "windows", "passage"]

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["places"].is_valid()).sort_by([("doc_id", "ascending"), ("version", "ascending")])
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            if not len(ids):
                continue
            fresh = np.concatenate([[True], (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1])])
            batch, ids, versions = batch.filter(pa.array(fresh)), ids[fresh], versions[fresh]  # equal rows are one document
            seen: set[bytes | int] = set()
            for row, end, words in word_blocks(batch["text"]):
                hashes, at, firsts, counts = anchors(words, size)
                text = np.searchsorted(words.bounds, at, "right") - 1
                places = batch["places"].slice(row, end - row)
                owner = np.repeat(np.arange(end - row), np.diff(places.offsets.to_numpy()))
                marks = places.flatten().to_numpy()
                marked = np.where(marks < 0, ~marks, marks) + words.bounds[owner]
                wanted, common = np.isin(at, marked[marks >= 0]), np.isin(at, marked[marks < 0])
                codes = (words.hashes >> np.uint64(32)).astype("<u4").tobytes()
                out = []
                for h, t, f, n in zip(hashes[wanted].view(np.int64).tolist(), text[wanted].tolist(), firsts[wanted].tolist(), counts[wanted].tolist()):
                    passage = codes[4 * f:4 * (f + n + size - 1)]
                    # Of equal passages in a batch only the earliest needs the index; the others all start earlier there.
                    out.append((h, int(ids[row + t]), int(versions[row + t]), f - int(words.bounds[t]), n, None if passage in seen else passage))
                    seen.add(passage)
                if out:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], names)
                if common.any():
                    yield single(words, ids[row:end], versions[row:end], firsts[common], counts[common], text[common], seen)

    def single(words: Words, ids: np.ndarray, versions: np.ndarray, firsts: np.ndarray, counts: np.ndarray, text: np.ndarray,
               seen: set[bytes | int]) -> pa.RecordBatch:
        """Rows for windows filed by their own hash, with an empty passage; those seen before are joined to runs without one."""
        starts = np.arange(counts.sum()) + np.repeat(firsts - np.cumsum(counts) + counts, counts)
        keys = words.window_hashes(starts, size).view(np.int64)
        fresh = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()])
        cuts = np.flatnonzero(np.concatenate([[True], fresh[1:] | fresh[:-1] | (np.diff(starts) != 1)]))
        text, fresh = np.repeat(text, counts)[cuts], fresh[cuts]
        docs = ids[text]
        # Runs need no company, so they are spread by document.
        return pa.record_batch([pa.array(np.where(fresh, keys[cuts], docs)), pa.array(docs), pa.array(versions[text]), pa.array(starts[cuts] - words.bounds[text]),
                                pa.array(np.diff(np.append(cuts, len(starts)))), pa.array([b"" if f else None for f in fresh.tolist()], pa.binary())], names)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, int, bytes]] = []
        known: set[bytes] = set()
        last, held, before = None, 0, None

        def result(ranges: list[tuple[int, int, int, int]]) -> Iterator[pa.RecordBatch]:
            if ranges:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*ranges), types)], ["doc_id", "version", "start", "end"])

        def flush() -> Iterator[pa.RecordBatch]:
            if rows:
                flags = seen_before([np.frombuffer(p, "<u4") for *_, p in rows], size)
                yield from result([(doc, version, first + a, first + b) for (doc, version, first, _, _), own in zip(rows, flags) for a, b in _ranges(own).tolist()])
                rows.clear()

        for batch in batches:
            whole = []
            for anchor, doc, version, first, windows, passage in zip(*(batch[n].to_pylist() for n in names)):
                place = anchor, doc, version, first
                if place == before and passage is not None:  # an equal row of the same document, from another task
                    continue
                before = place
                if anchor != last:
                    if held > shard_words:
                        yield from flush()
                        held = 0
                    known.clear()
                    last = anchor
                if passage is None or passage in known:
                    whole.append((doc, version, first, first + windows))
                else:
                    known.add(passage)
                    if passage:
                        rows.append((doc, version, first, windows, passage))
                        held += len(passage) // 4
            yield from result(whole)
        yield from flush()

    key = ["doc_id", "version"]
    places = (docs.mapInArrow(found, "anchor long, state byte, doc_id long, version int, at long")
              .repartition("anchor").sortWithinPartitions("anchor", "state").mapInArrow(repeated, "doc_id long, version int, at long")
              .groupBy(*key).agg(F.collect_list("at").alias("places")))
    # A left join here and where the ranges are applied, so that both use one shuffle of the texts.
    return (docs.join(places, key, "left").select(*key, "text", "places")
            .mapInArrow(passages, "anchor long, doc_id long, version int, first long, windows long, passage binary")
            .repartition("anchor").sortWithinPartitions("anchor", *key, "first", F.desc_nulls_last("passage"))
            .mapInArrow(indexed, "doc_id long, version int, start long, end long"))


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Every document without the words of windows that also start earlier.

    Reads ``doc_id`` and ``text``; returns doc_id, n_words, n_removed and ``kept``, the other
    words joined by one space. Windows are judged on the texts as they came. A null text
    has no words. Documents without an id have no place in the order: they stay whole, and
    nothing is removed for their sake. Repeated rows count as one document and lose the same words.
    """
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.hash(text).alias("version"))
    ranges = repeated_windows(docs, size, shard_words).groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in word_blocks(batch["text"]):
                change = np.zeros(len(words.starts) + 1, np.int64)
                for name, step, beyond in (("starts", 1, 0), ("ends", -1, size - 1)):
                    lists = batch[name].slice(row, end - row)
                    owner = np.repeat(np.arange(end - row), pc.list_value_length(lists).fill_null(0).to_numpy())
                    np.add.at(change, lists.flatten().to_numpy() + beyond + words.bounds[owner], step)
                stay = np.cumsum(change)[:-1] == 0
                data, kept = words.data.tobytes(), []
                for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                    own = np.flatnonzero(stay[a:b]) + a
                    kept.append(b" ".join([data[x:y] for x, y in zip(words.starts[own].tolist(), words.ends[own].tolist())]))
                counts = words.counts
                left = np.add.reduceat(np.append(stay, False), words.bounds[:-1], dtype=np.int64) * (counts > 0)
                yield pa.record_batch([batch["doc_id"].slice(row, end - row), pa.array(counts, pa.int64()), pa.array(counts - left, pa.int64()),
                                       pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return (docs.join(ranges, ["doc_id", "version"], "left").select("doc_id", "text", "starts", "ends")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))
