"""Benchmark passages in documents, also with small edits.

An item of length m that occurs in a text with at most e edits shares at least
m + 1 - q * (e + 1) of its q-grams with it, near one diagonal of the alignment
matrix. Shared q-grams are counted in overlapping diagonal bands; only bands that
reach the bound are aligned, within the band.

Many items of one benchmark may open with the same phrase. Such a phrase alone says
nothing about which item a text holds, so a search starts from the q-grams that few
items have. Edits may hit all of these in an item that consists mostly of common phrases.
Of more q-grams apart from each other than edits are allowed, one stays whole, so such an
item is also looked for from a few common ones, and the rest of it compared at once with
that of all others that have them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.words import mix, sums_of_runs

Q = 8
EDIT_SHARE = 0.1
FEW_ITEMS = 10
INDEX_BYTES = 8 << 20
BLOCK_CHARS = 1 << 20
_SLOTS = 20
_ENTRIES = 1 << 22
_CELLS = 1 << 21
_NEXT = 40


def level(text: str) -> str:
    """The text without regard to case, each run of white space as one space, none at the ends."""
    return " ".join(text.casefold().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def qgrams(points: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the 8 characters from each position; the last 7 positions have none."""
    if len(points) < Q:
        return np.empty(0, np.uint32)
    hashed = points * np.uint32(0x9E3779B1)
    for span, factor in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (4, 0x27D4EB2F)):
        hashed = (hashed[:-span] ^ hashed[:-span] >> np.uint32(15)) * np.uint32(factor) + hashed[span:]
    return hashed


def _slots(grams: np.ndarray) -> np.ndarray:
    return grams * np.uint32(0x9E3779B1) >> np.uint32(32 - _SLOTS)


def _bytes(points: np.ndarray) -> np.ndarray:
    """A byte for each letter; different ones of several scripts may share theirs."""
    return (points ^ points >> np.uint32(8)).astype(np.uint8)


def edits(item: np.ndarray, text: np.ndarray, limit: int, low: int, high: int) -> int:
    """Fewest edits that turn ``item`` into a part of ``text`` on diagonals ``low`` to ``high``; over ``limit`` if more.

    The diagonal is the position in the text less that in the item.
    """
    width, far = high - low + 1, limit + 1
    padded = np.full(len(item) + width + 1, 0xFFFFFFFF, np.uint32)
    first, last = max(0, low), min(len(text), high + len(item))
    padded[first - low:last - low] = text[first:last]
    steps = np.arange(width)
    row = np.where((steps + low >= 0) & (steps + low <= len(text)), 0, far)
    for i, letter in enumerate(item):
        following = row + (padded[i:i + width] != letter)  # same diagonal: match or replace
        following[:-1] = np.minimum(following[:-1], row[1:] + 1)  # letter missing from the text
        row = np.minimum.accumulate(following - steps) + steps  # letters added in the text
        if row.min() > limit:
            return far
    return int(min(row.min(), far))


def shared_in_band(item: np.ndarray, text: np.ndarray, low: int, high: int) -> int:
    """How many of the item's q-grams the text has on diagonals ``low`` to ``high``."""
    padded = np.concatenate([np.zeros(max(0, -low), np.uint32), text[max(0, low):max(0, high + len(item))]])
    padded = np.concatenate([padded, np.zeros(max(0, len(item) + high - low - len(padded)), np.uint32)])
    return int((np.lib.stride_tricks.sliding_window_view(padded, high - low + 1)[:len(item)] == item[:, None]).any(1).sum())


def fewest_onward(item: np.ndarray, text: np.ndarray, items_at: np.ndarray, lengths: np.ndarray, texts_at: np.ndarray, step: int) -> np.ndarray:
    """A lower bound of ``edits_onward`` from the next 40 letters, for very many places; letters are given as bytes.

    A column of the alignment matrix, 64 letters of the text, is held as the bits that rise and
    those that fall from one letter to the next.
    """
    places, own = np.unique(texts_at, return_inverse=True)
    same = np.zeros((len(places), 256), np.uint64)
    for k in range(64):
        same[np.arange(len(places)), np.take(text, places + step * k, mode="clip")] |= np.uint64(1 << k)
    length = np.minimum(lengths, _NEXT)
    order = np.argsort(-length, kind="stable")
    length, items_at, own, one = length[order], items_at[order], own[order] * 256, np.uint64(1)
    rising, falling = np.full(len(order), 0xFFFFFFFFFFFFFFFF, np.uint64), np.zeros(len(order), np.uint64)
    for done in range(int(length.max(initial=0))):
        n = int(np.searchsorted(-length, -done))
        up, down = rising[:n], falling[:n]
        equal = same.ravel()[own[:n] + item[items_at[:n] + step * done]]
        across = (((equal & up) + up) ^ up) | equal
        more, less = (down | ~(across | up)) << one | one, (up & across) << one
        equal |= down
        rising[:n], falling[:n] = less | ~(equal | more), more & equal
    bits = [np.unpackbits(x.view(np.uint8), bitorder="little").view(np.int8).reshape(-1, 64) for x in (rising, falling)]
    lowest = np.cumsum(bits[0] - bits[1], axis=1, dtype=np.int8).min(1).clip(max=0)
    cost = np.empty(len(order), np.int64)
    cost[order] = np.minimum(length + lowest, 65 - length)  # more than 64 letters of the text take at least the latter
    return cost


def edits_onward(item: np.ndarray, text: np.ndarray, items_at: np.ndarray, lengths: np.ndarray, texts_at: np.ndarray,
                 limits: np.ndarray, step: int) -> np.ndarray:
    """At least how many edits the next ``lengths`` letters of items need to match the text from a given place on.

    For many places at once; ``step`` is 1 or, to go backwards, -1. Over a place's limit if
    more. The end of a text doesn't count as one.
    """
    limits = limits.astype(np.int32)
    cost, left = limits + 1, np.arange(len(limits))
    shift = np.arange(-limits.max(initial=0), limits.max(initial=0) + 1, dtype=np.int32)[:, None]  # letters passed in the text less those in the item
    row, done = np.where(shift < 0, limits + 1, shift + np.zeros_like(limits)), 0
    while True:
        best = row.min(0)
        ended = lengths[left] == done
        cost[left[ended]] = best[ended]
        going = ~ended & (best <= limits[left])
        left, row = left[going], row[:, going]
        if not len(left):
            return cost
        following = row + (np.take(text, texts_at[left] + step * (done + shift), mode="clip") != item[items_at[left] + step * done])
        following[:-1] = np.minimum(following[:-1], row[1:] + 1)
        row = np.minimum.accumulate(following - shift, 0) + shift
        done += 1


class Places:
    """An index of some q-grams of each item: the items that have one, and where."""

    def __init__(self, grams: list[np.ndarray], chosen: list[np.ndarray]) -> None:
        values = np.concatenate([*(g[c] for g, c in zip(grams, chosen)), np.empty(0, np.uint32)])
        order = np.argsort(values, kind="stable")
        self.values, counts = np.unique(values, return_counts=True)
        self.firsts = np.concatenate([[0], np.cumsum(counts)])
        self.item = np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])[order]
        self.place = np.concatenate([*chosen, np.empty(0, int)])[order].astype(int)
        self.seen = np.zeros(1 << _SLOTS, bool)
        self.seen[_slots(self.values)] = True

    def hits(self, grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the texts have indexed q-grams, which ones, and in which text."""
        at = np.flatnonzero(self.seen[_slots(grams)]) if len(self.values) else np.empty(0, int)
        which = np.searchsorted(self.values, grams[at])
        hit = which < len(self.values)
        hit[hit] = self.values[which[hit]] == grams[at[hit]]
        text = np.searchsorted(bounds, at, "right") - 1
        hit &= at + Q <= bounds[text + 1]
        return at[hit], which[hit], text[hit]

    def entries(self, at: np.ndarray, which: np.ndarray, text: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Place, text, item and place in the item of every hit, about ``most`` at a time."""
        times = self.firsts[which + 1] - self.firsts[which]
        cuts = np.searchsorted(np.cumsum(times), np.arange(0, times.sum(), most), "right")
        for a, b in zip(cuts, [*cuts[1:], len(at)]):
            own = times[a:b]
            entry = np.arange(own.sum()) + np.repeat(self.firsts[which[a:b]] - np.cumsum(own) + own, own)
            yield np.repeat(at[a:b], own), np.repeat(text[a:b], own), self.item[entry], self.place[entry]


def apart(times: np.ndarray, own: np.ndarray, number: int) -> np.ndarray:
    """``number`` places at least ``Q`` apart from each other, where ``times`` is small and, if equal, close to ``own`` ones."""
    after = np.searchsorted(own, np.arange(len(times))).clip(max=len(own) - 1)
    far = np.minimum(np.abs(own[after] - np.arange(len(times))), np.abs(own[after - 1] - np.arange(len(times))))
    rows = -(-len(times) // Q)
    tiles = np.concatenate([(times << 20) + far.clip(max=(1 << 20) - 1), np.full(rows * Q - len(times), 1 << 54)]).reshape(rows, Q)
    order = tiles.argsort(0, kind="stable")[:number]
    first = int(np.take_along_axis(tiles, order, 0).sum(0).argmin())
    return order[:, first] * Q + first


class Items:
    """Benchmark items with an index of the q-grams that few of them have.

    An item's own q-grams are those of at most ``FEW_ITEMS`` items or, if it has none, its rarest.
    Where edits may hit all of them, ``common`` has others, one of which then stays whole.
    Items too short for the bound to allow an edit have to occur as they are, and those
    shorter than a q-gram have to be the whole text.
    """

    def __init__(self, ids: list[int], texts: list[str], edit_share: float) -> None:
        same = defaultdict(list)
        for i, text in zip(ids, texts):
            same[level(text)].append(i)
        same.pop("", None)
        self.short = {text: own for text, own in same.items() if len(text) < Q}
        self.texts = [text for text in same if len(text) >= Q]
        self.ids = [same[text] for text in self.texts]
        self.points = [code_points(t) for t in self.texts]
        self.grams = [qgrams(p) for p in self.points]
        self.lengths = lengths = np.array([len(p) for p in self.points], int)
        self.longest = int(lengths.max(initial=0))
        self.limits = np.maximum(np.minimum(edit_share * lengths, (lengths - Q) // Q - 1).astype(int), 0)
        self.needed = np.maximum(lengths + 1 - Q * (self.limits + 1), 1)
        held, times = np.unique(np.concatenate([*(np.unique(g) for g in self.grams), np.empty(0, np.uint32)]), return_counts=True)
        found_in = [times[np.searchsorted(held, g)] for g in self.grams]
        own = [np.flatnonzero(n <= max(FEW_ITEMS, n.min())) for n in found_in]
        needed_own = self.needed - (lengths - Q + 1) + np.array([len(o) for o in own], int)
        self.needed_own = np.maximum(needed_own, 1)
        self.own = Places(self.grams, own)
        self.common = Places(self.grams, [np.setdiff1d(apart(n, o, limit + 1), o) if few < 1 else o[:0]
                                          for n, o, limit, few in zip(found_in, own, self.limits.tolist(), needed_own.tolist())])
        self.letters = np.concatenate([*self.points, np.empty(0, np.uint32)])
        self.bytes = _bytes(self.letters)
        self.starts = np.cumsum(lengths) - lengths

    def bands(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Text, item and diagonal band (rows) wherever enough of an item's own q-grams fall into one band."""
        # One number per text, item and diagonal band; a band is as wide as the edits allowed plus one.
        most = int(np.diff(bounds).max(initial=0)) + self.longest
        span = 2 * most + 3
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for at, text, item, place in self.own.entries(*self.own.hits(grams, bounds), _ENTRIES):
            band = (at - bounds[text] - place) // (self.limits[item] + 1)
            found, times_found = np.unique((text * len(self.texts) + item) * span + band + most, return_counts=True)
            keys, which_key = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(which_key, np.concatenate([counts, times_found])).astype(np.int64)
        # Counted are two neighbouring bands at a time, as an alignment may lie across their border.
        following = np.searchsorted(keys, keys + 1).clip(max=max(len(keys) - 1, 0))
        both = counts + np.where(keys[following] == keys + 1, counts[following], 0) if len(keys) else counts
        item = keys // span % max(len(self.texts), 1)
        keys, item = (x[both >= self.needed_own[item]] for x in (keys, item))
        return np.stack([keys // span // max(len(self.texts), 1), item, keys % span - most])

    def common_bands(self, points: np.ndarray, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Text, item and diagonal band (rows) wherever an item may occur around one of its common q-grams."""
        at, which, text = self.common.hits(grams, bounds)
        found, codes = [np.empty((3, 0), np.int64)], _bytes(points)
        if len(at):
            # Where a text repeats all that an item could cover, the first place tells enough.
            reach = self.longest + int(self.limits.max())
            left, right = np.minimum(at - bounds[text], reach), np.minimum(bounds[text + 1] - at, reach)
            around = sums_of_runs(mix(points), at - left, at + right).view(np.int64)
            first = np.sort(np.unique(np.stack([text, left, right, around]), axis=1, return_index=True)[1])
            at, which, text = at[first], which[first], text[first]
        for at, text, item, place in self.common.entries(at, which, text, _CELLS // (2 * int(self.limits.max(initial=0)) + 1) + 1):
            # Of an item's q-grams on one diagonal, the last is enough.
            order = np.lexsort((place, at - place, item, text))
            at, text, item, place = at[order], text[order], item[order], place[order]
            last = np.ones(len(at), bool)
            last[:-1] = (np.diff(at - place) != 0) | (np.diff(item) != 0) | (np.diff(text) != 0)
            at, text, item, place = at[last], text[last], item[last], place[last]
            near = self.starts[item] + place
            least = fewest_onward(self.bytes, codes, near + Q, self.lengths[item] - place - Q, at + Q, 1)
            near = np.flatnonzero(least <= self.limits[item])
            least = least[near] + fewest_onward(self.bytes, codes, self.starts[item[near]] + place[near] - 1, place[near], at[near] - 1, -1)
            near = near[least <= self.limits[item[near]]]
            at, text, item, place = at[near], text[near], item[near], place[near]
            starts, limits = self.starts[item] + place, self.limits[item]
            after = edits_onward(self.letters, points, starts + Q, self.lengths[item] - place - Q, at + Q, limits, 1)
            near = np.flatnonzero(after <= limits)
            before = edits_onward(self.letters, points, starts[near] - 1, place[near], at[near] - 1, limits[near] - after[near], -1)
            near = near[before + after[near] <= limits[near]]
            found.append(np.stack([text[near], item[near], (at[near] - bounds[text[near]] - place[near]) // (limits[near] + 1)]))
        return np.unique(np.concatenate(found, axis=1), axis=1)

    def search(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """Edits by text and item id, for every item found in the levelled texts."""
        found: dict[tuple[int, int], int] = {(t, i): 0 for t, text in enumerate(texts) for i in self.short.get(text, ())}
        points = code_points("".join(texts))
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        grams = qgrams(points)
        best: dict[tuple[int, int], int] = {}
        for t, i, b in np.concatenate([self.bands(grams, bounds), self.common_bands(points, grams, bounds)], axis=1).T.tolist():
            if best.get((t, i), 1):
                limit, item = int(self.limits[i]), self.points[i]
                low = b * (limit + 1) - limit
                high = low + 4 * limit + 1
                if self.texts[i] in texts[t][max(0, low):high + len(item)]:
                    best[t, i] = 0
                elif limit and shared_in_band(self.grams[i], grams[bounds[t]:max(bounds[t], bounds[t + 1] - Q + 1)], low, high) >= self.needed[i]:
                    cost = edits(item, points[bounds[t]:bounds[t + 1]], limit, low, high)
                    if cost <= limit:
                        best[t, i] = min(cost, best.get((t, i), cost))
        return found | {(t, item_id): cost for (t, i), cost in best.items() for item_id in self.ids[i]}


def _item_blocks(benchmark: DataFrame, edit_share: float, index_bytes: int) -> Iterator[Items]:
    """The benchmark in blocks of about ``index_bytes`` of text, each small enough to send to every task."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // index_bytes + 1
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        if rows:
            yield Items([r[0] for r in rows], [r[1] for r in rows], edit_share)


def _search_batch(items: Items, column: pa.Array) -> dict[tuple[int, int], int]:
    """Edits by row and item id. Texts are searched together up to a bounded size, longer ones in overlapping parts."""
    found: dict[tuple[int, int], int] = {}
    rows, texts, size = [], [], 0

    def search() -> None:
        for (t, item), cost in items.search(texts).items():
            found[rows[t], item] = min(cost, found.get((rows[t], item), cost))

    for row, text in enumerate(column):
        text = level(text.as_py() or "")
        for at in range(0, max(len(text), 1), BLOCK_CHARS):
            part = text[at:at + BLOCK_CHARS + 2 * items.longest]
            if texts and size + len(part) > BLOCK_CHARS:
                search()
                rows, texts, size = [], [], 0
            rows.append(row)
            texts.append(part)
            size += len(part)
    if texts:
        search()
    return found


def find(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Every benchmark item that occurs whole in a document: doc_id, item_id and the edits between them.

    Case and white space don't count; up to a share of ``edit_share`` of an item's characters
    may be changed, missing or added. Items under 24 characters have to occur as they are, and those under 8 have to be the whole document. ``benchmark`` has ``item_id``
    and ``text``; items without an id or text are left out. Null and empty documents hold no item.
    """
    schema = "doc_id long, item_id long, edits long"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(benchmark, edit_share, index_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_pylist()
                rows = [(ids[t], i, cost) for (t, i), cost in _search_batch(shared.value, batch["text"]).items()]
                if rows:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "item_id", "edits"])

        found = found.union(docs.mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay, null texts too."""
    for items in _item_blocks(benchmark, edit_share, index_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[t for t, _ in _search_batch(shared.value, batch["text"])]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
