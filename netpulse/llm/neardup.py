"""Near-duplicate documents: all pairs whose word shingles reach a Jaccard similarity, as connected groups.

Each text is a set of shingle hashes. A parity sketch deals the hashes over parts and
keeps the XOR of each part, so two sketches differ in at most as many parts as the
sets have differing members. With one part more than the similarity allows to differ,
linked texts agree in some part: texts meet where a part agrees, per band of set sizes,
and are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.words import mix, with_ids, word_blocks
from netpulse.session import work_dir

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_ROWS = 4096
_SKETCH_WORDS = 16


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """By ranges of rows: each text's distinct shingle hashes in rising order, one text after another, and their bounds.

    The case of A-Z doesn't count. A text with fewer than ``size`` words has its whole word
    sequence as one shingle; one without words has none.
    """
    for row, end, words in word_blocks(column, lower=True):
        firsts, text = words.windows(size)
        short = np.flatnonzero((words.counts > 0) & (words.counts < size))
        hashes = words.window_hashes(firsts, size)
        if len(short):
            whole = np.array([words.window_hashes(words.bounds[i:i + 1], int(words.counts[i]))[0] for i in short])
            hashes, text = np.concatenate([hashes, mix(whole + words.counts[short].astype(np.uint64))]), np.concatenate([text, short])
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield row, end, hashes[fresh], np.searchsorted(text[fresh], np.arange(end - row + 1))


class Bands:
    """Bands of set sizes, each with the number of sketch parts its pairs need; a pair belongs to the smaller set's band."""

    def __init__(self, percent: int) -> None:
        self.percent, edges = percent, [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, edges[-1] * 13 // 10))
        self.edges = np.array(edges)
        differing = (self.edges[1:] - 1) * (100 - percent) // percent  # most that a linked pair of the band differs in
        self.spare = np.where(differing < 8, 0, differing // 32 + 1)  # parts that may be empty in both
        self.parts = differing + 1 + self.spare

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, "right") - 1

    def signatures(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of the sets' sketch parts, and the set of each, for every band where a set may have a partner."""
        sizes = np.diff(bounds)
        top, low = self.of(sizes), self.of(np.maximum(-(-sizes * self.percent // 100), 1))
        out, owners = [], []
        for down in range(int((top - low).max(initial=0)) + 1):
            rows = np.flatnonzero((sizes > 0) & (top - down >= low))
            if not len(rows):
                continue
            band, own = top[rows] - down, sizes[rows]
            parts, spare = self.parts[band], self.spare[band]
            owner = np.repeat(np.arange(len(rows)), own)
            at = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + np.repeat(bounds[:-1][rows], own)
            members = hashes[at]
            part = ((members >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            # Hashes rise within a set, so those of one part stand together.
            cuts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
            parity = np.bitwise_xor.reduceat(mix(members), cuts)
            salt = mix((band[owner[cuts]] << 40 | part[cuts]).astype(np.uint64) + np.uint64(1))
            out.append(mix(parity ^ salt))
            owners.append(rows[owner[cuts]])
            # Two sets may agree in empty parts alone only if both have more of them than are spare.
            full = np.bincount(owner[cuts], minlength=len(rows))
            for i in np.flatnonzero(parts - full > spare).tolist():
                empty = np.setdiff1d(np.arange(parts[i]), part[owner == i])[spare[i]:]
                out.append(mix((band[i] << 40 | empty).astype(np.uint64) ^ np.uint64(0x5555555555555555)))
                owners.append(np.full(len(empty), rows[i]))
        return np.concatenate([*out, np.empty(0, np.uint64)]), np.concatenate([*owners, np.empty(0, np.int64)]).astype(np.int64)


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key from batches sorted by it; only one key's rows are held."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy() for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        if held and any(held[-1][k][-1].as_py() != batch[k][0].as_py() for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def connect(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label per set; sets joined by links share one, the place of the first of them.

    From each set reached, all sets not yet reached are compared at once.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sketches = None
    if len(sets) > 64:
        bits = np.zeros((len(sets), 64 * _SKETCH_WORDS), np.uint8)
        np.add.at(bits, (np.repeat(np.arange(len(sets)), sizes), values[codes].astype(np.int64) & (64 * _SKETCH_WORDS - 1)), 1)
        sketches = np.packbits(bits & 1, axis=1).view(np.uint64)
    labels, mark = np.full(len(sets), -1), np.zeros(len(values), bool)
    left = np.arange(len(sets))
    while len(left):
        first, left = left[0], left[1:]
        labels[first] = first
        reached = [first]
        while reached and len(left):
            at = reached.pop()
            both = sizes[left] + sizes[at]
            near = np.minimum(sizes[left], sizes[at]) * 100 >= np.maximum(sizes[left], sizes[at]) * percent
            if sketches is not None:
                differing = np.bitwise_count(sketches[left] ^ sketches[at]).sum(1, dtype=np.int64)
                near &= differing * (100 + percent) <= both * (100 - percent)
            candidates = left[near]
            if not len(candidates):
                continue
            own = codes[bounds[at]:bounds[at + 1]]
            mark[own] = True
            lengths = sizes[candidates]
            starts = np.cumsum(lengths) - lengths
            flat = np.arange(lengths.sum()) - np.repeat(starts - bounds[candidates], lengths)
            shared = np.add.reduceat(mark[codes[flat]], starts, dtype=np.int64)
            mark[own] = False
            linked = candidates[100 * shared >= percent * (lengths + sizes[at] - shared)]
            labels[linked] = first
            reached += linked.tolist()
            left = left[labels[left] < 0]
    return labels


def sketch(hashes: np.ndarray) -> bytes:
    """Parities of the hashes over a power of two of bits, at least one bit per hash."""
    bits = max(64, 1 << (len(hashes) - 1).bit_length()) if len(hashes) else 64
    return np.packbits((np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def may_link(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which sets have another one among them that their sizes and sketches allow a link with.

    Sketches of two lengths are compared by folding the longer one; sizes of linked sets
    are too close for more than one fold.
    """
    lengths = np.array([len(s) for s in sketches])
    found = np.zeros(len(sizes), bool)
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        bits = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), -1)
        double = np.flatnonzero(lengths == 2 * length)
        folded = np.frombuffer(b"".join(sketches[i] for i in double), np.uint64).reshape(len(double), 2, length // 8)
        others, all_bits = np.concatenate([own, double]), np.concatenate([bits, folded[:, 0] ^ folded[:, 1]])
        step = max(1, (1 << 20) // all_bits.size)
        for row in range(0, len(own), step):
            part = own[row:row + step]
            differing = np.bitwise_count(bits[row:row + step, None] ^ all_bits[None]).sum(2, dtype=np.int64)
            a, b = sizes[part][:, None], sizes[others][None]
            near = (differing * (100 + percent) <= (a + b) * (100 - percent)) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
            near &= part[:, None] != others[None]
            found[part] |= near.any(1)
            found[others] |= near.any(0)
    return found


def components(edges: DataFrame) -> DataFrame:
    """For every id in ``edges`` (a, b), the smallest id reachable from it: columns a and b, the latter the smallest.

    Alternates large-star and small-star steps, which shorten all paths to the smallest id
    in a logarithmic number of rounds. Each round's edges go to the checkpoint folder.
    """
    work_dir(edges.sparkSession)
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .filter("a != b").distinct().checkpoint())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges
        before = now


def _compared(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the documents of each (pivot, block): the smallest id linked to each, and whether its pivot is.

    ``members`` has doc_id and an array ``places`` of (pivot, block).
    """
    place = pa.struct([("pivot", pa.int64()), ("block", pa.int64())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, hashes, bounds in shingle_sets(batch["text"], size):
                places = batch["places"].slice(row, end - row)
                times = np.diff(places.offsets.to_numpy())
                flat = places.flatten().cast(place)
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                index = pa.array(np.repeat(np.arange(end - row), times))
                whole = pa.record_batch([flat.field("pivot"), flat.field("block"), batch["doc_id"].slice(row, end - row).take(index),
                                         sets.take(index)], ["pivot", "block", "doc_id", "shingles"])
                yield from (whole.slice(i, 1024) for i in range(0, whole.num_rows, 1024))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["pivot", "block"]):
            ids = group["doc_id"].to_numpy()
            labels = connect([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent)
            pivot = group["pivot"][0].as_py()
            stray = labels != labels[np.flatnonzero(ids == pivot)[0]] if (ids == pivot).any() else np.zeros(len(ids), bool)
            yield pa.record_batch([group["pivot"].combine_chunks(), group["doc_id"].combine_chunks(), pa.array(ids[labels]), pa.array(stray)],
                                  ["pivot", "doc_id", "root", "stray"])

    return (docs.join(members, "doc_id").select("doc_id", "text", "places")
            .mapInArrow(spread, "pivot long, block long, doc_id long, shingles binary")
            .repartition("pivot", "block").sortWithinPartitions("pivot", "block", "doc_id")
            .mapInArrow(compare, "pivot long, doc_id long, root long, stray boolean"))


def link(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Group documents by similarity: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Reads ``doc_id`` and ``text``. Two documents link when the shingles they share are at
    least ``percent`` in a hundred of those in either. Documents without words link with
    nothing, nor do those without an id, whose component_id is null. Rows that repeat a
    doc_id count as equal documents.

    Texts that share a sketch part meet under the smallest id among them, the pivot; whole
    sketches then tell which of them can have a link there, and only those send their shingles. Where
    over ``block_rows`` do, blocks are compared apart, each with the pivot; only documents
    that their block leaves apart from the pivot then go to all other blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bands = Bands(percent)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, hashes, bounds in shingle_sets(batch["text"], size):
                sums = []
                for values in (hashes, mix(hashes ^ np.uint64(0xABCDEF))):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
                    sums.append(pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)))
                sketches = [sketch(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch([batch["doc_id"].slice(row, end - row), pa.array(np.diff(bounds), pa.int64()), *sums,
                                       pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "x", "y", "sketch"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_ids(batches):
            ids = batch["doc_id"].to_numpy()
            for row, _, hashes, bounds in shingle_sets(batch["text"], size):
                signatures, owners = bands.signatures(hashes, bounds)
                yield pa.record_batch([pa.array(signatures.view(np.int64)), pa.array(ids[row + owners])], ["signature", "doc_id"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            signatures, ids = batch["signature"].to_numpy(), batch["doc_id"].to_numpy()
            fresh = np.concatenate([[signatures[0] != last], signatures[1:] != signatures[:-1]])
            at = np.maximum.accumulate(np.where(fresh, np.arange(len(ids)), -1))
            pivots = np.where(at < 0, pivot if pivot is not None else 0, ids[at])
            last, pivot = signatures[-1], pivots[-1]
            pairs = np.unique(np.stack([pivots, ids])[:, pivots < ids], axis=1)
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["pivot", "doc_id"])

    work_dir(docs.sparkSession)
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["pivot", "block"]):
            if group["blocks"][0].as_py() == 1:  # else partners may be in other blocks
                group = group.filter(pa.array(may_link(group["n_shingles"].to_numpy(), group["sketch"].to_pylist(), percent)))
            yield from group.select(["pivot", "doc_id", "block"]).to_batches()

    sets = docs.mapInArrow(digests, "doc_id long, n_shingles long, x long, y long, sketch binary").checkpoint()
    equal = (sets.filter("n_shingles > 0").groupBy("n_shingles", "x", "y")
             .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    copies = sets.drop("sketch").join(equal, ["n_shingles", "x", "y"]).filter("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    pairs = (docs.mapInArrow(signed, "signature long, doc_id long")
             .repartition("signature").sortWithinPartitions("signature", "doc_id")
             .mapInArrow(meet, "pivot long, doc_id long").distinct()
             .join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")).checkpoint()

    blocks = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    placed = pairs.join(blocks, "pivot").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    pivots = blocks.select("pivot", F.col("pivot").alias("doc_id"), "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))

    def by_document(places: DataFrame) -> DataFrame:
        return places.groupBy("doc_id").agg(F.collect_list(F.struct("pivot", "block")).alias("places"))

    columns = ["pivot", "doc_id", "block", "blocks"]
    likely = (placed.select(columns).union(pivots.select(columns)).join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
              .select(*columns, "n_shingles", "sketch").repartition("pivot", "block").sortWithinPartitions("pivot", "block", "doc_id")
              .mapInArrow(sift, "pivot long, doc_id long, block long"))
    found = [_compared(by_document(likely), docs, size, percent).checkpoint()]
    hot = blocks.filter("blocks > 1")
    strays = found[0].filter("stray").join(hot, "pivot").select("pivot", "doc_id", "blocks").distinct()
    parts = strays.groupBy("pivot").agg(F.ceil(F.count("*") / block_rows).alias("parts"))
    if not parts.isEmpty():
        # Block and part of the strays in one number; every block meets every part.
        own = (placed.join(parts, "pivot").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .select("pivot", "doc_id", (F.col("block") * F.col("parts") + F.col("part")).alias("block")))
        guests = (strays.join(parts, "pivot").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                  .select("pivot", "doc_id", (F.col("block") * F.col("parts") + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts"))).alias("block")))
        found.append(_compared(by_document(own.union(guests).distinct()), docs, size, percent))
    links = reduce(DataFrame.union, [f.select(F.col("doc_id").alias("a"), F.col("root").alias("b")) for f in found], copies)
    return (sets.select("doc_id", "n_shingles").join(components(links).toDF("doc_id", "component_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_first(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near-duplicates; all columns stay."""
    others = link(docs, size, percent).filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
