"""Documents as token pieces, packed into fixed-length training sequences.

Placement follows the sum-of-squares rule: a piece goes where the sum of the
squared numbers of open sequences per remaining gap becomes smallest, which
keeps a mix of gaps open and so leaves little room unused.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from netpulse.llm.words import BLOCK_BYTES, WORDS, blocks, run_hashes, string_bytes
from netpulse.session import run_dir

END_OF_DOCUMENT = 1
SEPARATOR = "<|startoftext|>"
PIECES_PER_TASK = 20_000
_SLOTS = 21  # bits of a slot number in the table of known units
_CACHED_IDS = 1 << 24

# Bytes by kind: white space, ASCII letters and digits, other ASCII signs, and those that stay with what is next to them.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[WORDS == 0] = 0
_KINDS[:128][(WORDS[:128] > 0)] = 2
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KINDS[39] = 3


class UnitTokens:
    """Token ids of texts, put together from the remembered ids of their units.

    For tokenizers that lower-case, drop white space and split contractions, runs of letters
    and runs of signs. Units end at white space and between an ASCII letter or digit and an
    ASCII sign other than an apostrophe, where such a tokenizer always splits, so a text's
    ids are its units' ids in a row. Units are known by a 64-bit hash without regard to case.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(1 << _SLOTS, np.uint64)
        self.firsts, self.counts = np.zeros(1 << _SLOTS, np.int32), np.zeros(1 << _SLOTS, np.int32)
        self.ids, self.used = np.empty(1 << 20, "<u4"), 0

    def learn(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the units' ids start in ``ids``, and their numbers."""
        ends, parts = [], []
        groups = [units[i:i + 200] for i in range(0, len(units), 200)]
        for coded in self.tokenizer.encode_batch_fast([SEPARATOR.join(g) + SEPARATOR for g in groups], add_special_tokens=False):
            ids = np.array(coded.ids, "<u4")
            ends.append(np.flatnonzero(ids == self.separator))
            parts.append(ids)
        sizes = np.concatenate([np.diff(e, prepend=-1) for e in ends])  # each with its separator
        new = np.concatenate(parts)
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.empty(max(len(self.ids), len(new)), "<u4")])
        self.ids[self.used:self.used + len(new)] = new
        firsts = self.used + np.cumsum(sizes) - sizes
        self.used += len(new)
        return firsts, sizes - 1

    def block(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Ids of each text ``data[bounds[i]:bounds[i + 1]]``."""
        if self.used > _CACHED_IDS:
            self.forget()
        kind = _KINDS[data]
        inside = kind > 0
        cut = np.ones(len(data) + 1, bool)  # whether a unit may start or end before a byte
        cut[1:-1] = (inside[1:] != inside[:-1]) | (kind[1:] ^ kind[:-1] == 3) & (kind[1:] != 3) & (kind[:-1] != 3)
        cut[bounds] = True
        starts, ends = np.flatnonzero(cut[:-1] & inside), np.flatnonzero(cut[1:] & inside) + 1
        hashes = run_hashes(data, starts, ends, lower=True)
        slots = (hashes >> np.uint64(64 - _SLOTS)).astype(np.int64)
        firsts, counts = self.firsts[slots].astype(np.int64), self.counts[slots].astype(np.int64)
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missing):
            _, new, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new, raw = missing[new], data.tobytes()
            first, count = self.learn([raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            firsts[missing], counts[missing] = first[which], count[which]
            self.hashes[slots[new]], self.firsts[slots[new]], self.counts[slots[new]] = hashes[new], first, count
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(firsts - total[:-1], counts)]
        return np.split(ids, total[np.searchsorted(starts, bounds[1:-1])])

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of a string column, as unsigned 32-bit numbers; a null text has none."""
        data, bounds = string_bytes(column)
        for row, end in blocks(bounds):
            part, own = data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
            if end - row == 1 and len(part) > 2 * BLOCK_BYTES:  # a long text in pieces that end at white space
                blanks, edges = np.flatnonzero(WORDS[part] == 0), [0]
                while edges[-1] < len(part):
                    following = np.searchsorted(blanks, edges[-1] + BLOCK_BYTES)
                    edges.append(int(blanks[following]) if following < len(blanks) else len(part))
                coded = [np.concatenate([self.block(part[a:b], np.array([0, b - a]))[0] for a, b in zip(edges[:-1], edges[1:])])]
            else:
                coded = self.block(part, own)
            marks = np.flatnonzero((part[:-1] == 60) & (part[1:] == 124))  # "<|", with which special tokens start
            for i in np.unique(np.searchsorted(own, marks, "right") - 1).tolist():
                text = part[own[i]:own[i + 1]].tobytes().decode()
                if any(s in text for s in self.special):
                    coded[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            yield from coded


@cache
def tokens(path: str) -> UnitTokens:
    """The tokenizer at ``path``, with what it has learnt, for the life of a worker process."""
    return UnitTokens(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids, closed by an end id, cut into pieces of at most ``capacity``.

    Reads ``doc_id`` and ``text``; a null or empty text gives one piece with the end id
    alone, and repeated rows give repeated pieces. Returns doc_id, piece (from 0), start
    (ids before the piece), length, ids_crc32 and, on request, the piece's ids as
    little-endian unsigned 32-bit numbers in ``ids`` and a number of its own in ``piece_id``,
    which is stable once the pieces are written. Every executor needs the tokenizer's file at
    ``tokenizer_path``.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", piece_id long, ids binary" * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][:7 if with_ids else 5]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "piece_id", "ids"][:len(types)]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        made, out = TaskContext.get().partitionId() << 40, []

        def result() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokens(tokenizer_path).encode(batch["text"])):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4", copy=False)
                for k, at in enumerate(range(0, len(ids), capacity)):
                    piece = ids[at:at + capacity]
                    out.append((doc_id, k, at, len(piece), zlib.crc32(piece), made, piece.tobytes() if with_ids else None)[:len(types)])
                    made += 1
                    if len(out) == 1000:
                        yield result()
                        out.clear()
        if out:
            yield result()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, schema)


def expected_pieces(docs: DataFrame, capacity: int) -> int:
    """About how many pieces the documents give, judged by the size of their texts."""
    number, size = docs.agg(F.count("*"), F.sum(F.octet_length(F.col("text").cast("string")))).first()
    return number + (size or 0) // (4 * capacity)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, in the order given, by the sum-of-squares rule.

    Among equally good places the smallest gap wins. Once all that is left would fit into
    the room of the open sequences, a mix of gaps is of no more use: pieces then go to the
    smallest gap that holds them, which saves the last few sequences.
    """
    open_with = np.zeros(capacity + 1, np.int64)  # open sequences per remaining gap; full and new ones don't count
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, room, left = 0, 0, int(lengths.sum())
    for i, length in enumerate(lengths.tolist()):
        gaps = open_with[length:capacity]
        gap = capacity
        if left <= room:
            fitting = int((gaps > 0).argmax()) if len(gaps) else 0
            gap = fitting + length if len(gaps) and gaps[fitting] else capacity
        elif len(gaps):
            # Gap g becomes g - length: n[g] falls by one and n[g - length], unless full, rises by one.
            change = 2 * (open_with[:len(gaps)] - gaps) + 2
            change[0] -= 1
            change[gaps == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] <= 2 * open_with[capacity - length] + 1:
                gap = best + length
        if gap < capacity:
            sequence = by_gap[gap].pop()
            open_with[gap] -= 1
        else:
            sequence, made, room = made, made + 1, room + capacity
        sequences[i], offsets[i] = sequence, capacity - gap
        room, left = room - length, left - length
        if gap > length:
            by_gap[gap - length].append(sequence)
            open_with[gap - length] += 1
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = PIECES_PER_TASK, expected: int | None = None) -> DataFrame:
    """Give every piece a place in a sequence of ``capacity`` tokens: ``sequence_id`` and ``offset``.

    Reads doc_id, piece and length (1 to ``capacity``); other columns pass through, so leave
    out large ones. Pieces are dealt at random to tasks of about ``pieces_per_task``, which
    pack independently; ``expected`` is their number, counted if not given. Places in a
    sequence are gapless.
    """
    if expected is None:
        expected = pieces.count()
    tasks = max(1, round(expected / pieces_per_task))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        lengths = rows["length"].to_numpy()
        order = np.lexsort((rows["piece"].to_numpy(), rows["doc_id"].to_numpy(), -lengths))
        sequences, offsets = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        sequences[order], offsets[order] = place(lengths[order], capacity)
        sequences += TaskContext.get().partitionId() << 40
        rows = rows.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))
        yield from rows.to_batches(max_chunksize=4096)

    return pieces.repartition(tasks, F.xxhash64("doc_id", "piece", F.lit("pack"))).mapInArrow(packed, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """All documents as token pieces with their ids and their places in sequences of ``capacity`` tokens.

    The pieces are written to the shared work folder. Only their lengths go through the
    packing tasks; the ids are joined to their places afterwards.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer_path, capacity, with_ids=True).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    places = pack(pieces.select("doc_id", "piece", "length", "piece_id"), capacity).select("piece_id", "sequence_id", "offset")
    return pieces.join(places, "piece_id").drop("piece_id")
