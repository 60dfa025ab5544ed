"""Quality rules over text measures, run as a cascade that asks the most telling rule per unit of cost first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.words import WORDS, Words, per_text, word_blocks

SAMPLE_ROWS = 400

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = _LETTER[192:] = True  # every non-ASCII character has one lead byte
_IN_WORD = (WORDS > 0) & ~((np.arange(256) & 0xC0) == 0x80)


class Texts:
    """Some texts of a block with their words and measures; ``pick`` narrows them down."""

    def __init__(self, words: Words, bounds: np.ndarray, rows: np.ndarray | None = None) -> None:
        self.words, self.bounds = words, bounds
        self.rows = np.arange(len(bounds) - 1) if rows is None else rows

    def pick(self, keep: np.ndarray) -> Texts:
        return Texts(self.words, self.bounds, self.rows[keep])

    def share(self, table: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Bytes in ``table`` per byte in ``of``, for each text picked."""
        out = np.zeros((2, len(self.rows)))
        for i, row in enumerate(self.rows):
            counts = np.bincount(self.words.data[self.bounds[row]:self.bounds[row + 1]], minlength=256)
            out[:, i] = counts[table].sum(), counts[of].sum()
        return out[0] / np.maximum(out[1], 1)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word, and those equal to an earlier one, for each text picked."""
        found = [_line_counts(self.words.data[self.bounds[r]:self.bounds[r + 1]].tobytes()) for r in self.rows]
        return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\r\v\f")]
    return len(lines), len(lines) - len(set(lines))


def many_symbols(texts: Texts) -> np.ndarray:
    """More than one mark-up or filler sign per ten words."""
    counts = texts.words.counts[texts.rows]
    symbols = np.array([_SYMBOL[texts.words.data[texts.bounds[r]:texts.bounds[r + 1]]].sum() for r in texts.rows], np.int64)
    return 10 * symbols > counts


def mostly_capitals(texts: Texts) -> np.ndarray:
    """More than half of the letters are capitals."""
    return texts.share(_UPPER, _LETTER) > 0.5


def few_letters(texts: Texts) -> np.ndarray:
    """Under half of the characters in words are letters."""
    return texts.share(_LETTER, _IN_WORD) < 0.5


def repeated_lines(texts: Texts) -> np.ndarray:
    """More than half of the lines repeat an earlier line."""
    lines, repeats = texts.lines()
    return 2 * repeats > lines


def stuttered_words(texts: Texts) -> np.ndarray:
    """More than three in ten words equal the word before."""
    bounds, hashes = texts.words.bounds, texts.words.hashes
    own = [hashes[bounds[r]:bounds[r + 1]] for r in texts.rows]
    again = np.array([(h[1:] == h[:-1]).sum() for h in own], np.int64)
    return 10 * again > 3 * texts.words.counts[texts.rows]


def odd_word_lengths(texts: Texts) -> np.ndarray:
    """Words have under 2 or over 20 characters on average."""
    words = texts.words
    chars = np.array([_IN_WORD[words.data[texts.bounds[r]:texts.bounds[r + 1]]].sum() for r in texts.rows], float)
    mean = chars / np.maximum(words.counts[texts.rows], 1)
    return (mean < 2) | (mean > 20)


RULES: tuple[Callable[[Texts], np.ndarray], ...] = (
    many_symbols, mostly_capitals, few_letters, repeated_lines, stuttered_words, odd_word_lengths)


def cascade(texts: Texts, rules: tuple[Callable[[Texts], np.ndarray], ...]) -> np.ndarray:
    """Rows of the texts that pass every rule; a text is shown no further rule once one rejects it."""
    for rule in rules:
        if len(texts.rows):
            texts = texts.pick(~rule(texts))
    return texts.rows


def order_rules(docs: DataFrame, rules: tuple[Callable[[Texts], np.ndarray], ...] = RULES,
                sample_rows: int = SAMPLE_ROWS) -> tuple[Callable[[Texts], np.ndarray], ...]:
    """The rules by rejected texts per second, most first, as measured on at most ``sample_rows`` texts.

    The order changes how long a cascade takes, never its verdicts.
    """
    sample = docs.select(F.col("text").cast("string")).dropna().limit(sample_rows).toArrow()["text"].combine_chunks()
    gain = dict.fromkeys(rules, 0.0)
    for rule in rules:
        began, rejected = time.perf_counter(), 0
        for _, _, words, bounds in _text_blocks(sample):
            rejected += int(rule(Texts(words, bounds)).sum())
        gain[rule] = rejected / max(time.perf_counter() - began, 1e-9)
    return tuple(sorted(rules, key=lambda rule: -gain[rule]))


def _text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, Words, np.ndarray]]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    at = np.concatenate([[0], np.cumsum(pc.binary_length(column.cast(pa.large_string()).fill_null("")).to_numpy())])
    for row, end, words in word_blocks(column):
        yield row, end, words, at[row:end + 1] - at[row]


def repeated_window_words(words: Words, size: int = 5) -> np.ndarray:
    """For each text, its words inside windows of ``size`` words that occur more than once in it."""
    firsts, text = words.windows(size)
    keys = words.window_hashes(firsts, size) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    change = np.zeros(len(words.starts) + size + 1, np.int64)
    np.add.at(change, firsts[repeated], 1)
    np.add.at(change, firsts[repeated] + size, -1)
    return per_text(np.cumsum(change)[:len(words.starts)] > 0, words.bounds)


def judge(docs: DataFrame, rules: tuple[Callable[[Texts], np.ndarray], ...]) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Reads ``doc_id`` and ``text``; a null text has no words. Returns doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under ten words, or over
    a fifth of them in repeated five-word windows) and kept: passed that and every rule.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words, bounds in _text_blocks(batch["text"]):
                texts, counts = Texts(words, bounds), words.counts
                repeats = repeated_window_words(words)
                failed = (counts < 10) | (100 * repeats > 20 * counts)
                columns = [counts, per_text(_IN_WORD[words.data], bounds), per_text(_SYMBOL[words.data], bounds),
                           texts.lines()[1], repeats]
                kept = np.zeros(len(counts), bool)
                kept[cascade(texts.pick(~failed), rules)] = True
                yield pa.record_batch([batch["doc_id"].slice(row, end - row), *(pa.array(c, pa.int64()) for c in columns),
                                       pa.array(failed), pa.array(kept)], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names[1:6]) + ", base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judged, schema)
