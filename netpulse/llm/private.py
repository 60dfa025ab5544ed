"""Personal data in texts: fixed patterns, and secrets found by labelers that vote.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed
patterns. Secrets have no single pattern, nor do card numbers written next to other
numbers: several weak labelers (shapes, a gazetteer of issuers, the words around) vote on
each long code-like string, expectation-maximisation estimates from the votes alone how
reliable each labeler is, and the resulting labels train a span classifier.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
BUCKETS = 1 << 12

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NOT_EMAIL = re.compile(r"[^A-Za-z0-9._%+@-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")  # a match always takes whole runs of digits
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_CODE = re.compile(r"[A-Za-z0-9_+/-]{16,}")
_SHAPES = re.compile(r"[0-9A-Fa-f]{32,}|(AKIA|ASIA)[0-9A-Z]{16}|gh[opsu]_\w{30,}|xox[abp]-[\w-]+|eyJ[\w-]+|sk[_-]\w{20,}")
# The gazetteer: how services begin their tokens, how card numbers of each issuer begin, and words of titles and addresses.
_TOKEN_ISSUERS = ("AKIA", "ASIA", "AIza", "SG.", "eyJ", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_", "glpat-", "hf_", "npm_", "pypi-", "sk-", "sk_", "pk_", "rk_",
                  "xoxa-", "xoxb-", "xoxp-", "ya29")
_CARD_ISSUERS = ("2", "34", "35", "36", "37", "38", "4", "50", "51", "52", "53", "54", "55", "6")
_TITLE_WORDS = frozenset("a an and at by com for from html how in index is net new of on or org page the to what why with www".split())
# Names that introduce a secret, and names that introduce a harmless number or reference.
_SECRET_NAMES = re.compile(r"\b(token|secret|password|passwd|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|auth|bearer|credential)s?\W*$", re.I)
_PLAIN_NAMES = re.compile(r"\b(version|isbn|issn|doi|commit|sha|md5|checksum|page|figure|www|https?)\W*$", re.I)


def _luhn(digits: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (sum(map(int, digits[-1::-2])) + sum(double[int(d)] for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """E-mail, IP, card and phone spans as (kind, start, end), by kind and then start."""
    found, at = [], text.find("@")
    while at >= 0:
        start = at
        while start and not _NOT_EMAIL.match(text, start - 1):
            start -= 1
        stop = _NOT_EMAIL.search(text, at)
        end = stop.start() if stop else len(text)
        found += [("email", *m.span()) for m in _EMAIL.finditer(text, start, end)]
        at = text.find("@", end)
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def code_strings(text: str, taken: list[tuple[str, int, int]]) -> Iterator[re.Match]:
    """Long strings of code characters with a digit that touch no span already found."""
    if _DIGIT.search(text):
        spans, i, reach = sorted((start, end) for _, start, end in taken), 0, 0
        for m in _CODE.finditer(text):
            while i < len(spans) and spans[i][0] < m.end():
                reach = max(reach, spans[i][1])
                i += 1
            if reach <= m.start() and _DIGIT.search(m[0]):
                yield m


def _card(code: str) -> bool:
    return 16 <= len(code) <= 19 and code.isdigit() and _luhn(code)


def votes(text: str, m: re.Match) -> tuple[int, ...]:
    """What each labeler says: 1 for a secret, -1 for none, 0 for no opinion."""
    before, code = text[max(0, m.start() - 24):m.start()], m[0]
    named = 1 if _SECRET_NAMES.search(before) else -1 if _PLAIN_NAMES.search(before) else 0
    if code.isdigit():
        return 1 if _card(code) else -1, 1 if len(code) < 20 and code.startswith(_CARD_ISSUERS) else -1, named, 0, 0
    shape = 1 if _SHAPES.fullmatch(code) else 0
    issuer = 1 if code.startswith(_TOKEN_ISSUERS) else -1 if _TITLE_WORDS & set(re.split(r"[_/+-]+", code.lower())) else 0
    context = 1 if re.search(r"[=:]\s*[\"']?$", before) else -1
    switches = len(re.findall(r"[0-9]+", code)) * 2
    return shape, issuer, named, context, 1 if 5 * switches >= len(code) else -1


def features(text: str, m: re.Match) -> list[int]:
    """Hashed traits of a span that the classifier uses."""
    code, before = m[0], text[max(0, m.start() - 16):m.start()]
    digits = len(re.sub("[^0-9]+", "", code))
    kinds = "".join(k for k, r in (("u", "[A-Z]"), ("l", "[a-z]"), ("s", "[_+/-]")) if re.search(r, code))
    traits = [f"length {min(len(code), 64) // 8}", f"digits {10 * digits // len(code)}", f"kinds {kinds}", f"card {_card(code)}",
              f"before {before[-1:]}", f"word {(re.findall(r'[^\W\d_]+', before) or [''])[-1].lower()}"]
    return [int.from_bytes(t.encode()[:64], "little") % 4093 % BUCKETS for t in traits]


@dataclass
class SpanModel:
    """Log odds of a secret: at first, and what each hashed trait adds."""

    start: float = -np.inf
    traits: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))

    def accepts(self, text: str, m: re.Match) -> bool:
        return self.start + sum(self.traits[f] for f in features(text, m)) > 0


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a string is a secret, for each pattern of votes, by expectation-maximisation.

    Labelers are taken to err independently; the start is their plain majority.
    """
    chance = 1 / (1 + np.exp(-2.0 * patterns.sum(1)))
    options = np.array([-1, 0, 1])
    said = patterns[:, :, None] == options
    for _ in range(rounds):
        likely = []
        for weight in (counts * (1 - chance), counts * chance):
            votes_cast = np.einsum("p,plv->lv", weight, said) + 0.1
            rates = votes_cast / votes_cast.sum(1, keepdims=True)
            likely.append(np.log(weight.sum() + 0.1) + np.einsum("plv,lv->p", said, np.log(rates)))
        chance = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -50, 50)))
    return chance


def fit(docs: DataFrame) -> SpanModel:
    """Train the span classifier on all texts, without labels.

    Only counts per vote pattern and hashed trait leave the tasks, a number that does not
    grow with the texts. Without any candidate string the model accepts none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in filter(None, batch["text"].to_pylist()):
                for m in code_strings(text, pattern_spans(text)):
                    key = "".join(["number " if m[0].isdigit() else "token ", *("-0+"[v + 1] for v in votes(text, m))])
                    seen[key, -1] += 1
                    seen.update((key, f) for f in features(text, m))
        yield pa.record_batch([pa.array([k for k, _ in seen], pa.string()), pa.array([f for _, f in seen], pa.int64()),
                               pa.array(list(seen.values()), pa.int64())], ["pattern", "trait", "n"])

    rows = (docs.select(F.col("text").cast("string")).mapInArrow(count, "pattern string, trait long, n long")
            .groupBy("pattern", "trait").agg(F.sum("n").alias("n")).toPandas())
    if rows.empty:
        return SpanModel()
    chances: dict[str, float] = {}
    for kind in ("number ", "token "):  # labelers are right about one more often than about the other
        own = rows[(rows["trait"] < 0) & rows["pattern"].str.startswith(kind)].sort_values("pattern")
        if len(own):
            patterns = np.array([["-0+".index(c) - 1 for c in name.removeprefix(kind)] for name in own["pattern"]])
            chances |= dict(zip(own["pattern"], reliabilities(patterns, own["n"].to_numpy(float))))
    secret = rows["pattern"].map(chances).to_numpy(float)
    n, trait = rows["n"].to_numpy(float), rows["trait"].to_numpy(int)
    whole = trait < 0
    yes, no = (n * secret)[whole].sum() + 0.5, (n * (1 - secret))[whole].sum() + 0.5
    with_yes, with_no = (np.bincount(trait[~whole], (n * w)[~whole], BUCKETS) for w in (secret, 1 - secret))
    return SpanModel(float(np.log(yes / no)), np.log((with_yes + 0.5) / (yes + 1)) - np.log((with_no + 0.5) / (no + 1)))


def all_spans(text: str, model: SpanModel) -> list[tuple[str, int, int]]:
    found = pattern_spans(text)
    return found + [("secret", *m.span()) for m in code_strings(text, found) if model.accepts(text, m)]


def find(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans of personal data in every text.

    Reads ``doc_id`` and ``text``; returns doc_id and ``spans``, an array of kind, start and end
    (in characters, end exclusive) by kind and then start. A null or empty text has none.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t or "", model)] for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(found, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first and longest counts."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; other columns, null texts and clean texts stay as they are."""
    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and mask(t, all_spans(t, model)) for t in batch["text"].to_pylist()]
            i = batch.schema.get_field_index("text")
            yield batch.set_column(i, batch.schema.field(i), pa.array(texts, batch.schema.field(i).type))

    return docs.mapInArrow(redacted, docs.schema)
