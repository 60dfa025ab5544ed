"""Main text of web pages by two passes of block rules.

The first pass decides blocks by their place on the page, their share of link text,
their share of function words and their length; on pages in a language without a list of
function words, by length and links alone. Short and middling blocks stay open;
the second pass gives them the label of the nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
a an and are as at be but by for from had has have he in is it not of on or that the their they this to was were which with you
als am auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie sind und von war werden wie zu
au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas pour que qui se sont sur un une vous
al como con del el ella ellos entre está fue las lo los más no o para pero por se sin sobre son su sus y
""".split())

BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section summary table tbody tfoot thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea svg math iframe object select button title".split())
ASIDE = frozenset("nav footer aside menu dialog".split())
# Words in class, id and role that mark reader comments, and other parts of a page beside its article.
COMMENT_NAMES = frozenset("comment comments disqus reply replies".split())
ASIDE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice
notices alert popup modal overlay newsletter subscribe signup login sidebar side widget related recommended footer foot menu nav navbar navigation
breadcrumb breadcrumbs pagination pager share sharing social toolbar masthead skip search complementary contentinfo""".split())
# Words that make a name such as "no-sidebar" or "notice-text" speak of something else.
QUALIFIERS = frozenset("no not non without with has".split())
BODY_NAMES = frozenset("article body content entry main page post story text".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}

SHORT, LONG = 70, 200
MANY_LINKS, SOME_WORDS, MANY_WORDS = 0.4, 0.2, 0.3

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """A run of text with no block tag inside; ``linked`` counts its characters in links, ``within`` the suspect element around it."""

    heading: bool
    aside: bool
    in_article: bool
    within: int = -1
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _named(names: list[str], marks: frozenset[str]) -> bool:
    """Whether a class name, or its first or last part, is among ``marks`` and nothing in it says otherwise."""
    for name in names:
        parts = re.split(r"[-_]+", name)
        if name in marks or not QUALIFIERS & set(parts) and (parts[-1] in marks or parts[0] in marks and parts[-1] not in BODY_NAMES):
            return True
    return False


@lru_cache(1 << 12)
def standing(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is beside the article for certain, and whether it looks so by its name or as a form."""
    given = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    names = f"{given.get('class', '')} {given.get('id', '')} {given.get('role', '')}".split()
    hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in "".join(given.get("style", "").split())
    if tag in ASIDE or tag == "header" and not in_article or hidden:
        return True, False
    if tag in ("html", "body", "main"):
        return False, False
    if _named(names, COMMENT_NAMES):
        return True, False
    return False, tag == "form" or tag != "article" and _named(names, ASIDE_NAMES)


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space levelled.

    An element that looks like an aside only by its name, or as a form, isn't one if it
    holds more than half of the page's text outside certain asides.
    """
    found: list[Block] = []
    stack: list[tuple[str, bool, bool, int]] = []  # open elements: tag, whether aside, whether in an article, suspect element around
    opened: Counter = Counter()
    suspects: list[int] = []  # the suspect element around each suspect element
    at, block = 0, Block(False, False, False)

    def close_block(tag: str = "") -> None:
        nonlocal block
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            found.append(block)
        block = Block(tag[:1] == "h" and tag[1:].isdigit(), *(stack[-1][1:] if stack else (False, False, -1)))

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            block.parts.append(text)
            block.linked += len(text.strip()) if opened["a"] else 0

    def close(tag: str) -> bool:
        """Close the last open ``tag`` and what is open in it; whether that ends a block."""
        ends_block, last = False, ""
        while last != tag:
            last = stack.pop()[0]
            opened[last] -= 1
            ends_block |= last in BLOCKS
        return ends_block

    last_end = page.rfind(">")  # no tag ends after it
    while at <= last_end and (m := _TAG.search(page, at, last_end + 1)):
        add(page[at:m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if opened[tag] and close(tag):
                close_block()
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b", re.I).search(page, at)
            at = page.find(">", end.end()) + 1 or len(page) if end else len(page)
        elif tag in VOID:
            block.parts.append(" ")
            if tag == "hr":
                close_block()
        else:
            if tag in CLOSES and stack and stack[-1][0] in CLOSES[tag]:
                close(stack[-1][0])
            elif tag in BLOCKS and opened["p"]:  # a block ends an open paragraph and what is in it
                close("p")
            _, aside, article, within = stack[-1] if stack else ("", False, False, -1)
            certain, suspect = standing(tag, m[3] or "", article)
            if suspect:
                suspects.append(within)
                within = len(suspects) - 1
            stack.append((tag, aside or certain, article or tag in ("article", "main"), within))
            opened[tag] += 1
            if tag in BLOCKS:
                close_block(tag)
            elif tag in ("td", "th"):
                block.parts.append(" ")
    add(page[at:])
    close_block()

    sizes = [0] * len(suspects)
    for b in found:
        if b.within >= 0 and not b.aside:
            sizes[b.within] += len(b.text)
    for i in reversed(range(len(suspects))):
        if suspects[i] >= 0:
            sizes[suspects[i]] += sizes[i]
    half = sum(len(b.text) for b in found if not b.aside) / 2
    beside: list[bool] = []
    for size, around in zip(sizes, suspects):
        beside.append(size <= half or around >= 0 and beside[around])
    for b in found:
        b.aside |= b.within >= 0 and beside[b.within]
    return found


def function_share(text: str) -> float:
    """Share of function words among a text's words."""
    words = [w.lower() for w in _WORD.findall(text)]
    return sum(w in FUNCTION_WORDS for w in words) / max(len(words), 1)


def known_language(found: list[Block]) -> bool:
    """Whether the function words fit the page, judged by its long blocks outside links and asides."""
    return function_share(" ".join(b.text for b in found if not b.aside and len(b.text) >= SHORT and b.linked <= MANY_LINKS * len(b.text))) >= SOME_WORDS


def first_pass(block: Block, has_article: bool, known: bool) -> bool | None:
    """Whether a block is main text; None where its own traits don't tell. ``known``: the function words fit the page."""
    size = len(block.text)
    if block.aside or has_article and not block.in_article:
        return False
    if block.in_article:
        return True
    if block.linked > MANY_LINKS * size:
        return False if not block.heading else None
    if size < SHORT or block.heading:
        return None
    if not known:
        return True
    density = function_share(block.text)
    if density >= MANY_WORDS or size > LONG and density >= SOME_WORDS:
        return True
    return None if density >= SOME_WORDS else False


def main_text(page: str) -> str:
    """The article of a page, its blocks joined by an empty line; empty if there is none."""
    found = blocks(page)
    has_article = any(b.in_article and not b.aside for b in found)
    known = has_article or known_language(found)
    labels = [first_pass(b, has_article, known) for b in found]
    before: list[bool | None] = []
    for label in labels:
        before.append(label if label is not None else before[-1] if before else None)
    after: bool | None = None
    for i in range(len(labels) - 1, -1, -1):
        after = labels[i] if labels[i] is not None else after
        if labels[i] is None and not found[i].aside:
            # A heading belongs to what follows it; other open blocks need main text on both sides, or on the only one.
            labels[i] = after if found[i].heading else all(x for x in (before[i], after) if x is not None) and (before[i] or after)
    return "\n\n".join(b.text for b, keep in zip(found, labels) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Reads ``page_id``, ``url`` and ``html``; returns page_id, url and text. Null, empty and
    text-free pages give an empty text.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) if h else "" for h in batch["html"].to_pylist()]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extracted, "page_id long, url string, text string"))
