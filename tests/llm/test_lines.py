"""Shared lines against brute force, odd rows and very common lines included."""

import random

import pytest
from pyspark.sql import functions as F

from netpulse.llm import lines

SPACE = " \t\n\x0b\f\r"
ODD = [None, "", "\n", " \n\t\n", "é\n É\nÉ ", "\nMenu\n", "menu\x0b\r\nMENU \n\n"]


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts, least, keep_first):
    """Kept lines of each text; ids are the places in the list."""
    holders = {}
    for i, text in enumerate(texts):
        for j, line in enumerate((text or "").split("\n")):
            holders.setdefault(key(line), []).append((i, j))
    gone = set()
    for line, places in holders.items():
        if line and len({i for i, _ in places}) >= least:
            gone |= set(places[1:] if keep_first else places)
    return [["\n".join(x for j, x in enumerate((t or "").split("\n")) if (i, j) not in gone), sum(a == i for a, _ in gone)] for i, t in enumerate(texts)]


@pytest.mark.parametrize("least,keep_first", [(10, False), (3, False), (2, True), (1, False)])
@pytest.mark.parametrize("batch", ["7", "10000"])
def test_shared_lines_match_brute_force(documents, spark, least, keep_first, batch):
    r = random.Random(least)
    common = ["Menu", "  menu ", "ALL rights reserved", "é"]
    texts = ODD + ["\n".join(r.choice([r.choice(common), f"line {r.randrange(40)}", f" Line {r.randrange(400)}", ""]) for _ in range(r.choice([1, 5, 30]))) for _ in range(120)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # small batches split runs of one line
    try:
        got = {x.doc_id: x for x in lines.remove_shared_lines(documents(texts), least, keep_first).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == len(texts)
    for i, (text, dropped) in enumerate(expected(texts, least, keep_first)):
        assert (got[i].text, got[i].n_dropped, got[i].n_lines) == (text, dropped, (texts[i] or "").count("\n") + 1)


def test_shared_lines_of_repeated_rows_and_rows_without_an_id(documents):
    docs = documents(["a\nb", "a\nc"])
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    got = lines.remove_shared_lines(docs.union(docs).union(nameless), 2).collect()
    assert sorted((x.doc_id is None, x.text) for x in got) == [(False, "b"), (False, "b"), (False, "c"), (False, "c"), (True, "a\nb"), (True, "a\nc")]
    assert sorted(x.text for x in lines.remove_shared_lines(docs.union(docs), 3).collect()) == ["a\nb", "a\nb", "a\nc", "a\nc"]
    assert lines.remove_shared_lines(docs.limit(0)).count() == 0
