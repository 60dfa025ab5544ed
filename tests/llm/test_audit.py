"""The filter audit against running every order of the filters one by one."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from netpulse.llm import audit


def test_audit_matches_running_every_order(documents, spark):
    r = random.Random(3)
    texts = [None, "", ""] + ["".join(r.choices("abcXY", k=r.choice([1, 2, 2, 3]))) for _ in range(120)]
    langs = {i: r.choice(["en", "de", None]) for i in range(len(texts))}
    marks = {i: (r.random() < 0.5, r.choice([True, False, None])) for i in range(0, len(texts), 2)}
    docs = documents(texts, lang=langs)
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] * 2, "doc_id long, good boolean, toxic boolean")
    filters = {"A": F.col("text").contains("a"), "B": F.length("text") < 2, "X": F.col("text").rlike("[XY]")}
    counts = audit.count_failures(docs, F.coalesce("lang", F.lit("")), filters, "E", labels)
    got = {(x.part, x.filter_order, x.step): x for x in audit.audit(counts, [*filters, "E"], {"good_lost": "good", "toxic_lost": "toxic"}).collect()}
    seen, fails = set(), {}
    for i, text in enumerate(texts):
        fails[i] = {k for k, bad in (("A", text and "a" in text), ("B", text is not None and len(text) < 2), ("X", text and set(text) & set("XY")), ("E", (text or "") in seen)) if bad}
        seen.add(text or "")
    assert len(got) == 3 * 24 * 4
    for part in ("en", "de", ""):
        ids = [i for i in fails if (langs[i] or "") == part]
        total = dict.fromkeys("ABXE", 0)
        steps = []
        for order in permutations("ABXE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                total[name] += len(gone)
                steps.append(((part, "".join(order), step), name, (
                    len(left), len(gone), sum(name in fails[i] for i in ids) - len(gone), sum(fails[i] == {name} for i in ids),
                    sum(bool(marks.get(i, (0, 0))[0]) for i in gone), sum(bool(marks.get(i, (0, 0))[1]) for i in gone))))
        for key, name, values in steps:
            x = got[key]
            assert ((x.kept, x.removed, x.redundant, x.unique_fails, x.good_lost, x.toxic_lost), x.shapley) == (values, total[name])


def test_audit_of_repeated_rows_and_no_rows(documents, spark):
    docs = documents(["same", "same"]).union(documents(["same"])).union(documents(["same"]).withColumn("doc_id", F.lit(None).cast("long")))
    labels = spark.createDataFrame([(None, True)], "doc_id long, good boolean")
    counts = audit.count_failures(docs, F.lit("all"), {}, "E", labels)
    assert sorted(map(tuple, counts.collect())) == [("all", 0, 1, 0), ("all", 1, 3, 0)]
    assert audit.audit(audit.count_failures(docs.limit(0), F.lit("all"), {}, "E", labels), ["E"], {}).count() == 0
