"""Corpus operators against brute force, round trips and small made-up texts, odd rows included."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from netpulse.llm import (archives, html, importance, language, leaks, neardup, packing, private, queries, repeats, rules,
                          words)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "é\x00 x  y\ny", "same words here " * 40, "same words here " * 40]


def made_up(n, seed=1, vocabulary=300):
    """Texts of random words with shared passages, edited copies and exact copies."""
    r = random.Random(seed)
    texts = [" ".join(f"w{r.randrange(vocabulary)}" for _ in range(r.choice([3, 12, 60, 200]))) for _ in range(n)]
    for _ in range(n):
        copy = r.choice(texts).split(" ")
        for _ in range(r.randrange(4)):
            copy[r.randrange(len(copy))] = f"edit{r.randrange(99)}"
        texts.append("\n".join(copy) if r.random() < 0.2 else " ".join([*copy, *r.choice(texts).split(" ")[:r.choice([0, 0, 40])]]))
    return ODD + texts


def test_words_match_the_pattern():
    import pyarrow as pa

    texts = made_up(40) + ["A b", "c"]
    seen = {}
    for row, _, found in words.word_blocks(pa.array(texts)):
        for i, (a, b) in enumerate(zip(found.bounds, found.bounds[1:])):
            own = [bytes(found.data[x:y]).decode() for x, y in zip(found.starts[a:b], found.ends[a:b])]
            assert own == WORD.findall(texts[row + i] or "")
            assert all(seen.setdefault(w, h) == h for w, h in zip(own, found.hashes[a:b].tolist()))
    assert len(set(seen.values())) == len(seen)


def test_packing_is_gapless_and_close_to_the_least(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    texts = made_up(60) + ["a <|endoftext|> b<|startoftext|>c", "ＮＦＣ é I'll 12"]
    rows = packing.pack_documents(documents(texts), path, 64).collect()
    ids = collections.defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(ids[r.doc_id]) and r.length * 4 == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
        ids[r.doc_id] += r.ids
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ends = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.02 * sum(ends.values()) / 64 + 1


def test_units_match_the_tokenizer(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, r = Tokenizer.from_file(path), random.Random(3)
    bits = ["a", "B", "'", "'s", "'T", ",", "<", "|", "<|", "<|endoftext|>", "|>", " ", "\n", "\t", "é", "e\u0301", "\u0301", "Σ", "ΑΣ", "9", "٣", "—", "\u200b", "\u00a0",
            "İ", "ﬁ", "ll", "’", "\x00", "\x1c", "日本", "%"]
    texts = [None, ""] + ["".join(r.choices(bits, k=r.randrange(40))) for _ in range(3000)]
    monkeypatch.setattr(packing, "BLOCK_BYTES", 50)  # the longer texts are then read in pieces
    for column in (pa.array(texts), pa.array([t for t in texts if t and len(t) > 30][:50])):
        for text, ids in zip(column.to_pylist(), packing.UnitTokens(path).encode(column), strict=True):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def plain_places(lengths, capacity):
    """Fill of each sequence by the sum-of-squares rule, trying every open gap, and the best gap by length where the rest fits."""
    gaps = []
    for i, length in enumerate(lengths):
        def squares(gap):
            left = collections.Counter(gaps)
            left[gap] -= gap < capacity
            left[gap - length] += gap > length
            return sum(n * n for n in left.values())

        fitting = sorted({g for g in gaps if length <= g < capacity})
        if sum(lengths[i:]) <= sum(gaps):
            gap = fitting[0] if fitting else capacity
        else:
            gap = min([*fitting, capacity], key=squares)
        if gap < capacity:
            gaps.remove(gap)
        if gap > length:
            gaps.append(gap - length)
        yield capacity - gap


def test_places_match_the_plain_rule():
    r = random.Random(8)
    for _ in range(40):
        lengths = [r.choice([r.randint(1, 20), r.randint(1, 9)]) for _ in range(r.randrange(1, 60))]
        sequences, offsets = packing.place(np.array(lengths), 20)
        assert offsets.tolist() == list(plain_places(lengths, 20))
        ends = collections.defaultdict(int)
        for length, sequence, offset in zip(lengths, sequences.tolist(), offsets.tolist()):
            assert offset == ends[sequence]
            ends[sequence] += length
        assert max(ends.values()) <= 20


def test_language_on_held_out_texts(documents):
    samples = {"en": "the cat and the dog were with their friends in this house", "de": "der Hund und die Katze sind nicht mit dem Kind im Haus",
               "fr": "le chat et le chien sont avec les enfants dans la maison"}
    r = random.Random(2)
    pairs = [(lang, " ".join(r.choices(text.split(), k=8))) for lang, text in samples.items() for _ in range(30)]
    docs = documents([t for _, t in pairs] + ODD + ["123 !"], lang={i: lang for i, (lang, _) in enumerate(pairs)})
    found = {x.doc_id: x for x in language.identify(docs, language.train(docs.filter("doc_id % 3 != 0"))).collect()}
    assert all(found[i].lang_pred == lang for i, (lang, _) in enumerate(pairs))
    assert [found[len(pairs) + i].lang_pred for i in (0, 1, 2, len(ODD))] == ["und"] * 4
    assert {x.lang_pred for x in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_language_scores_match_plain_bayes_in_any_batch(documents):
    r = random.Random(6)
    texts = ["".join(r.choices("abc xyzé.", k=r.choice([1, 2, 9, 80]))) for _ in range(60)] + ["", "?", "a"]
    model = language.train(documents(texts, lang={i: "pq"[i % 2] for i in range(50)}))
    grams = {x: collections.Counter() for x in "pq"}

    def counted(text):
        padded = "  " + "".join(c if c.isalpha() else " " for c in text.lower()) + "  "
        return collections.Counter(padded[i:i + n] for i in range(len(text) + 2) for n in (2, 3))

    for i, text in enumerate(texts[:50]):
        grams["pq"[i % 2]] += counted(text)
    size = {x: sum(c.values()) + 0.5 * language.BUCKETS * len(language.SIZES) for x, c in grams.items()}
    for order in (texts, texts[::-1]):
        got = {x.doc_id: x for x in language.identify(documents(order), model).collect()}
        for i, text in enumerate(order):
            if not any(c.isalpha() for c in text):
                assert (got[i].lang_pred, got[i].score) == ("und", 0)
                continue
            likely = {x: sum(n * np.log((c[g] + 0.5) / size[x]) for g, n in counted(text).items()) for x, c in grams.items()}
            best = max(likely, key=likely.get)
            score = 1 / sum(np.exp(v - likely[best]) for v in likely.values())
            assert abs(got[i].score - score) < 0.02 and (got[i].lang_pred == best or score < 0.52)


def test_rule_measures_match_brute_force_in_any_order(documents):
    texts = made_up(40) + ["# a | b\n# a | b\n\nx", "LOUD WORDS " * 9 + "a b c d e f g h i", "plain and simple words make up this quiet little text here"]
    got = {r.doc_id: r for r in rules.judge(documents(texts), rules.RULES).collect()}
    again = rules.judge(documents(texts), rules.order_rules(documents(texts))).collect()
    assert {r.doc_id: r.kept for r in again} == {i: r.kept for i, r in got.items()}
    for i, text in enumerate(texts):
        found, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(found[j:j + 5]) for j in range(len(found) - 4)]
        times = collections.Counter(windows)
        repeated = {k for j, w in enumerate(windows) if times[w] > 1 for k in range(j, j + 5)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found)) and not (r.base_failed and r.kept)
    assert got[len(texts) - 1].kept


def test_repeats_match_brute_force(documents):
    texts, seen = made_up(80), set()
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(texts), shard_words=500).collect()}
    for i, text in enumerate(texts):
        found = WORD.findall(text or "")
        gone = set()
        for j in range(len(found) - 19):
            window = tuple(found[j:j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(found), len(gone), " ".join(w for j, w in enumerate(found) if j not in gone))
    assert repeats.remove_repeats(documents(texts).limit(0)).count() == 0


def test_repeats_of_a_common_passage_stay_in_bounded_shards(documents, monkeypatch):
    search = repeats.seen_before

    def bounded(passages, size):
        assert sum(map(len, passages)) <= 2 * 500
        return search(passages, size)

    monkeypatch.setattr(repeats, "seen_before", bounded)
    common = " ".join(f"c{i}" for i in range(30))
    texts = [" ".join([*(f"lead{i}x{j}" for j in range(20)), common, *(f"tail{i}x{j}" for j in range(20))]) for i in range(300)]
    got = repeats.remove_repeats(documents(texts), shard_words=500).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: 30 if i else 0 for i in range(300)}


@pytest.mark.parametrize("shard_words", [500, 1 << 17])
def test_repeats_of_repeated_rows_keep_their_words(documents, shard_words):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = documents([passage, "a text of its own", f"{passage} and more"])
    other = documents(["another text under the first id " * 5]).limit(1)
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in repeats.remove_repeats(docs.union(docs).union(other), shard_words=shard_words).collect())
    assert got == [(0, 30, 24), (0, 40, 0), (0, 40, 0), (1, 5, 0), (1, 5, 0), (2, 42, 40), (2, 42, 40)]


def test_repeats_of_the_window_that_sorts_last():
    window = [99, *range(1, 20)]
    flags = repeats.seen_before([np.array([*window, after], "<u4") for after in (50, 40)], 20)
    assert [f.tolist() for f in flags] == [[False, False], [True, False]]


@pytest.mark.parametrize("size,percent,block_rows", [(4, 85, 4096), (5, 80, 3)])
def test_near_duplicates_match_brute_force(documents, size, percent, block_rows):
    texts = made_up(70, seed=size)
    sets = []
    for text in texts:
        found = WORD.findall((text or "").lower())
        sets.append({tuple(found[j:j + size]) for j in range(max(len(found) - size + 1, 1))} if found else set())
    first = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    first[i] = first[j] = min(first[i], first[j])
        if all(first[first[i]] == first[i] for i in range(len(texts))):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.link(documents(texts), size, percent, block_rows).collect()}
    assert got == {i: (len(s), first[i]) for i, s in enumerate(sets)}


def test_keep_first_keeps_columns_and_one_of_each_group(documents):
    docs = documents(["a b c d e f g"] * 3 + ["another text of its own with other words", None, ""])
    kept = neardup.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]


def test_private_data(documents):
    # All addresses, numbers and tokens are made up for the test.
    text = "Mail a.b@mail.example.com or 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 (not 4111 1111 1111 1112), call +1 (555) 010-9999."
    tokens = [f'é set token = "{random.Random(i).getrandbits(160):040x}" in version 2.0.17 of the file' for i in range(30)]
    docs = documents([text, *tokens, *ODD])
    model = private.fit(docs)
    found = {r.doc_id: [(s.kind, (([text, *tokens, *ODD])[r.doc_id] or "")[s.start:s.end]) for s in r.spans] for r in private.find(docs, model).collect()}
    assert found[0] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(found[i + 1] == [("secret", t.split('"')[1])] for i, t in enumerate(tokens))
    assert all(not found[i] for i in range(31, 31 + len(ODD)))
    masked = {r.doc_id: r.text for r in private.redact(docs, model).collect()}
    assert masked[0].startswith("Mail [EMAIL] or [IP] not") and masked[31] is None and masked[36] == ODD[5]


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_pattern_spans_match_plain_search():
    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    r = random.Random(7)
    for _ in range(20_000):
        text = "".join(r.choices(["1", "25", "4111 1111 1111 1111", ".", "-", " ", "+4", "(", ")", "@", "a", "b.c", "é"], k=r.randrange(25)))
        assert private.pattern_spans(text) == [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if fits(k, m[0])]


@pytest.mark.parametrize("part", ["7", "1.", "a@", "+1 (", "4111-", "+1", "0af3e9b2c4d5a6b7 "])
def test_private_data_in_long_texts_takes_linear_time(part):
    import time

    begun = time.process_time()
    text = part * (200_000 // len(part))
    private.all_spans(text, private.SpanModel())
    assert time.process_time() - begun < 2


def test_secrets_and_numbers_that_patterns_miss_are_recalled(documents):
    # All tokens and numbers are made up for the test.
    r = random.Random(12)
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "6011000990139424"]
    texts, wanted = [], []
    for i in range(200):
        kind = i % 4
        code = [f"{r.getrandbits(160):040x}", "ghp_" + "".join(r.choices("abcdXYZ0189", k=36)), r.choice(cards), f"{r.randrange(10**15, 10**16 - 1)}"][kind]
        before = ['the token = "', "api key: ", "number 9807915762804491 ", "number 9807915762804491 "][kind]
        texts.append(f"Some words and {before}{code} more words")
        wanted.append(code if kind < 2 or private._card(code) else None)
    texts += [f"see how-to-get-to-the-station-{i}-by-train for more" for i in range(50)]
    docs = documents(texts)
    got = {x.doc_id: [texts[x.doc_id][s.start:s.end] for s in x.spans] for x in private.find(docs, private.fit(docs)).collect()}
    for kind in range(3):
        assert sum(wanted[i] in got[i] for i in range(kind, 200, 4)) >= 45
    assert sum(bool(got[i]) for i in range(len(texts)) if i >= 200 or not wanted[i]) <= 5


def test_long_texts_reach_python_in_small_batches(documents):
    import pyarrow as pa

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    docs = documents(["made up " * 12_500] * 300).coalesce(1).select("text")
    assert max(r.size for r in docs.mapInArrow(sizes, "size long").collect()) < 8 << 20


def test_leaks_with_edits(documents, spark):
    r = random.Random(4)
    items = [" ".join("".join(r.choices("abcdefgh", k=r.randint(2, 9))) for _ in range(30)) for _ in range(20)]
    edited = []
    for item in items:
        letters = list(item)
        for _ in range(len(item) // 20):
            letters[r.randrange(len(letters))] = r.choice(["", "z", "yy"])
        edited.append("Before it.\n" + "".join(letters).upper() + " after it")
    docs = documents(edited + [i[:len(i) // 2] for i in items] + ODD)
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "short"), (None, items[0])], "item_id long, text string")
    for index_bytes in (1 << 20, 1000):
        found = leaks.find(docs, benchmark, index_bytes=index_bytes).collect()
        assert sorted((x.doc_id, x.item_id) for x in found) == [(i, i) for i in range(20)]
    assert sorted(x.doc_id for x in leaks.drop_leaks(docs, benchmark).collect()) == list(range(20, 40 + len(ODD)))


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        following = [i + 1]
        for j, b in enumerate(text):
            following.append(min(row[j] + (a != b), row[j + 1] + 1, following[j] + 1))
        row = following
    return min(row)


def test_leaks_match_a_plain_edit_search():
    r = random.Random(9)
    items = ["".join(r.choices("ab cdж", k=r.choice([3, 8, 12, 30, 60, 90]))) for _ in range(60)]
    texts = []
    for _ in range(150):
        letters = list(r.choice(items).upper())
        for _ in range(r.randrange(9)):
            letters[r.randrange(len(letters))] = r.choice(["", "z", "yy"])
        texts.append(leaks.level("".join(r.choices("ab cdж", k=r.choice([0, 40]))) + "".join(letters) + r.choice(["", "\n tail"])))
    index = leaks.Items(list(range(60)), items, 0.1)
    got = index.search(texts)
    wanted = {}
    for i, item in enumerate(map(leaks.level, items)):
        limit = max(min(int(0.1 * len(item)), (len(item) - 8) // 8 - 1), 0)
        for t, text in enumerate(texts):
            cost = fewest_edits(item, text) if item and len(item) >= 8 else 0 if item and item == text else 99
            if cost <= limit:
                wanted[t, i] = cost
    assert got == wanted and len(wanted) > 60


def test_leaks_of_items_with_one_opening():
    import time

    opening = "Which of the following statements is true about "
    r = random.Random(1)
    items = [opening + "".join(r.choices("abcdefghij ", k=r.randint(20, 60))) + "?" for _ in range(5000)]
    index = leaks.Items(list(range(5000)), items, 0.1)
    text = leaks.level(f"{opening} nothing much at all, or so it seems to those who ask. " * 100 + items[7].upper() + " x" * 9)
    begun = time.process_time()
    assert index.search([text]) == {(0, 7): 0}
    assert time.process_time() - begun < 1


def test_leaks_where_edits_leave_only_common_phrases():
    r = random.Random(2)
    phrase = "Which of the following statements is true about "
    tails = ["".join(r.choices("abcdefghij", k=r.randint(16, 40))) for _ in range(40)]
    items = [phrase + tail if i % 2 else f"{tail} {phrase.strip()}" for i, tail in enumerate(tails)]
    texts = []
    for i, tail in enumerate(tails):  # no 8 letters of the tail stay together
        edited = "".join("#" if k % 6 == 3 else letter for k, letter in enumerate(tail))
        texts.append(leaks.level(f"{phrase}it. {items[i].replace(tail, edited)} and {phrase}that"))
    index = leaks.Items(list(range(40)), items, 0.1)
    levelled = [leaks.level(item) for item in items]
    costs = {(t, i): fewest_edits(item, text) for t, text in enumerate(texts) for i, item in enumerate(levelled)}
    wanted = {(t, i): cost for (t, i), cost in costs.items() if cost <= index.limits[index.texts.index(levelled[i])]}
    assert index.search(texts) == wanted and len(wanted) > 20


def test_leaks_in_capitals_of_any_script_and_long_texts(monkeypatch):
    import pyarrow as pa

    item = "Вчера вечером жители города собрались на площади у новой библиотеки"
    index = leaks.Items([5], [item], 0.1)
    monkeypatch.setattr(leaks, "BLOCK_CHARS", 100)
    column = pa.array([None, "x " * 70 + item.upper().replace("ЖИ", "ЖЫ") + " y" * 200, item[:30]])
    assert leaks._search_batch(index, column) == {(1, 5): 1}


def test_importance_keeps_clean_texts(documents, spark):
    r = random.Random(5)
    good = [" ".join(f"w{r.randrange(200)}" for _ in range(80)) for _ in range(150)]
    junk = [" ".join(f"w{r.randrange(200)}###" for _ in range(80)) for _ in range(30)]
    docs = documents(good + junk + ODD[:3])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 180, 2)] + [(3, None)], "doc_id long, quality int")
    model = importance.fit(docs, labels, F.col("quality") == 1)
    drawn = {x.doc_id for x in importance.resample(docs, model).collect()}
    assert len(drawn & set(range(150))) >= 149 and not drawn & set(range(150, 183))
    assert importance.resample(docs.limit(0), model).count() == 0


def test_importance_leaves_out_texts_with_words_of_unwanted_ones(documents, spark):
    r = random.Random(6)
    texts = [[f"w{r.randrange(200)}" for _ in range(120)] for _ in range(300)]
    for i in range(0, 300, 10):
        for at in (5, 50, 90):
            texts[i][at] = "rotten"
    copies = ["one text of " + " ".join(texts[1][:60]) + " fame"] * 40  # its words have one context each
    docs = documents([" ".join(t) for t in texts] + copies)
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0 or i >= 320)) for i in range(340) if i % 20 or i >= 300], "doc_id long, quality int, toxic int")
    model = importance.fit(docs, labels, F.col("quality") == 1, F.col("toxic") == 1)
    drawn = {x.doc_id for x in importance.resample(docs, model).collect()}
    assert len(model.shunned) == 1 and drawn == {i for i in range(340) if i % 10 or i >= 300}
    assert len(importance.fit(docs, labels, F.col("quality") == 1).shunned) == 0


PAGE = """<!doctype html><html><head><title>T</title><script>var t="</p>";</script></head><body><header><p>Site name</p></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies on this page and that is all.</div>{0}
<aside>More to read</aside><form><p>Sign up for the news</p></form><section id=comments><p>I think that this is the best of all texts.</p></section>
<footer>&copy; us</footer></body></html>"""


def test_main_text_with_and_without_an_article():
    body = "<h2>A &amp; B</h2><p>The  first\n part of the <b>text</b> is <a href=x>here</a>, and it is long enough to be told apart.<p>" \
           "It goes on with the second part, which has a line<br>break and the usual words of a text.<!-- <p>no</p> --></p>"
    text = "A & B\n\nThe first part of the text is here, and it is long enough to be told apart.\n\n" \
           "It goes on with the second part, which has a line break and the usual words of a text."
    assert html.main_text(PAGE.format(f"<article>{body}</article>")) == text
    assert html.main_text(PAGE.format(f"<div>{body}</div>")) == text
    assert [html.main_text(x) for x in ("", "<", "<p", "<nav>a</nav>")] == ["", html.main_text("<"), html.main_text("<p"), ""]


def test_main_text_keeps_linked_items_of_an_article():
    assert html.main_text(PAGE.format("<article><p>See also:</p><ul><li><a href=x>The whole item is a link</a></ul></article>")) == (
        "See also:\n\nThe whole item is a link")


@pytest.mark.parametrize("around", [
    '<div style="overflow:hidden">{}</div>', '<div class="content no-sidebar">{}</div>', '<div class="has-sidebar layout">{}</div>', "<form action=/page>{}</form>",
    '<div class="page-banner">{}</div>', '<div id="notice-text">{}</div>'])
@pytest.mark.parametrize("inner", ["<article>{}</article>", "{}"])
def test_main_text_inside_elements_that_look_like_asides(around, inner):
    text = "The hidden gems of Rome are old, and with a map in the hand they are easy to find for all who walk."
    body = f'<h1>Rome</h1><p title="hidden gems of Rome">{text}</p><p>{text}</p>'
    assert html.main_text(PAGE.format(around.format(inner.format(body)))) == f"Rome\n\n{text}\n\n{text}"


def test_asides_within_an_article_go():
    text = "The first part of the text is here, and it is long enough to be told apart from the rest."
    asides = ['<div class="share-buttons">Share it</div>', "<p hidden>not shown</p>", '<p style="display: none">not shown</p>', "<form>Your name</form>",
              f'<div class="comment-list"><p>{text}</p><p>{text}</p><p>{text}</p></div>', '<div class="site-ad">Buy it</div>']
    assert html.main_text("<article><p>" + text + "</p>" + "".join(asides) + "</article>") == text


@pytest.mark.parametrize("part", ["<a ", "<div><p>", "<b>", "</b>", "<i><p></i>", "<div class=ad>x", "<!-- ", "<script>", "</script ", "<a \">", "&amp", "<li><a>", "<p><table>"])
def test_malformed_pages_take_linear_time(part):
    import time

    begun = time.process_time()
    html.main_text("<p>" + part * 30_000)
    assert time.process_time() - begun < 3


def test_main_text_in_a_language_without_function_words():
    text = "Вчера вечером жители города собрались на площади, чтобы вместе отметить открытие новой библиотеки после долгого ремонта."
    assert html.main_text(f"<nav><a href=/>Главная</a></nav><div><p>{text}</p><p>{text}</p></div><footer>Контакты</footer>") == f"{text}\n\n{text}"


def test_archives_give_pages_back(spark, scratch_dir, documents):
    fake = "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n" + "y" * 100
    pages = [None, "", "é" * 60, "é" * 60, "short", "short", fake, fake, "last\r\n\r\n"]
    table = spark.createDataFrame([(i, f"http://h/{i}\n", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    path = os.path.join(scratch_dir, f"archives-{os.urandom(4).hex()}")
    archives.write(table, path, records_per_file=4)
    got = {r.fields["warc-record-id"]: r for r in archives.read(spark, path).collect()}
    assert len(got) == len(pages)
    for i, page in enumerate(pages):
        r = got[f"<urn:page:{i}>"]
        if i in (3, 7):
            assert r.fields["warc-refers-to"] == f"<urn:page:{i - 1}>" and not r.payload
        else:
            assert r.fields["warc-type"] == "response" and bytes(r.payload).decode() == (page or "")


def test_archives_of_any_name_are_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, f"archives-{os.urandom(4).hex()}")
    os.makedirs(path)
    for name in ("crawl-0001.warc", "part-0"):
        with open(os.path.join(path, name), "wb") as file:
            file.write(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    assert sorted(os.path.basename(r.archive) for r in archives.read(spark, path).collect()) == ["crawl-0001.warc", "part-0"]


def test_rows_without_an_id(documents, spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = documents([text, text, "a text of its own"]).union(documents([text, text, None]).withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.withColumn("_log_importance", F.lit("clash")).withColumn("places", F.lit("clash"))
    assert sorted((r.doc_id, r.component_id) for r in neardup.link(docs).collect() if r.doc_id is not None) == [(0, 0), (1, 0), (2, 2)]
    assert {r.component_id for r in neardup.link(docs).filter("doc_id is null").collect()} == {None}
    assert neardup.keep_first(docs).count() == 5
    cut = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id is None, r.n_words, r.n_removed) for r in cut) == [
        (False, 4 + 1, 0), (False, 40, 0), (False, 40, 40), (True, 0, 0), (True, 40, 0), (True, 40, 0)]
    labels = spark.createDataFrame([(0, 1), (None, 1), (2, None)], "doc_id long, quality int")
    drawn = importance.resample(docs, importance.fit(docs, labels, F.col("quality") == 1))
    assert drawn.columns.count("_log_importance") == 1 and drawn.count() <= 6


def test_archives_of_pages_without_an_id(spark, scratch_dir):
    pages = spark.createDataFrame([(None, "é" * 60), (5, "é" * 60), (None, None), (6, "é" * 60)], "page_id long, html string").withColumn("url", F.lit(None))
    path = os.path.join(scratch_dir, f"archives-{os.urandom(4).hex()}")
    archives.write(pages.coalesce(1), path)
    got = sorted((r.fields["warc-record-id"], r.fields["warc-type"], len(r.payload)) for r in archives.read(spark, path).collect())
    assert got == [("<urn:page:5>", "response", 120), ("<urn:page:6>", "revisit", 0), ("<urn:page:>", "response", 0), ("<urn:page:>", "response", 120)]


def test_reachable_by_pointer_jumping():
    assert archives.reachable(np.array([2, 3, 4, -1, 5, -1])).tolist() == [True, False, True, False, True, True]


def test_queries_cover_the_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for query in (queries.packed_documents, queries.drawn_documents, queries.document_languages, queries.rule_verdicts, queries.private_spans,
                  queries.leaked_items, queries.near_duplicates, queries.without_repeats, queries.page_texts, queries.archived_pages, queries.without_shared_lines,
                  queries.vector_codes, queries.filter_interactions):
        assert query(spark, folder).collect()
