"""Vector codes against a plain version that compares every part with every entry in every round."""

import random

import numpy as np
import pytest

from netpulse.llm import codes


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks with Python integers; ``vectors`` by ascending id."""
    cut = [[[int(np.floor(256 * x)) for x in v[i * len(v) // parts:(i + 1) * len(v) // parts]] for i in range(parts)] for v in vectors]
    books = [[v[i] for v in cut[:entries]] for i in range(parts)]
    for done in range(rounds + 1):
        near = [[min((sum((a - b) ** 2 for a, b in zip(p, e)), k) for k, e in enumerate(book)) for p, book in zip(v, books)] for v in cut]
        if done < rounds:
            for i, book in enumerate(books):
                for k in range(len(book)):
                    own = [v[i] for v, n in zip(cut, near) if n[i][1] == k]
                    if own:
                        book[k] = [sum(c) // len(own) for c in zip(*own)]
    return [[k for _, k in n] for n in near], [sum(d for d, _ in n) for n in near], books


@pytest.mark.parametrize("n,entries,rounds", [(150, 7, 2), (150, 7, 5), (5, 8, 2), (40, 1, 2)])
def test_codes_match_full_comparison(documents, spark, n, entries, rounds):
    r = random.Random(n)
    vectors = [[r.choice([-0.1, 0.0, r.uniform(-1, 1)]) for _ in range(8)] for _ in range(n)]
    vectors[n // 2] = vectors[0]
    bad = [None, [], [0.5] * 7, [0.5] * 12, [None] + [0.1] * 7, [float("nan")] + [0.1] * 7, [float("-inf")] + [0.1] * 7, [1e9] * 8]
    rows = [(i, v, i % 2 or None) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    vectors = np.array(vectors, np.float32).tolist()
    wanted, errors, books = plain(vectors, 4, entries, rounds)
    found, codebooks = codes.compress(table, 4, entries, rounds)
    got = {x.vec_id: x for x in codes.with_group_total(found, "label", "error", "label_error").collect()}
    assert sorted(got) == list(range(n)) and codebooks.tolist() == books
    for i in range(n):
        assert (list(got[i].codes), got[i].error) == (wanted[i], errors[i])
        assert got[i].label_error == sum(errors[i % 2::2])


def test_codes_of_no_vectors(documents, spark):
    table = spark.createDataFrame([(1, None, None), (2, [], 3)], "vec_id long, embedding array<float>, label int")
    found, codebooks = codes.compress(table)
    assert found.count() == 0 and codebooks.size == 0


def test_bounds_save_comparisons():
    r = np.random.default_rng(1)
    vectors = np.floor(r.normal(size=(500, 2, 4)) * 20 + r.integers(0, 8, (500, 2, 1)) * 200)
    book = np.stack([vectors[:8, i] for i in (0, 1)])
    moved = book + r.integers(-3, 4, book.shape)
    state = [np.zeros((500, 2), "u1"), np.zeros((500, 2), "<f4"), np.full((500, 2), -1, "i1")]
    codes.assign(vectors, [book], *state)
    distances, compared = codes.assign(vectors, [book, moved], *state)
    every = ((vectors[:, :, None] - moved) ** 2).sum(3)
    assert compared < 1000 and (distances == every.min(2)).all() and (state[0] == every.argmin(2)).all()
