"""Vector codes against plain rounds over all entries. All vectors are made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np

from daybook.llm.vector_codes import compress_vectors, reassigned, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, error string, entry int"


def _plain(rows, parts, entries, rounds):
    """(entries by row, error by row, codebooks) by comparing every part with every entry."""
    length = max(len(v) for _, v, _ in rows)
    width = -(-length // parts)
    ints = [[math.floor(1024 * float(np.float32(x))) for x in v] + [0] * (parts * width - len(v)) for _, v, _ in rows]
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, ints[i][:len(rows[i][1])]))
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in ints]
    books = [[cut[i][p] for i in first[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(book))

    for turn in range(rounds + 1):
        found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
        if turn == rounds:
            return ([bytes(j for _, j in f) for f in found], [sum(d for d, _ in f) for f in found], books)
        for p in range(parts):
            for j in range(len(books[p])):
                own = [v[p] for v, f in zip(cut, found) if f[p][1] == j]
                if own:
                    books[p][j] = [sum(column) // len(own) for column in zip(*own)]


def _rows(n=260, seed=5):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(9)]
    rows = [(i, [m + rng.gauss(0, .2) for m in rng.choice(middles)], rng.choice([None, 1, 2])) for i in range(n)]
    return rows + [rows[7]] * 40 + [(3, [0.5] * 8, 1), (None, [0.25] * 8, 1), (500, [1.0] * 5, 2), (501, [], None)]


def test_codes_match_plain_rounds(spark):
    rows = _rows()
    odd = [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [math.nan] * 8, 2), (903, [-math.inf] * 8, 2)]
    table = spark.createDataFrame([(*r, "e", 1) for r in [*odd, *rows]], SCHEMA).repartition(6)
    codes = compress_vectors(table, parts=4, entries=24, rounds=4)
    entries, errors, books = _plain(rows, 4, 24, 4)
    assert codes.codebooks.tolist() == books
    by_label = {label: sum(e for e, r in zip(errors, rows) if r[2] == label) for label in (None, 1, 2)}
    want = sorted((str(r[0]), e.hex(), d, by_label[r[2]]) for r, e, d in zip(rows, entries, errors))
    found = with_label_errors(codes.rows).collect()
    assert sorted((str(r.vec_id), r.entry.hex(), r.error, r.label_error) for r in found) == want


def test_bounds_settle_most_parts_and_never_change_the_result():
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(3000, 6)) * 100 + rng.integers(0, 9, 3000)[:, None] * 5000).astype(np.int64)
    history = [points[:20]]
    for step in range(4):  # entries move there and back: their net way is shorter than the sum of their steps
        history.append(points[:20] + (-1) ** step * 3)
    apart = ((points[:, None] - history[0]) ** 2).sum(axis=2)
    entry, bound = apart.argmin(axis=1), np.sqrt(np.sort(apart, axis=1)[:, 1]).astype(np.float32)
    entry, _, since, error = reassigned(points, history, entry, bound, np.zeros(3000, np.uint8))
    apart = ((points[:, None] - history[-1]) ** 2).sum(axis=2)
    assert (entry == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()
    assert (since == 0).mean() > .5


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, "e", 1)], SCHEMA)
    assert with_label_errors(compress_vectors(none).rows).count() == 0
    one = spark.createDataFrame([(1, [0.5, -0.25], 1, "e", 1)], SCHEMA)
    codes = compress_vectors(one)
    assert [tuple(r) for r in codes.rows.select("vec_id", "error").collect()] == [(1, 0)]
    assert codes.codebooks.tolist() == [[[512]], [[-256]], [[0]], [[0]]]
