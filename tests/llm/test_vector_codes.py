"""Vector codes against the same steps in Python's unbounded integers, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from plantmetrics.llm import vector_codes
from plantmetrics.llm.vector_codes import exact_products

SCHEMA = "vec_id long, embedding array<float>, label int, error string, code int"  # the last two clash with results


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by the definition, one part and entry at a time."""
    kept = [(i, [math.floor(x * 256) for x in v], label) for i, v, label, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max(len(v) for _, v, _ in kept) // parts)
    kept = sorted(((i, v + [0] * (parts * width - len(v)), label) for i, v, label in kept), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    assign = lambda v: [min(range(len(books[p])), key=lambda e: (away(part, books[p][e]), e)) for p, part in enumerate(cut(v))]
    for _ in range(rounds):
        chosen = [(assign(v), cut(v)) for _, v, _ in kept]
        for p in range(parts):
            for e in range(len(books[p])):
                own = [parted[p] for index, parted in chosen if index[p] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    out = []
    for i, v, label in kept:
        index = assign(v)
        out.append((i, label, bytes(index).hex(), sum(away(part, books[p][index[p]]) for p, part in enumerate(cut(v)))))
    return out, books


def compared(spark, rows, **settings):
    coded, books = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", "label", **settings)
    expected, plain_books = plain_codes(rows, settings["parts"], settings["entries"], settings["rounds"])
    assert books.entries.tolist() == plain_books
    got = coded.collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[2], r[3])
    assert sorted(((r.id, r.label, r.code, r.error) for r in got), key=order) == sorted(expected, key=order)
    for row in got:
        assert row.label_error == sum(r[3] for r in expected if r[1] == row.label)


def test_codes_equal_plain_integers(spark):
    rng = random.Random(3)
    draw = lambda scale, n=8: [float(np.float32(rng.gauss(0, scale))) for _ in range(n)]
    rows = [(i, draw(rng.choice([0.1, 3, 900])), rng.choice([1, 2, None]), "x", 7) for i in rng.sample(range(1000), 120)]
    rows += [(i, rows[0][1], 1, None, None) for i in (2001, 2002)] + [rows[5]]
    rows += [(3001, None, 1, None, None), (3002, [float("nan")] * 8, 1, None, None), (3003, [1.0, None] * 4, 1, None, None),
             (3004, [float("-inf")] * 8, 1, None, None), (3005, [0.0] * 8, 1, None, None), (None, draw(1), 1, None, None),
             (3006, draw(1, 5), 2, None, None), (3007, [], 2, None, None)]
    compared(spark, rows, parts=4, entries=16, rounds=2)


def test_fewer_vectors_than_entries_and_none(spark):
    compared(spark, [(2, [1.0, 2.0], None, None, None), (1, [1.0, 2.0], None, None, None)], parts=2, entries=64, rounds=2)
    coded, _ = vector_codes.vector_codes(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", "label")
    assert coded.collect() == []


def test_products_are_exact_where_doubles_round():
    rng = np.random.default_rng(1)
    left, right = rng.integers(-(2**29), 2**29, (50, 6)), rng.integers(-(2**29), 2**29, (40, 6))
    exact = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in right] for x in left]
    assert exact_products(left, right).tolist() == exact
    assert (left.astype(float) @ right.astype(float).T).astype(np.int64).tolist() != exact
