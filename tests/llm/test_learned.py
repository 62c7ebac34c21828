"""Toxicity on held-out documents, and nearest neighbours against an exact search."""

from __future__ import annotations

import math

import numpy as np
from plantmetrics.llm import jobs, neighbours, toxicity
from pyspark.sql import functions as F


def test_toxicity_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("toxic IS NOT NULL")
    rows = jobs.toxicity_scores(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([row for row in rows if row.toxic == label] for label in (1, 0))
    above = np.mean([(a.score > b.score) + (a.score == b.score) / 2 for a in toxic for b in clean])
    caught, wrong = (np.mean([row.predicted for row in part]) for part in (toxic, clean))
    print(f"held out: ranked right {above:.3f}, caught {caught:.3f}, wrongly {wrong:.3f}")
    assert above > 0.93 and caught > 0.7 and wrong < 0.02


def test_toxicity_of_odd_rows(spark):
    # Insults made up for the test.
    rows = [(i, f"plain words number {i} in a row of text", 0) for i in range(60)] + [(i, f"you badword badword {i} badword", 1) for i in range(60, 90)]
    texts = spark.createDataFrame([(None,), ("",), (" \n",), ("you badword badword 7 badword",), ("plain words number 7 in a row of text",), ("badword " * 5000,)], "text string")
    for labelled in (rows, rows[:60], [], [(1, None, 1), (2, "", 0), (3, "x", None)]):
        model = toxicity.fit_score(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
        scores = [row.s for row in texts.select(model.score(F.col("text")).alias("s")).collect()]
        assert all(0 <= s <= 1 for s in scores)
        if labelled is rows:
            assert scores[3] > 0.5 > scores[4]


def exact(rows, count):
    """All usable vectors against all others, in double precision."""
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    return {q: sorted(((-math.fsum(a * b for a, b in zip(v, w)), i) for i, w in usable.items() if i != q))[:count]
            for q, v in usable.items() if q % 20 == 0}


def test_neighbours_equal_exact_search(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(400, 8))
    points *= draw.uniform(0.9, 1.1, (400, 1)) / np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(i, point.tolist()) for i, point in enumerate(points)] + [(i, [0.35] * 8) for i in range(400, 480)]
    rows += [(500, None), (520, [0.0] * 8), (540, [float("nan")] * 8), (560, [None] * 8), (580, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for row in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(got[row.query_id])
    expected = exact([(r.vec_id, r.embedding) for r in table.collect()], 20)
    assert got.keys() == expected.keys()
    copies = [i for _, i in got[440] if i >= 400]
    assert copies == [i for i in range(400, 480) if i != 440][:len(copies)]  # of equal vectors the smallest ids
    assert np.mean([len({i for _, i in got[q]} & {i for _, i in expected[q]}) / 20 for q in expected]) > 0.95
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_outliers_and_small_groups_have_neighbours(spark):
    """Vectors far from a tight cone, and two opposite ones, still get all the neighbours there are."""
    draw = np.random.default_rng(5)
    cone = np.eye(16)[0] + 0.01 * draw.normal(size=(3000, 16))
    points = np.concatenate([cone, draw.normal(size=(40, 16))])
    opposite = np.concatenate([np.eye(16)[:1] + 0.01 * draw.normal(size=(10, 16)), -np.eye(16)[:1] + 0.01 * draw.normal(size=(10, 16))])
    for rows, asked, expected in ((points, F.col("vec_id") >= 3000, 40 * 20), (opposite, F.lit(True), 20 * 19), (np.array([[1.0], [-1.0]]), F.lit(True), 2)):
        table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
        assert neighbours.nearest(table, asked).count() == expected


def test_recall_on_given_vectors(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").orderBy("vec_id").collect()
    ids, matrix = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = jobs.nearest_vectors(spark, sf01).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    hits = []
    for row in got:
        scores = matrix @ matrix[np.searchsorted(ids, row.query_id)]
        scores[ids == row.query_id] = -np.inf
        hits.append(len(set(row.ids) & set(ids[np.argsort(-scores)[:20]].tolist())) / 20)
    assert len(got) == (ids % 20 == 0).sum() and np.mean(hits) > 0.9


def test_recall_on_evenly_spread_vectors(spark):
    """In many dimensions a neighbour's neighbours are hardly nearer than others; shorter vectors end in zeros."""
    points = np.random.default_rng(7).normal(size=(10_000, 64)).astype(np.float32)
    points[:500, 60:] = 0
    rows = [(i, row[:60 if i < 500 else 64].tolist()) for i, row in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    hits = []
    for row in got:
        scores = points.astype(float) @ points[row.query_id].astype(float)
        scores[row.query_id] = -np.inf
        hits.append(len(set(row.ids) & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert len(got) == 500 and np.mean(hits) > 0.9
