"""The whole pipeline on made-up tables, with null and repeated ids, and a large source in several files."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest
from plantmetrics.llm import mixing
from plantmetrics.session import run_dir
from plantmetrics.sources import read_table


def test_every_row_is_mixed_on_its_own(spark):
    rows = [(1, "a b c", "s", "one"), (1, "d e f", "s", "two"), (None, "g h i", "s", "three"), (None, "g h i", "s", "three"), (2, "j k l", "s", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, position string")
    got = mixing.mix(table, weights=(1,), repeats=1).collect()
    assert Counter(map(tuple, got)) == Counter(rows)


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents of good and bad prose; some share an id or have none, and some lack other columns."""
    rng, folder = random.Random(9), run_dir(spark, "corpus")
    words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    documents, labels = [], []
    for i in range(3000):
        good = i % 4 > 0
        text = " ".join(rng.choice(words) for _ in range(rng.randint(30, 120))) + "." if good else "@@ %% 99 " * rng.randint(3, 30)
        documents.append((i, text, rng.choice(["en", None]), rng.choice("xxxyz"), len(text)))
        labels.append((i, int(good), 0))
    documents += [(None, documents[1][1] + " more words here", None, None, None), (None, " ".join(words[:90]), None, None, None),
                  (7, " ".join(words[100:190]), "en", "y", 1), (9001, None, None, "z", None), (9002, "", None, "z", 0), (9003, documents[2][1], "en", "x", 1)]
    benchmark = " ".join(words[500:540])
    documents.append((9004, f"{benchmark}.", "en", "x", 1))
    for name, rows, schema in (("documents", documents, "doc_id long, text string, lang string, source string, n_chars int"),
                               ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", [(1, benchmark), (2, None)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).repartition(6).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_pipeline_keeps_clean_rows_and_their_order(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    names = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, path = docs, run_dir(spark, f"stage-{number}")
        stage(spark, docs, corpus).write.parquet(path)
        docs = spark.read.parquet(path)
        if name == "source mixing":
            mixed = [tuple(row) for row in stage(spark, before, corpus).collect()]
    assert docs.columns == [*names, "position", "shard"]
    rows = sorted(docs.collect(), key=lambda row: row.position)
    assert [tuple(row)[:5] for row in rows] == mixed  # training order survives
    kept = {row.doc_id for row in rows}
    assert None in kept and 9004 not in kept and len(kept & {2, 9003}) <= 1
    assert sum(i is not None and i < 3000 and i % 4 == 0 for i in kept) < 40
    assert {row.shard for row in rows} == set(range(24))
