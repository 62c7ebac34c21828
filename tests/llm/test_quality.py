"""The quality classifier on held-out documents, and rows out of the ordinary."""

from __future__ import annotations

from plantmetrics.llm import jobs, quality
from pyspark.sql import functions as F


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL")
    scores = jobs.quality_scores(spark, sf001).cache()
    assert scores.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert scores.where("score IS NULL OR score < 0 OR score > 1").isEmpty()
    right, count = (scores.where("held_out").join(labels, "doc_id")
                    .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first())
    assert count > 40 and right > 0.9


def test_rules_follow_every_path():
    text = """RandomForestClassificationModel
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    Predict: 1.0"""
    a, b = ("a", False, 0.5), ("b", False, 2.0)
    assert quality.rules_of(text, ["a", "b"]) == [(a,), (a, b), (a, ("b", True, 2.0)), (("a", True, 0.5),)]


def test_one_label_no_label_and_odd_texts(spark):
    texts = spark.createDataFrame([(None,), ("",), (" ",), ("x" * 100_000,), ("\n" * 50,), ("a b",)], "text string")
    for rows, low, high in (([], 0.4, 0.6), ([("a", 1)] * 3, 0.6, 1.0), ([("a", 0)] * 3, 0.0, 0.4)):
        model = quality.fit_rules(spark.createDataFrame(rows, "text string, good int"), "good")
        assert all(low <= row.s <= high for row in texts.select(model.score(F.col("text")).alias("s")).collect())
    fitted = quality.fit_rules(spark.createDataFrame([("plain words here", 1), ("###&&&", 0)] * 40, "text string, good int"), "good")
    assert all(0 <= row.s <= 1 for row in texts.select(fitted.score(F.col("text")).alias("s")).collect())
