"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes the documents that the stage before kept and returns a DataFrame;
between stages the documents are written as Parquet below the session's
``spark.checkpoint.dir`` and read again. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.llm import decontaminate, mixing, quality, sharding, simhash
from plantmetrics.session import run_dir
from plantmetrics.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier scores below 0.3."""
    model = quality.fit_rules(quality.labelled_sample(docs, read_table(spark, sf_dir, "labels"), "quality"), "quality")
    return docs.where(model.score(F.col("text")) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    copies = simhash.near_duplicates(docs, shingle=3, max_bits=3).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more is benchmark text."""
    found = decontaminate.with_benchmark_words(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~decontaminate.is_contaminated(F.col("found"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents by source weight, some repeatedly, in training order."""
    return mixing.mix(docs, weights=(1, 2, 3), repeats=3)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's ``shard`` of 24, and ``position``, which ascends in training order.

    Spark doesn't read files back in the order in which they were written, so the order is taken from
    the number of a document's file and its row in it. ``docs`` must come from Parquet files that Spark wrote.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    placed = docs.select("*", (F.shiftleft(part, 40) + F.col("_metadata.row_index")).alias("position"))
    return sharding.with_shard(placed, shards=24)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training shards of ``documents`` in a folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{step}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
