"""One function per named query: ``job(spark, folder) -> DataFrame`` over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantmetrics.llm import (
    decontaminate, divergence, main_text, mixing, neighbours, passages, quality, secrets, sharding, simhash, toxicity, vector_codes,
    warc,
)
from plantmetrics.session import run_dir
from plantmetrics.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in several documents: where, and in which document first."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without the parts around the article."""
    pages = read_table(spark, folder, "pages")
    text = main_text.main_text(F.col("html"), main_text.fit_labeller(pages))
    return pages.select("page_id", "url", text.alias("text")).select("*", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents that aren't held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_score(quality.labelled_sample(documents, read_table(spark, folder, "labels"), "toxic"))
    scored = documents.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in 13-word windows of benchmark items, and whether they are too many."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.col("found.items")
    return found.select("doc_id", "found.n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents that aren't held out."""
    documents = read_table(spark, folder, "documents")
    model = quality.fit_rules(quality.labelled_sample(documents, read_table(spark, folder, "labels"), "quality"), "quality")
    scored = documents.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.select("*", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Likely secrets in every document: counts of the known forms, their digest, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda x: x["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.listed(known), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"), count("entropy"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document among 24, its place in the shard, and its shard among 25."""
    placed = sharding.shard_slots(read_table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of documents within 3 bits of each other."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes from every document, with sources weighted 1, 2 and 3 in turn.

    Sorted by the moment at which a document is first due; documents that aren't taken come last.
    """
    plan = mixing.plan_mix(read_table(spark, folder, "documents"), weights=(1, 2, 3), repeats=3)
    first = F.when(F.size("positions") > 0, F.element_at("positions", 1))
    return (plan.select("doc_id", "size", "source_size", "target", "taken", F.array_min(F.array(first)).alias("first_due"))
            .orderBy(F.col("first_due").asc_nulls_last(), "doc_id"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of 16 bytes for every complete vector, how far it is from the vector, and the digest of the codebooks."""
    coded, books = vector_codes.vector_codes(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return coded.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it stands in web archives that are written and read back: payload, and whether it repeats another's."""
    archives = run_dir(spark, "web-archives")
    warc.write_archives(read_table(spark, folder, "pages").withColumnRenamed("page_id", "capture_id"), archives)
    captures = warc.transactions(warc.read_records(spark, archives)).select(
        F.col("metadata.fields")["capture-id"].cast("long").alias("capture_id"), "type", "payload_bytes", "payload_digest")
    return warc.with_originals(captures).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Words that set each source of a language apart, and how far it is from the other sources."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
