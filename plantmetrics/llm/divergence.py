"""How the sources of a language differ in their words.

A word's share in a source is compared with its share in another source or in the
whole language. Shares depend only on how often a word stands there, and most words
are rare, so words with equal counts form one cell and are measured together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantmetrics.session import allow_checkpoints

#: Different words that a task remembers before it passes their counts on.
REMEMBERED = 500_000
#: What shares are measured in: one part in a thousand million.
WHOLE = 1_000_000_000

#: For each byte of a text in UTF-8: ASCII letters in lower case, other ASCII as a space, the rest as it is.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, in lower case, and non-ASCII characters."""
    return text.translate(_LETTERS).split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word stands in a task's texts, and in how many of them, by language and source."""
    uses: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for (lang, source), (count, texts) in uses.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(count), pa.string()), pa.array([source] * len(count), pa.string()),
                 pa.array(list(count), pa.binary()).cast(pa.string()), pa.array(list(count.values()), pa.int64()),
                 pa.array([texts[word] for word in count], pa.int64())], ["lang", "source", "term", "n", "texts"])
        uses.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            count, texts = uses.setdefault((lang, source), (Counter(), Counter()))
            found = words(text)
            count.update(found)
            texts.update(set(found))
            if len(count) > REMEMBERED or sum(len(c) for c, _ in uses.values()) > REMEMBERED:
                yield from told()
    yield from told()


def share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a word that stands ``count`` times among ``total`` words of ``terms`` kinds, with one added to each count."""
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, (total + terms).cast("decimal(20,0)"))


def gap(share_here: Column, share_there: Column) -> Column:
    """Squared difference of two shares in relation to the second, rounded down."""
    return F.call_function("div", (share_here - share_there) * (share_here - share_there), share_there)


def vocabulary(documents: DataFrame, least_texts: int) -> DataFrame:
    """Words in at least ``least_texts`` texts of a language: ``lang``, ``term``, ``total`` and ``uses`` (source, n)."""
    counted = documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _count_words, "lang string, source string, term string, n long, texts long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("uses"), F.sum("n").alias("total"), F.sum("texts").alias("texts"))
            .where(F.col("texts") >= least_texts).drop("texts"))


def telling_words(kept: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """The ``most`` words of each source whose share exceeds that in the language by most.

    Cells of equal counts are ranked by their value with the number of words before
    them; only cells that reach the first ``most`` places are joined with their words.
    """
    uses = kept.select("lang", "term", "total", F.inline("uses"))
    here, there = share(F.col("n"), F.col("words"), F.col("terms")), share(F.col("total"), F.col("lang_words"), F.col("terms"))
    cells = (uses.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("members")).join(sources, ["lang", "source"])
             .select("lang", "source", "n", "total", "members", here.alias("here"), there.alias("there")).where("here > there")
             .select("lang", "source", "n", "total", "members", gap(F.col("here"), F.col("there")).alias("value")))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("members").alias("members"))
              .withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= most))
    before = F.coalesce(F.sum("members").over(best_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = values.withColumn("before", before).where(F.col("before") < most).select("lang", "source", "value", "before")
    named = cells.join(reached, ["lang", "source", "value"]).drop("members").join(uses, ["lang", "source", "n", "total"])
    by_name = Window.partitionBy("lang", "source", "value").orderBy("term")
    ranked = named.withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= most)
    return (ranked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value",
                          (F.col("before") + F.col("place")).cast("int").alias("rank")).where(F.col("rank") <= most))


def source_gaps(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """How far each source is from each other source of its language, over all kept words.

    Words with equal uses are counted together. Words that stand in both sources are
    counted in their cell (n here, m there) and taken out of those with no use in one of
    them; so only sources that share a word are ever paired for it.
    """
    other = sources.select("lang", F.col("source").alias("item"), F.col("words").alias("item_words"))
    pairs = sources.join(other, "lang").where("source <> item").select("lang", "source", "item", "words", "item_words", "terms")
    alike = kept.groupBy("lang", "uses").agg(F.count("*").alias("members"))
    single = alike.select("lang", "members", F.inline("uses")).groupBy("lang", "source", "n").agg(F.sum("members").alias("members"))
    both = (alike.select("lang", "members", "uses", F.inline("uses")).select("lang", "members", "source", "n", F.explode("uses").alias("use"))
            .where("source <> use.source").groupBy("lang", "source", F.col("use.source").alias("item"), "n", F.col("use.n").alias("m"))
            .agg(F.sum("members").alias("members")))

    def cells(rows: DataFrame, *counts: tuple[str, str, str]) -> DataFrame:
        return rows.select("lang", "source", "item", F.inline(F.array(*[
            F.struct(F.expr(n).cast("long").alias("n"), F.expr(m).cast("long").alias("m"), F.expr(members).cast("long").alias("members"))
            for n, m, members in counts])))

    names = pairs.select("lang", "source", "item")
    counted = (cells(both, ("n", "m", "members"), ("n", "0", "-members"), ("0", "m", "-members"), ("0", "0", "members"))
               .union(cells(names.join(single, ["lang", "source"]), ("n", "0", "members"), ("0", "0", "-members")))
               .union(cells(names.join(single.withColumnRenamed("source", "item"), ["lang", "item"]), ("0", "n", "members"), ("0", "0", "-members")))
               .union(cells(pairs, ("0", "0", "terms")))
               .groupBy("lang", "source", "item", "n", "m").agg(F.sum("members").alias("members")).where("members > 0"))
    here, there = share(F.col("n"), F.col("words"), F.col("terms")), share(F.col("m"), F.col("item_words"), F.col("terms"))
    summed = (counted.join(pairs, ["lang", "source", "item"]).withColumn("value", F.col("members") * gap(here, there))
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (names.join(summed, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0).cast("long")))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank")))


def source_divergence(documents: DataFrame, least_texts: int = 3, most_terms: int = 200) -> DataFrame:
    """What sets each source of a language apart.

    Takes ``text``, ``lang`` and ``source``; null counts as empty, and other columns are
    ignored. Words are runs of ASCII letters, in lower case, and non-ASCII characters;
    those in fewer than ``least_texts`` texts of a language are left out. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``,
    ``item`` is each other source of the language and ``value`` the distance from it; in
    part ``term``, it is one of the ``most_terms`` words whose share is most above that in the
    language. All values are whole numbers without rounding errors, and equal ones are
    ranked by the bytes of ``item``. Repeated rows count each. Sources without any kept
    word still get their distances, 0 if the language has none. An empty table gives
    an empty result.
    """
    allow_checkpoints(documents.sparkSession)
    filled = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    kept = vocabulary(filled, least_texts).checkpoint()
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_words"))
    used = kept.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("words"))
    sources = (filled.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
               .na.fill(0, ["words", "terms", "lang_words"]).checkpoint())
    return source_gaps(kept, sources).union(telling_words(kept, sources, most_terms))
