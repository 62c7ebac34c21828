"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes over training: it starts at
``weight * (1 + ramp)`` and ends at ``weight * (1 - ramp)``. Integrating that
schedule gives the words a source has delivered by each moment; inverting it
gives the moment at which each of its documents is due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantmetrics.session import allow_checkpoints

#: Parts of a source whose running totals are taken apart from each other.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[float], repeats: int) -> DataFrame:
    """Words to take from each source, from rows of ``source_key`` and ``source_size``.

    Sources in key order take ``weights`` and ``ramps`` in turn. The targets share
    the sum of all sizes by weight, but none exceeds ``repeats`` times its source;
    what that leaves over is shared among the others, again by weight. There is
    one row per source, so ranking them in one task is cheap.

    With the sources sorted by capacity per weight, those below a certain level
    are full and the others get the level times their weight. The level is the
    first at which the next source isn't full; those after it are lower.
    """
    def in_turn(values: Sequence[float]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                            (F.pmod(F.col("rank") - 1, F.lit(len(values))) + 1).cast("int"))

    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy("source_key")))
    ranked = ranked.select("source_key", "source_size", in_turn(weights).alias("weight"), in_turn(ramps).alias("ramp"),
                           (F.col("source_size") * float(repeats)).alias("most"))
    capacity = F.col("most") / F.col("weight")
    by_level = Window.orderBy(capacity, "source_key")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    level = F.max(F.when(capacity >= F.col("level"), F.col("level"))).over(everything)
    return levels.select("source_key", "source_size", "ramp",
                         F.coalesce(F.least("most", level * F.col("weight")), F.col("most")).alias("target"))


def due(delivered: Column, ramp: Column) -> Column:
    """Moment of training (0 to 1) by which a source has delivered this share of its words.

    The share delivered by moment t is (1 + ramp) t - ramp t^2; this is its inverse.
    """
    return 2 * delivered / (1 + ramp + F.sqrt(F.greatest(F.pow(1 + ramp, F.lit(2)) - 4 * ramp * delivered, F.lit(0.0))))


def _sized(documents: DataFrame, *keep: Column) -> DataFrame:
    """Words, source and place in a fixed shuffled order of each document."""
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))  # "~" sorts after "=": null is last
    shuffled = F.xxhash64("doc_id", "text")
    return documents.select(*keep, key.alias("source_key"), word_count(F.col("text")).alias("size"), shuffled.alias("shuffled"),
                            F.pmod(shuffled, F.lit(PARTS)).alias("part"))


def _part_starts(sized: DataFrame, weights: Sequence[float], ramps: Sequence[float], repeats: int) -> DataFrame:
    """For each part of a source, the words in the parts before it, and what is taken from the source."""
    parts = sized.groupBy("source_key", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source_key").agg(F.sum("part_size").alias("source_size")),
                             weights, ramps, repeats)
    before = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (parts.select("source_key", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("start"))
            .join(targets, "source_key"))


def _with_positions(sized: DataFrame, starts: DataFrame, repeats: int) -> DataFrame:
    """Adds ``positions``, the moments at which each document is due."""
    within = Window.partitionBy("source_key", "part").orderBy("shuffled", "size")
    earlier = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = sized.withColumn("earlier", earlier).join(starts, ["source_key", "part"])
    middle = F.col("start") + F.col("earlier") + F.col("size") / 2
    turns = F.array(*[middle + F.col("source_size") * turn for turn in range(repeats)])
    return placed.withColumn("positions", F.transform(F.filter(turns, lambda at: at < F.col("target")),
                                                      lambda at: due(at / F.col("target"), F.col("ramp"))))


def _checked(weights: Sequence[float], ramps: Sequence[float], repeats: int) -> None:
    if not 1 <= repeats or min(weights) <= 0 or max(map(abs, ramps)) > 1:
        raise ValueError("weights must be positive, ramps within -1 and 1, and repeats at least 1")


def plan_mix(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), ramps: Sequence[float] = (0.5, 0.0, -0.5),
             repeats: int = 3) -> DataFrame:
    """How often and when each document is due in the mix.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. Sources
    are ordered by code point, null last as a source of its own. Returns every row
    with ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words to take
    from its source), ``taken`` (words taken from it, repeats counted) and
    ``positions``, one moment from 0 to 1 for each time it is taken; the array is
    empty if it isn't. A source's documents are taken whole in a fixed shuffled
    order, again from the start when the source runs out, as long as their middle
    word lies within the target. Texts without words have size 0. An empty table
    gives an empty result. Each row counts on its own, also if ids repeat or are null.

    Running totals are taken within hashed parts of a source on top of the totals
    of the parts before, so a large source is spread over many tasks. Words are
    counted once, into the session's checkpoint folder.
    """
    _checked(weights, ramps, repeats)
    allow_checkpoints(documents.sparkSession)
    sized = _sized(documents, F.col("doc_id")).checkpoint()
    placed = _with_positions(sized, _part_starts(sized, weights, ramps, repeats), repeats)
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions")


def mix(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), ramps: Sequence[float] = (0.5, 0.0, -0.5),
        repeats: int = 3) -> DataFrame:
    """The documents of the mix in training order, each as often as it is taken, with their own columns.

    Every row is taken as ``plan_mix`` says, also if ids repeat or are null. Documents are placed where
    they are dealt out to the parts of their source, so none is looked up by its id.
    """
    _checked(weights, ramps, repeats)
    starts = _part_starts(_sized(documents), weights, ramps, repeats)
    whole = _sized(documents, F.struct(*documents.columns).alias("document"))
    due_at = _with_positions(whole, starts, repeats).select("document", "shuffled", F.explode("positions").alias("position"))
    return due_at.orderBy("position", "shuffled").select("document.*")
