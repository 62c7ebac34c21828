"""Secrets in text: known forms, and strings that are too random to be words.

All of it is column expressions. Known forms are found by pattern. Other long
strings are candidates; a window slides over each of them, and the Shannon entropy
of its characters is kept current from their counts as one enters and one leaves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of span in the order in which ties are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "entropy": r"[A-Za-z0-9+/_=-]{20,}",
}
#: Characters in the sliding window.
WINDOW = 20
#: Form of a candidate, and the entropy in bits above which a window of it is random. First match decides.
CLASSES = (
    (r"^[0-9]+$", 3.1),
    (r"^[0-9a-fA-F]+$", 3.2),
    (r"^[A-Za-z_=/+-]+$", 3.8),
    (r"", 3.9),
)
#: Forms of whole candidates that are no secrets: identifiers, and paths and names joined by dashes.
IDENTIFIERS = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[a-z0-9]++(?:[/_-][a-z0-9]++){3,}+$",
)
#: What makes the most random window of a candidate harmless: placeholders and counted-up characters.
ALLOWED = (
    r"(?i)example|placeholder|changeme|dummy|your[_-]",
    r"(?i)abcdefgh|01234567|12345678|(.)\1{5}",
)


def matches_of(kind: str) -> Column:
    """All matches of a kind in ``text``, from the column named for it, in order, each with the length of the text since the one before.

    ``counts`` tells those that fail the form's further conditions; only candidates keep their text.
    """
    pattern, order = PATTERNS[kind], KINDS.index(kind)
    found = F.col(kind)
    gaps = F.slice(F.split("text", pattern, -1), F.lit(1), F.size(found))

    def piece(pair: Column, at: Column) -> Column:
        match = pair["match"]
        counts = F.length(F.regexp_extract(match, ASSIGN, 2)) >= 8 if kind == "assign" else F.lit(True)
        return F.struct(F.lit(order).alias("order"), at.alias("at"), F.length(pair["gap"]).alias("gap"), F.length(match).alias("length"),
                        counts.alias("counts"), (match if kind == "entropy" else F.lit(None).cast("string")).alias("candidate"))

    return F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match")), piece)


def most_random_window(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy (``bits``) of any ``window`` neighbouring ASCII characters, and where the first such window ends (``end``).

    With n of ``window`` characters alike, a character adds n log n to a sum; entropy
    is log(window) less that sum over the window. Characters leave and enter one at a time, and only the
    count of that character changes. A full window is measured when the next character leaves.
    """
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    pairs = F.slice(F.arrays_zip(F.concat(F.array_repeat(F.lit(-1), window), codes).alias("leaves"), codes.alias("enters")), F.lit(1), F.length(string))
    moves = F.filter(F.flatten(F.transform(pairs, lambda pair: F.array(
        F.struct(pair["leaves"].alias("code"), F.lit(-1).alias("by")), F.struct(pair["enters"].alias("code"), F.lit(1).alias("by"))))),
        lambda move: move["code"] >= 0)
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])

    def measured(state: Column) -> tuple[Column, Column]:
        # Sums differ by rounding along the string, so only a clear gain moves the window.
        better = (state["size"] == window) & (state["total"] < state["least"] - 1e-9)
        return F.when(better, state["total"]).otherwise(state["least"]), F.when(better, state["at"]).otherwise(state["end"])

    def step(state: Column, move: Column) -> Column:
        code, by, counts = move["code"], move["by"], state["counts"]
        count = F.element_at(counts, code + 1)
        least, end = measured(state)
        return F.struct(
            (state["at"] + F.greatest(by, F.lit(0))).alias("at"), (state["size"] + by).alias("size"),
            F.concat(F.slice(counts, F.lit(1), code), F.array(count + by), F.slice(counts, code + 2, F.lit(128))).alias("counts"),
            (state["total"] + F.element_at(weights, count + by + 1) - F.element_at(weights, count + 1)).alias("total"),
            least.alias("least"), end.alias("end"))

    def finish(state: Column) -> Column:
        least, end = measured(state)
        return F.struct((math.log2(window) - least / window).alias("bits"), end.alias("end"))

    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("size"), F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float(window * math.log2(window))).alias("least"), F.lit(window).alias("end"))
    return F.aggregate(moves, start, step, finish)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` neighbouring ASCII characters."""
    return most_random_window(string, window)["bits"]


def _fits(string: Column, patterns: Sequence[str]) -> Column:
    return reduce(or_, (string.rlike(pattern) for pattern in patterns), F.lit(False))


def find_secrets(documents: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Spans of likely secrets in every document.

    Takes ``doc_id`` and ``text``; other columns are ignored and null texts are empty.
    Returns ``doc_id`` and ``spans``, an array of ``start``, ``order`` (place in
    ``KINDS``), ``kind`` and ``end``, sorted, in characters from 0 with the end
    exclusive. Matches of a known form don't overlap others of that form. Strings that are too random for their
    class of characters are reported unless they overlap a known form, are identifiers, or have a pattern of
    ``allowed`` in their most random window. Every row gets its result, also if ids repeat or are null.

    Texts are scanned where they lie. Only the places of matches are shuffled, by row; the work for a text grows with
    its length and its number of matches.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    # Matches are columns of their own, which keeps Spark from searching again for each use.
    matched = [F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(kind) for kind, pattern in PATTERNS.items()]
    found = (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", text).select("*", *matched)
             .select("row", "doc_id", F.explode_outer(F.concat(*[matches_of(kind) for kind in KINDS])).alias("match"))
             .select("row", "doc_id", "match.*"))
    # A candidate that holds a known form overlaps it, so it needn't be measured.
    settled = _fits(F.col("candidate"), [*IDENTIFIERS, ASSIGN.removesuffix("+)") + "{8,})", PATTERNS["access"], PATTERNS["hex"]])
    sharpest = F.when(F.col("candidate").isNotNull() & ~settled, most_random_window(F.col("candidate")))
    limit = reduce(lambda others, own: F.when(F.col("candidate").rlike(own[0]), F.lit(own[1])).otherwise(others), reversed(CLASSES), F.lit(math.inf))
    window = F.substring(F.col("candidate"), F.col("sharpest.end") - WINDOW + 1, F.lit(WINDOW))
    random = F.coalesce((F.col("sharpest.bits") > limit) & ~_fits(window, allowed), F.lit(False))
    judged = (found.withColumn("sharpest", sharpest)
              .withColumn("counts", F.when(F.col("candidate").isNull(), F.col("counts")).otherwise(random)).drop("candidate", "sharpest"))

    by_kind = Window.partitionBy("row", "order").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (judged.repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(by_kind).cast("int"))
              .withColumn("start", F.col("end") - F.col("length")))
    known = F.col("counts") & (F.col("order") < KINDS.index("entropy"))
    until, since = (Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
                    for order in (["start", "order"], [F.desc("start"), "order"]))
    overlaps = ((F.col("order") == KINDS.index("entropy"))
                & (F.coalesce(F.max(F.when(known, F.col("end"))).over(until) > F.col("start"), F.lit(False))
                   | F.coalesce(F.min(F.when(known, F.col("start"))).over(since) < F.col("end"), F.lit(False))))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("order") + 1)
    span = F.when(F.col("counts") & ~F.col("overlaps"), F.struct("start", "order", kind.alias("kind"), "end"))
    return placed.withColumn("overlaps", overlaps).groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans")).drop("row")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
