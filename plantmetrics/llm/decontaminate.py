"""Benchmark decontamination by Wu-Manber search for many word sequences at once.

Texts are words, and words are the search's symbols: a pattern is a run of
consecutive benchmark words. A table of two-word blocks says how far the search
may jump after seeing a block, so most words of a clean document are never looked
at. Where a block ends some pattern, the patterns with that ending and the same
beginning are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantmetrics.session import allow_checkpoints

#: Patterns sent to the executors at once; a larger benchmark is searched for in several passes.
PATTERNS_AT_ONCE = 200_000
FOUND = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"

# ASCII letters and digits and everything beyond ASCII are word characters; capitals become small letters.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_WORD_BYTES).split() if text else []


def windows_of(words: list[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    """Every run of ``length`` words; a shorter text is one window, and a text without words has none."""
    if words:
        for at in range(max(1, len(words) - length + 1)):
            yield tuple(words[at:at + length])


class WordSearch:
    """Finds all occurrences of patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.jump = self.length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, self.length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, self.jump), self.length - end)
            same_ending = self.endings.setdefault(pattern[-self.block:], {})
            same_ending.setdefault(pattern[:self.block], []).append((pattern, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each occurrence, in order."""
        end, block, shifts, jump = self.length, self.block, self.shifts, self.jump
        while end <= len(words):
            ending = tuple(words[end - block:end])
            shift = shifts.get(ending, jump)
            if shift:
                end += shift
                continue
            start = end - self.length
            for pattern, items in self.endings[ending].get(tuple(words[start:start + block]), ()):
                if pattern == tuple(words[start:end]):
                    yield start, items
            end += 1


def _searches(items: list[tuple[str | None, list[tuple[bytes, ...]]]]) -> list[WordSearch]:
    """One search per pattern length, so that a short item doesn't shorten the jumps of the others."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, windows in items:
        for window in windows:
            owners = by_length.setdefault(len(window), {}).setdefault(window, set())
            if item is not None:
                owners.add(item)
    return [WordSearch(patterns) for patterns in by_length.values()]


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _search_pass(items: list) -> Column:
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searches = _searches(items)
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                          ("items", pa.list_(pa.string()))])
        for texts, earlier in batches:
            rows = []
            for text, before in zip(texts, earlier):
                # A buffer's bytes are read one text at a time, so long texts aren't all copied at once.
                words = words_of(text.as_buffer().to_pybytes() if text.is_valid else None)
                spans, owners = [], set()
                for each in searches:
                    for start, of in each.find(words):
                        spans.append((start, start + each.length - 1))
                        owners |= of
                if before.is_valid:
                    before = before.as_py()
                    spans += [(x["first"], x["last"]) for x in before["spans"]]
                    owners |= set(before["items"])
                rows.append({"n_words": len(words), "spans": [{"first": a, "last": b} for a, b in _merged(spans)],
                             "items": sorted(owners)})
            yield pa.array(rows, kind)

    return search


def benchmark_passes(benchmark: DataFrame, length: int, at_once: int) -> Iterator[tuple[list, bool]]:
    """The benchmark's items with their windows, in lists of at most ``at_once`` windows, and whether more follow."""
    passed, count = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        windows = windows_of(words_of(row.text.encode() if row.text else None), length)
        while some := list(islice(windows, at_once - count)):
            passed.append((row.item_id, some))
            count += len(some)
            if count == at_once:
                yield passed, True
                passed, count = [], 0
    yield passed, False


def with_benchmark_words(documents: DataFrame, benchmark: DataFrame, length: int = 13, at_once: int = PATTERNS_AT_ONCE) -> DataFrame:
    """Adds ``found``: which words of ``text`` stand in windows of ``length`` consecutive words of benchmark items.

    ``benchmark`` has ``item_id`` and ``text``; an item of fewer words is one window,
    and null or wordless items have none. ``found`` is a struct: ``n_words``;
    ``spans``, the first and last word of each hit stretch, counted from 0; ``items``,
    the ids of the items found as sorted strings (an item without id still marks
    words). A null text has no words.

    The benchmark is read on the driver and sent out in passes of bounded size. Each
    pass but the last writes its hits into the session's checkpoint folder before the
    next one starts, so that no task holds more than one. Hits are kept by the text's
    digest: equal texts have equal hits, whatever the ids of their documents.
    """
    nothing, digest, hits = F.lit(None).cast(FOUND), F.sha2("text", 256), []
    for items, more in benchmark_passes(benchmark, length, at_once):
        search = _search_pass(items)
        del items
        if more:
            allow_checkpoints(documents.sparkSession)
            # Called nondeterministic, the search isn't repeated for the filter.
            found = documents.select(digest.alias("digest"), search.asNondeterministic()(F.col("text"), nothing).alias("found"))
            hits.append(found.where(F.size("found.spans") > 0).dropDuplicates(["digest"]).checkpoint())
            del search
    if not hits:
        return documents.withColumn("found", search(F.col("text"), nothing))
    earlier = F.struct(F.first("found.n_words").alias("n_words"), F.flatten(F.collect_list("found.spans")).alias("spans"),
                       F.flatten(F.collect_list("found.items")).alias("items"))
    merged = reduce(DataFrame.union, hits).groupBy("digest").agg(earlier.alias("earlier"))
    joined = documents.withColumn("digest", digest).join(merged, "digest", "left")
    return joined.select(*documents.columns, search(F.col("text"), F.col("earlier")).alias("found"))


def hit_words(found: Column) -> Column:
    """Number of words in the hit stretches."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)


def is_contaminated(found: Column) -> Column:
    """Whether a twentieth of the words or more are benchmark words."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= found["n_words"])


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id``, ``found`` (see :func:`with_benchmark_words`), ``n_hit`` and ``contaminated`` of every document."""
    found = with_benchmark_words(documents.select("doc_id", "text"), benchmark, length)
    return found.select("doc_id", "found", hit_words(F.col("found")).alias("n_hit"), is_contaminated(F.col("found")).alias("contaminated"))
