"""Passages repeated across documents, found by content-defined chunks.

A gear hash rolls over the bytes of a text. Where the hash at the start of a word is
lower than at its neighbours, the text may be cut. A cut depends only on the words
around it, so inserted text shifts nothing: a passage is cut alike wherever it
stands. Chunks run from a cut to the first one far enough on and are compared by
digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Least words in a chunk.
CHUNK_WORDS = 12
#: Words on either side whose hashes a cut must undercut.
REACH = 3
_GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the hash ``h = 2 h + gear[byte]`` modulo 2^32, which forgets a byte after 32 more.

    Sums over 1, 2, 4, ... bytes are added up, so all positions are computed at once.
    """
    hashes = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        longer = hashes.copy()
        longer[span:] += hashes[:-span] << np.uint32(span)
        hashes = longer
    return hashes


def chunk_bounds(data: np.ndarray, least: int = CHUNK_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every chunk of at least ``least`` words. Chunks overlap; a shorter text has none."""
    space = data <= 0x20
    words = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(data) else np.zeros(0, np.int64)
    if len(words) < least:
        return words[:0], words[:0]
    before = np.concatenate([[0], gear_hashes(data)]).astype(np.int64)[words]  # of the text up to the word
    far = np.full(REACH, 2**32)
    padded, lowest = np.concatenate([far, before, far]), np.ones(len(words), bool)
    for by in range(1, REACH + 1):
        lowest &= (before < padded[REACH - by:len(padded) - REACH - by]) & (before <= padded[REACH + by:len(padded) - REACH + by])
    cuts = np.union1d(np.flatnonzero(lowest), [0, len(words)])
    ends = np.searchsorted(cuts, cuts + least)
    last = cuts[cuts <= len(words) - least][-1:]  # its chunk also takes in what follows the last cut
    cuts, ends = np.append(cuts[ends < len(cuts)], last), np.append(cuts[ends[ends < len(cuts)]], len(words))
    return words[cuts], np.append(words, len(data))[ends]


def chunks(text: Column, least: int = CHUNK_WORDS) -> Column:
    """Digest, start and end (in characters) of every chunk of a text; null has none."""

    @F.arrow_udf("array<struct<digest:binary,start:int,end:int>>")
    def cut(texts: pa.Array) -> pa.Array:
        digests, starts, ends, offsets = [], [], [], [0]
        for text in texts:
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            data = np.frombuffer(raw, np.uint8)
            first, last = chunk_bounds(data, least)
            digests += [xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(first.tolist(), last.tolist())]
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]).astype(np.int32)
            starts.append(characters[first])
            ends.append(characters[last])
            offsets.append(len(digests))
        spans = [pa.array(digests, pa.binary()), *(pa.array(np.concatenate(each or [np.zeros(0, np.int32)]), pa.int32()) for each in (starts, ends))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(spans, ["digest", "start", "end"]))

    return cut(text)


def repeated_passages(documents: DataFrame, least: int = CHUNK_WORDS) -> DataFrame:
    """Every passage of a document that also stands in another one.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``start`` and ``end`` (characters from 0, end exclusive) and ``first_doc_id``, the
    smallest id of a document that holds some chunk of the passage; it is the
    document's own where the passage is first met. Repeats within one document don't
    count, nor do texts of fewer than ``least`` words. Up to about ten words at either
    end of a passage lie outside its chunks. Rows without ``doc_id`` are left out.

    Digests are first counted where they arise, so that a passage found everywhere
    shrinks to a few rows; only then are the repeated ones joined to their places.
    """
    places = (documents.where("doc_id IS NOT NULL").select("doc_id", F.explode(chunks(F.col("text"), least)).alias("chunk"))
              .select("doc_id", "chunk.*"))
    repeated = (places.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
                .where("first_doc_id < last_doc_id").select("digest", "first_doc_id"))
    found = places.join(repeated, "digest").select("doc_id", "start", "end", "first_doc_id")
    # Overlapping and touching chunks of a document make one passage.
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = found.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    return (opened.withColumn("passage", F.sum("opens").over(order)).groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
            .drop("passage"))


def without_repeats(documents: DataFrame, least: int = CHUNK_WORDS) -> DataFrame:
    """The documents with repeated passages cut from all but the document where each is first met."""
    later = (repeated_passages(documents, least).where("first_doc_id < doc_id").groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts")))  # bounded by the document's length
    whole = documents.select("doc_id", F.struct(*documents.columns).alias("document")).join(later, "doc_id", "left")
    text = F.col("document.text")

    def keep(state: Column, span: Column) -> Column:
        kept = F.concat(state["kept"], F.substring(text, state["at"] + 1, span["start"] - state["at"]))
        return F.struct(span["end"].alias("at"), kept.alias("kept"))

    rest = F.aggregate("cuts", F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")), keep,
                       lambda state: F.concat(state["kept"], F.substring(text, state["at"] + 1, F.length(text))))
    return whole.select(F.col("document").withField("text", F.coalesce(rest, text)).alias("document")).select("document.*")
