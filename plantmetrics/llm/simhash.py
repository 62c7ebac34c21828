"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

Two fingerprints that differ in at most ``max_bits`` of 64 bits agree on at least
one of ``max_bits + 1`` blocks. So the trie is built once for each block with the
block's bits on top: subtrees that differ there needn't meet, and each subtree is
joined with itself in a task. The join walks pairs of nodes down together, adds up
the bits in which they differ and drops a pair that exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantmetrics.session import allow_checkpoints

#: Fingerprints of a subtree that one task joins at once; larger subtrees are divided by further bits.
SUBTREE = 512
_BYTE_LOWS = np.uint64(0x0101010101010101)


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z in lower case. A bit is set
    if it is set in over half of the hashes of all runs of ``shingle`` words. A
    shorter text is one run; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    runs = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[start:end - 1], 42) for start, end in zip([0, *ends], ends[-runs:])), np.uint64, runs)
    # Eight bits at a time, one to each byte; a byte can count to 255.
    counts = np.stack([np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_LOWS, np.arange(0, runs, 255))
                       .astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64) for bit in range(8)], axis=1)
    return int(np.packbits(2 * counts.ravel() > runs, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash fingerprint of a text column; null counts as empty."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_buffer().to_pybytes(), shingle) if text.is_valid else 0 for text in texts], pa.int64())

    return prints(text)


def close_pairs(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints that differ in at most ``max_bits`` bits, within each of several tries.

    A trie is a range of distinct fingerprints in rising order, and so is each of its
    nodes. All tries are walked at once, level by level.
    """
    pairs = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])  # two nodes and the bits they differ in
    for bit in range(63, -1, -1):
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        left, left_end, right, right_end, differ = pairs
        left_mid = left_end - (ones[left_end] - ones[left])
        right_mid = right_end - (ones[right_end] - ones[right])
        two = left != right  # a node paired with itself has only one mixed pair of children
        pairs = np.concatenate([
            np.stack([left, left_mid, right, right_mid, differ]),
            np.stack([left_mid, left_end, right_mid, right_end, differ]),
            np.stack([left, left_mid, right_mid, right_end, differ + 1]),
            np.stack([left_mid, left_end, right, right_mid, differ + 1])[:, two],
        ], axis=1)
        left, left_end, right, right_end, differ = pairs
        alone = (left == right) & (left_end - left == 1)
        pairs = pairs[:, (left < left_end) & (right < right_end) & (differ <= max_bits) & ~alone]
    return pairs[0], pairs[2]


def smallest_reachable(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest one reachable by the links."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if (label == before).all():
            return label


def _divide(mask: int, parts: int) -> list[int]:
    """The mask with each of ``parts`` blocks of the bits it leaves free."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << int(bit) for bit in block) for block in np.array_split(free, parts) if len(block)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _links_in(max_bits: int):
    """Joins subtrees given as rows of arrays; links each fingerprint to one that it reaches, not to all."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(groups: list) -> pa.RecordBatch:
            sizes = np.array([len(group) for group in groups])
            rows = np.concatenate(groups)
            prints, nodes, trie = rows[:, 0].astype(np.uint64), rows[:, 1], np.repeat(np.arange(len(groups)), sizes)
            order = np.lexsort((prints, trie))
            ends = np.cumsum(sizes)
            label = smallest_reachable(len(rows), *close_pairs(prints[order], ends - sizes, ends, max_bits))
            linked = label != np.arange(len(rows))
            nodes = nodes[order]
            return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], ["left", "right"])

        for batch in batches:
            groups, held = [], 0
            for members in batch.column(0):
                fields = members.values
                groups.append(np.stack([fields.field(0).to_numpy(), fields.field(1).to_numpy()], axis=1))
                held += len(fields)
                if held >= 16 * SUBTREE:
                    yield joined(groups)
                    groups, held = [], 0
            if groups:
                yield joined(groups)

    return link


def fingerprint_links(nodes: DataFrame, max_bits: int = 3, subtree: int = SUBTREE) -> DataFrame:
    """Links between distinct fingerprints, enough to connect all that differ in at most ``max_bits`` bits.

    ``nodes`` has distinct ``fingerprint`` and ``node`` (an id) as long. Returns
    ``left`` and ``right`` node ids. A subtree of more than ``subtree`` fingerprints
    is divided by blocks of its free bits, by the same argument as the whole, until
    all are small enough; so no task gets more than that at once, however alike the
    fingerprints are.
    """
    masks, links = [0], None
    rows = nodes.select("fingerprint", "node", F.lit(0).cast("long").alias("mask"))
    while masks:
        finer = {mask: _divide(mask, max_bits + 1) for mask in masks}
        choices = F.lit(None).cast("array<bigint>")
        for mask, parts in finer.items():
            choices = F.when(F.col("mask") == _signed(mask), F.array(*[F.lit(_signed(m)).cast("long") for m in parts])).otherwise(choices)
        rows = (rows.withColumn("mask", F.explode(choices))
                .withColumn("prefix", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        sizes = rows.groupBy("mask", "prefix").agg(F.count("*").alias("members")).where("members > 1").checkpoint()
        small = (rows.join(sizes.where(F.col("members") <= subtree), ["mask", "prefix"])
                 .groupBy("mask", "prefix").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
                 .select("members").mapInArrow(_links_in(max_bits), "left long, right long"))
        links = small if links is None else links.union(small)
        large = sizes.where(F.col("members") > subtree)
        deeper = {row.mask for row in large.select("mask").distinct().collect()}  # one row per mask
        masks = [mask for parts in finer.values() for mask in parts if _signed(mask) in deeper]
        rows = rows.join(large, ["mask", "prefix"]).select("fingerprint", "node", "mask")
    return links


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``component``.

    Every round, nodes take the smallest label of their neighbours and then the label
    of that label, so labels travel ever further. Rounds end when nothing changes;
    each one is written to the checkpoint folder.
    """
    edges = links.union(links.select("right", "left")).distinct().checkpoint()
    labels = (edges.groupBy(F.col("left").alias("node"))
              .agg(F.least(F.min("right"), F.first("left")).alias("component")).checkpoint())
    while True:
        near = (edges.join(labels, edges["right"] == labels["node"])
                .groupBy(F.col("left").alias("node")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via")).checkpoint()
        target = nearer.select(F.col("node").alias("via"), F.col("via").alias("further"))
        moved = (nearer.join(target, "via", "left")
                 .select("node", "old", F.least("via", F.coalesce("further", "via")).alias("component")).checkpoint())
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3, subtree: int = SUBTREE) -> DataFrame:
    """Fingerprint and group of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``fingerprint`` (long) and ``component_id``: the smallest ``doc_id`` reachable by
    links between fingerprints that differ in at most ``max_bits`` bits. Texts without
    words share fingerprint 0. Equal fingerprints meet as one node, so copies cost
    one row each and are never paired with each other.
    """
    allow_checkpoints(documents.sparkSession)
    prints = documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    nodes = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    found = components(fingerprint_links(nodes, max_bits, subtree))
    groups = (nodes.join(found, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")).checkpoint())
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
