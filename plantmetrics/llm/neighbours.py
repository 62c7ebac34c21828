"""Nearest neighbours by inner product with a neighbour graph grown by NN-descent.

Every vector keeps a list of near ones. In each round the vectors on a list, and those
whose lists hold the same vector, meet: a neighbour of a neighbour is likely a neighbour.
Rounds go on until the lists settle. Every vector also meets some random ones in each
round, so that outliers and small groups get neighbours too. A search walks the graph
greedily from the query's own list until the lists of all its best vectors were read.

Joins carry vectors as bytes, a scale and one small number per component. Results are
measured again on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from plantmetrics.session import allow_checkpoints

#: Length of a vector's list, vectors that meet at once, and how many of them one may take from there.
NEAR, MEETING, TAKEN = 48, 128, 8
#: Rounds end when no more than this share of list entries is new.
SETTLED = 0.05
#: Best vectors of a search whose lists are read, and vectors kept for the exact measure.
READ, KEPT = 24, 64
#: Bytes of queries sent to all vectors at once, and queries and vectors multiplied at once.
QUERY_BYTES, ROWS, COLUMNS = 2**26, 512, 4096

FOUND = "array<struct<below:double,id:bigint>>"
NEAR_LIST = "array<struct<score:float,id:bigint>>"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1 if len(vectors) else 0)


@F.arrow_udf(BinaryType())
def packed(vectors: pa.Array) -> pa.Array:
    """A vector as the bytes of its scale and of its components as whole numbers up to 127."""
    parts = matrix(vectors)
    scales = np.maximum(np.abs(parts).max(axis=1, initial=0, keepdims=True) / 127, np.finfo(np.float32).tiny)
    codes = np.hstack([scales.astype(np.float32).view(np.uint8), np.rint(parts / scales).clip(-127, 127).astype(np.int8).view(np.uint8)])
    return pa.array([code.tobytes() for code in codes], pa.binary())


def unpacked(codes: pa.Array) -> np.ndarray:
    """Vectors as rows, near enough to rank them."""
    rows = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    return rows[:, 4:].view(np.int8) * np.ascontiguousarray(rows[:, :4]).view(np.float32)


def near_lists(keys: list[np.ndarray], lengths: list[np.ndarray], scores: list[np.ndarray], ids: list[np.ndarray], key: str) -> pa.RecordBatch:
    """One row per key with its list, from the lists' entries one after another."""
    def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *parts]).astype(kind)

    entries = pa.StructArray.from_arrays([pa.array(joined(scores, np.float32)), pa.array(joined(ids, np.int64))], ["score", "id"])
    ends = np.concatenate([[0], np.cumsum(joined(lengths, np.int64))]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(joined(keys, np.int64)), pa.ListArray.from_arrays(pa.array(ends), entries)], [key, "found"])


def _introduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a meeting the best others that beat the last one on its list."""
    for batch in batches:
        keys, lengths, scores, ids = [], [], [], []
        for meeting in batch.column(0):
            own, worst = (meeting.values.field(name).to_numpy() for name in ("id", "worst"))
            vectors = unpacked(meeting.values.field("code"))
            products = vectors @ vectors.T
            np.fill_diagonal(products, -np.inf)
            most = min(TAKEN, len(own) - 1)
            best = np.argpartition(-products, most - 1, axis=1)[:, :most]
            values = np.take_along_axis(products, best, axis=1)
            better = values > worst[:, None]
            length = better.sum(axis=1)
            keys.append(own[length > 0])
            lengths.append(length[length > 0])
            scores.append(values[better])
            ids.append(own[best[better]])
        yield near_lists(keys, lengths, scores, ids, "id")


def introduce(meetings: DataFrame, cards: DataFrame, turn: int) -> DataFrame:
    """Lists of better neighbours from rows of ``meeting`` and ``id``.

    ``cards`` holds ``id``, ``code`` and ``worst``. A large meeting is split at random,
    differently for each meeting and ``turn``, so that no task holds more than about ``MEETING``.
    """
    sizes = meetings.groupBy("meeting").agg(F.ceil(F.count("*") / MEETING).alias("tables"))
    seated = meetings.join(sizes, "meeting").select("id", "meeting", F.pmod(F.hash("id", "meeting", F.lit(turn)), "tables").alias("table"))
    groups = (seated.join(cards, "id").groupBy("meeting", "table")
              .agg(F.collect_list(F.struct("id", "code", "worst")).alias("members")).where(F.size("members") > 1))
    return groups.select("members").mapInArrow(_introduced, f"id long, found {NEAR_LIST}")


def merge_lists(rows: DataFrame, most: int) -> DataFrame:
    """``id``, ``near`` with the ``most`` best of the entries on both lists, and how many of them are new in ``near``.

    ``rows`` holds ``id``, ``near`` and ``found``, a list of lists or null. An id stands once on a list.
    """
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, entries = batch.column(2).value_lengths().to_numpy(), batch.column(2).flatten()
            before, ids, scores = batch.column(1).to_numpy(), entries.field("id").to_numpy(), entries.field("score").to_numpy()
            row = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            order = np.lexsort((place, ids, row))
            once = order[(np.diff(row[order], prepend=-1) != 0) | (np.diff(ids[order], prepend=0) != 0)]
            order = once[np.lexsort((ids[once], -scores[once], row[once]))]
            kept = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < most]
            lists = near_lists([batch.column(0).to_numpy()], [np.bincount(row[kept], minlength=len(lengths))], [scores[kept]], [ids[kept]], "id")
            changed = np.bincount(row[kept], place[kept] >= before[row[kept]], len(lengths)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*lists.columns, pa.array(changed)], ["id", "near", "changed"])

    entries = F.flatten(F.concat(F.array("near"), F.coalesce("found", F.array())))
    return rows.select("id", F.size("near"), entries).mapInArrow(merged, f"id long, near {NEAR_LIST}, changed int")


def neighbour_graph(codes: DataFrame, count: int, width: int, seed: int = 1) -> DataFrame:
    """``id`` and ``near``, the list of near vectors with their scores.

    ``codes`` holds ``count`` rows of ``id``, ``code`` and ``vector``, of ``width`` components.
    Vectors first meet where they lie on the same side of random planes.
    """
    planes = max(1, int(np.log2(max(2, count / MEETING))))
    normals = np.random.default_rng(seed).normal(size=(4, planes, width))

    @F.arrow_udf("array<bigint>")
    def sides(vectors: pa.Array) -> pa.Array:
        cells = (np.einsum("tpw,rw->rtp", normals, matrix(vectors)) > 0) @ (1 << np.arange(planes))
        return pa.array((cells + (np.arange(4) << 48)).tolist(), pa.list_(pa.int64()))

    none = F.lit(float("-inf")).cast("float")
    cards = codes.select("id", "code", none.alias("worst"))
    graph = codes.select("id", F.array().cast(NEAR_LIST).alias("near"))
    meetings = codes.select(F.explode(sides("vector")).alias("meeting"), "id")
    turn, settled = 0, False
    while not settled:
        strangers = codes.select(F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(-(-count // MEETING) or 1)).alias("meeting"), "id")
        found = introduce(meetings.union(strangers).distinct(), cards, turn).groupBy("id").agg(F.collect_list("found").alias("found"))
        graph = merge_lists(graph.join(found, "id", "left"), NEAR).checkpoint()
        changed, total = graph.agg(F.coalesce(F.sum("changed"), F.lit(0)), F.coalesce(F.sum(F.size("near")), F.lit(0))).first()
        turn, settled = turn + 1, changed <= SETTLED * total
        last = F.when(F.size("near") >= NEAR, F.element_at("near", -1)["score"]).otherwise(none)
        cards = codes.select("id", "code").join(graph.select("id", last.alias("worst")), "id")
        links = graph.select("id", F.explode("near.id").alias("other"))
        meetings = links.select(F.col("id").alias("meeting"), F.col("other").alias("id")).union(links.select("other", "id"))
    return graph.select("id", "near")


def _closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best of the vectors that a search meets in one step."""
    for batch in batches:
        lengths, scores, ids = [], [], []
        for own, others in zip(unpacked(batch.column(1)) if len(batch) else [], batch.column(2)):
            products = unpacked(others.values.field("code")) @ own
            top = np.argsort(-products)[:KEPT]
            lengths.append(np.array([len(top)]))
            scores.append(products[top])
            ids.append(others.values.field("id").to_numpy()[top])
        yield near_lists([batch.column(0).to_numpy()], lengths, scores, ids, "id")


def search(queries: DataFrame, graph: DataFrame, codes: DataFrame) -> DataFrame:
    """``query`` and ``found``, the best vectors that a greedy walk from each query's own list meets.

    ``queries`` holds ids of vectors in the graph. Each step reads the lists of the
    ``READ`` best vectors so far, once each; a walk ends when all of them were read.
    """
    packs = codes.select("id", "code")
    unread = F.filter(F.slice("near", 1, READ)["id"], lambda x: ~F.array_contains("read", x))
    walk = queries.join(graph, "id").select("id", "near", F.array("id").alias("read")).withColumn("next", unread).checkpoint()
    while not walk.where(F.size("next") > 0).isEmpty():
        asked = walk.select(F.col("id").alias("query"), F.explode("next").alias("id"))
        met = asked.join(graph, "id").select("query", F.explode("near.id").alias("id")).where("id != query").distinct()
        scored = (met.join(packs, "id").groupBy("query").agg(F.collect_list(F.struct("id", "code")).alias("others"))
                  .join(packs.withColumnRenamed("id", "query"), "query").select("query", "code", "others")
                  .mapInArrow(_closest, f"id long, found {NEAR_LIST}").select("id", F.array("found").alias("found")))
        read = walk.select("id", F.concat("read", "next").alias("read"))
        walk = merge_lists(walk.join(scored, "id", "left"), KEPT).join(read, "id").select("id", "near", "read").withColumn("next", unread).checkpoint()
    return walk.select(F.col("id").alias("query"), F.col("near").alias("found"))


def _candidates(own: np.ndarray, others: np.ndarray, last: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and product of all pairs that may be among a query's best, given the last product on its list.

    A matrix product's rounding depends on where a vector stands, so pairs within its
    error are kept and all are measured again, component by component in order.
    """
    rough = own @ others.T
    error = 1e-15 * own.shape[1] * np.linalg.norm(own, axis=1) * np.linalg.norm(others, axis=1).max()
    near = rough >= (last - error)[:, None]
    if len(others) > most and np.count_nonzero(near) > 4 * most * len(own):
        near &= rough >= (np.partition(rough, -most, axis=1)[:, -most] - 2 * error)[:, None]
    query, vector = np.nonzero(near)
    product = np.zeros(len(query))
    for a, b in zip(own.T, others.T):
        product += a[query] * b[vector]
    return query, vector, product


def _best_of_task(ids: np.ndarray, queries: np.ndarray, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists for each query the ``most`` best of a task's vectors, ties to the smaller id."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below, found = np.full((len(ids), most), np.inf), np.full((len(ids), most), -1)
        for batch in batches:
            names, vectors = batch.column(0).to_numpy(), matrix(batch.column(1))
            for start in range(0, len(names), COLUMNS):
                others, other_names = vectors[start:start + COLUMNS], names[start:start + COLUMNS]
                for at in range(0, len(ids), ROWS):
                    part = slice(at, at + ROWS)
                    query, vector, product = _candidates(queries[part], others, -below[part, -1], most)
                    rows = np.concatenate([np.repeat(np.arange(len(below[part])), most), query])
                    scores = np.concatenate([below[part].ravel(), -product])
                    entries = np.concatenate([found[part].ravel(), other_names[vector]])
                    order = np.lexsort((entries, scores, rows))
                    starts = np.searchsorted(rows[order], np.arange(len(below[part])))
                    kept = order[starts[:, None] + np.arange(most)]
                    below[part], found[part] = scores[kept], entries[kept]
        filled = below < np.inf
        if filled.any():
            ends = np.concatenate([[0], np.cumsum(filled.sum(axis=1))]).astype(np.int32)
            entries = pa.StructArray.from_arrays([pa.array(below[filled]), pa.array(found[filled])], ["below", "id"])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(pa.array(ends), entries)], ["query", "found"])

    return scan


def compare_with_all(points: DataFrame, queries: DataFrame, most: int, at_once: int) -> DataFrame:
    """``query`` and ``found``, the ``most`` points with the largest product, for every ``id`` of ``queries``.

    ``points`` holds ``id`` and ``vector``. About ``at_once`` queries pass through the driver at a time.
    """
    groups = max(1, -(-queries.count() // at_once))
    asked = queries.join(points, "id").select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
    results = []
    for group in range(groups):
        some = asked.where(F.col("group") == group).select("id", "vector").toArrow()
        if len(some) or not results:
            scan = _best_of_task(some["id"].to_numpy(), matrix(some["vector"].combine_chunks()), most)
            lists = points.select("id", "vector").mapInArrow(scan, f"query long, found {FOUND}")
            merged = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, most)
            results.append(lists.groupBy("query").agg(merged.alias("found")).checkpoint())
    return reduce(DataFrame.union, results)


def nearest(vectors: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """The ``count`` nearest other vectors of every query by largest inner product, or all others if there are fewer.

    Takes ``vec_id`` and ``embedding``; ``queries`` is a condition on ``vec_id``. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, in double precision on the
    original vectors, ties to the smaller id. Null and zero vectors and those with null or
    non-finite components take no part; a shorter vector counts as ending in zeros. Equal
    vectors are one point of the graph that remembers their ``count + 1`` smallest ids;
    more can't be among anyone's nearest. The few queries whose walk meets too few others
    are compared with all vectors.

    A graph search may miss some neighbours. It is meant for vectors of similar length:
    a few much longer ones would fill everybody's lists.
    """
    allow_checkpoints(vectors.sparkSession)
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    width = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()[0]
    filled = F.concat("embedding", F.array_repeat(F.lit(0).cast("float"), width - F.size("embedding")))
    rows = rows.withColumn("embedding", F.when(F.size("embedding") < width, filled).otherwise(F.col("embedding")))
    order = Window.partitionBy("embedding").orderBy("vec_id")
    points = (rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
              .groupBy(F.col("embedding").alias("vector")).agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
              .select(F.element_at("ids", 1).alias("id"), "vector", "ids", packed("vector").alias("code")).checkpoint())
    size = points.count()
    asked = (rows.where(queries).join(points.select("id", F.col("vector").alias("embedding")), "embedding")
             .select(F.col("vec_id").alias("query_id"), "id").checkpoint())
    found = search(asked.select("id").distinct(), neighbour_graph(points, size, width), points).checkpoint()
    few = found.where(F.size("found") < min(count, size - 1)).select(F.col("query").alias("id")).checkpoint()
    pairs = (found.join(few.withColumnRenamed("id", "query"), "query", "left_anti")
             .select("query", F.explode(F.array_union(F.array("query"), "found.id")).alias("id")))
    own = points.select(F.col("id").alias("query"), F.col("vector").alias("own"))
    product = F.aggregate(F.zip_with("own", "vector", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda s, x: s + x)
    measured = pairs.join(points, "id").join(own, "query").select("query", (-product).alias("below"), "ids")
    if not few.isEmpty():
        rest = compare_with_all(points, few, count + 1, max(1, QUERY_BYTES // (8 * width)))
        measured = measured.union(rest.select("query", F.inline("found")).join(points, "id").select("query", "below", "ids"))
    entries = F.transform("ids", lambda i: F.struct("below", i.alias("vec_id")))
    listed = (measured.groupBy(F.col("query").alias("id"))
              .agg(F.slice(F.array_sort(F.flatten(F.collect_list(entries))), 1, KEPT + count).alias("all")))
    others = F.slice(F.filter("all", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (asked.join(listed, "id").select("query_id", F.posexplode(others).alias("at", "entry"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "entry.vec_id", (-F.col("entry.below")).alias("score")))
