"""Stable sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a
table of shards. When a shard is appended, only the rows that the new shard
takes (one in ``shards + 1``) move, and none moves between the old shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the rows of a shard are numbered; each part is one window partition.
PARTS = 1024


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards - 1``) of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    open_rows = np.arange(len(state))
    while len(open_rows):
        shard[open_rows] = ahead[open_rows]
        state[open_rows] = state[open_rows] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[open_rows] >> np.uint64(33)).astype(np.float64) + 1
        ahead[open_rows] = ((shard[open_rows] + 1) * (2.0**31 / draw)).astype(np.int64)
        open_rows = open_rows[ahead[open_rows] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key column of any type. Rows without a key share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump(hashed.to_numpy(), shards).astype(np.int32))

    return place(F.xxhash64(key))


def with_shard(documents: DataFrame, shards: int, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """The documents with their shard as column ``name`` (replaced if there is one). Nothing is shuffled."""
    return documents.withColumn(name, shard_of(F.col(key), shards))


def shard_slots(documents: DataFrame, shards: int) -> DataFrame:
    """Shard and position in the shard of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text plus 8; a null text has none),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, 2, ... in each shard) and
    ``grown_shard``, the shard if there were one more. Repeated rows get slots of
    their own; an empty table gives an empty result.

    Slots are dealt in two steps, so that no task numbers a whole shard: rows are
    numbered within hashed parts of the shard, on top of the counts of the parts
    before. Only the keys are shuffled, never the texts.
    """
    part = F.pmod(F.hash("doc_id"), F.lit(PARTS))
    keys = with_shard(documents.select("doc_id"), shards).withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keys.groupBy("shard", "part").agg(F.count("*").alias("rows"))
              .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    rows = with_shard(with_shard(rows, shards), shards + 1, name="grown_shard").withColumn("part", part)
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    # At most shards * PARTS rows of three numbers.
    return (rows.join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.row_number().over(order) - 1).alias("slot"), "grown_shard"))
