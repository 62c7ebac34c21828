"""Ordered scans per key that do not put a whole key into one task.

Rows are cut into buckets that follow the order of the scan. Each bucket is scanned by
a window partitioned by ``(key, bucket)``; a small table with one row per
``(key, bucket)`` carries what a bucket needs from the buckets before it
(running totals, running maxima, the last reading). A key that holds a third of
all rows is thus spread over as many tasks as it has buckets.

``in_order`` writes rows once and cuts them by position, so buckets are even however
the rows are spread over time. Rows without such buckets are cut by hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

BUCKET = "_bucket"

# Bucket width in event time of rows that weren't cut by position.
DEFAULT_BUCKET_SECONDS = 3600


def in_order(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """The rows written to ``path``, cut by position in ``order`` into buckets of even size.

    ``order`` must tell all rows apart, so that many rows of one key and time are cut as
    well. There is one bucket to a shuffle partition. The scan's passes then read only
    the columns they need from the written table.
    """
    cut = df.repartitionByRange(*order).withColumn(BUCKET, F.spark_partition_id().cast("bigint"))
    cut.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_bucket(df: DataFrame, time_col: str, bucket_seconds: int) -> DataFrame:
    """Adds the event-time bucket of each row, unless rows already have buckets."""
    if BUCKET in df.columns:
        return df
    micros = int(bucket_seconds) * 1_000_000
    return df.withColumn(BUCKET, F.floor(F.unix_micros(F.col(time_col)) / F.lit(micros)).cast("bigint"))


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  time_col: str = "timestamp", bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  out: str = "prev", initial: DataFrame | None = None) -> DataFrame:
    """Adds ``out``, a struct of ``values`` from the previous row of the same key in ``order``.

    ``out`` is NULL for a key's first row; a NULL field inside it is a NULL value.
    ``order`` must begin with ``time_col`` so buckets follow the order.
    ``initial`` (keys and an ``out`` struct) gives the row before ``df``'s first
    row of a key, when ``df`` continues an earlier scan.
    """
    b = with_bucket(df, time_col, bucket_seconds)
    local_w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    packed = F.struct(*[F.col(v) for v in values])
    local = b.withColumn("_prev_local", F.lag(packed).over(local_w))
    last = (b.groupBy(*keys, BUCKET)
            .agg(F.max_by(packed, F.struct(*[F.col(o) for o in order])).alias("_last")))
    bucket_w = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = last.select(*keys, BUCKET, F.lag("_last").over(bucket_w).alias("_prev_bucket"))
    if initial is not None:
        start = initial.select(*keys, F.col(out).alias("_prev_start"))
        carried = carried.join(start, on=keys, how="left").select(
            *keys, BUCKET, F.coalesce(F.col("_prev_bucket"), F.col("_prev_start")).alias("_prev_bucket"))
    joined = local.join(carried, on=[*keys, BUCKET], how="left")
    return (joined.withColumn(out, F.coalesce(F.col("_prev_local"), F.col("_prev_bucket")))
            .drop("_prev_local", "_prev_bucket"))


def running_totals(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column] | None = None,
                   maxes: dict[str, Column] | None = None, time_col: str = "timestamp",
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS, initial: DataFrame | None = None) -> DataFrame:
    """Adds inclusive running sums and maxima per key in ``order``.

    ``sums`` and ``maxes`` map output names to expressions; a NULL expression
    value is skipped, and a running value over only NULLs is NULL for maxima and
    0 for sums. ``initial`` (keys and columns named like the outputs) holds the
    totals before ``df``'s first row of a key, when ``df`` continues a scan.
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    b = with_bucket(df, time_col, bucket_seconds)
    staged = b.select("*", *[e.alias(f"_sv_{n}") for n, e in sums.items()],
                      *[e.alias(f"_mv_{n}") for n, e in maxes.items()])
    local_w = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged.select(
        "*",
        *[F.sum(f"_sv_{n}").over(local_w).alias(f"_sl_{n}") for n in sums],
        *[F.max(f"_mv_{n}").over(local_w).alias(f"_ml_{n}") for n in maxes],
    )
    # Bucket totals come from the rows before the window, so Spark combines them map-side.
    totals = staged.groupBy(*keys, BUCKET).agg(
        *[F.sum(f"_sv_{n}").alias(f"_st_{n}") for n in sums],
        *[F.max(f"_mv_{n}").alias(f"_mt_{n}") for n in maxes],
    )
    prior_w = (Window.partitionBy(*keys).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = totals.select(
        *keys, BUCKET,
        *[F.sum(f"_st_{n}").over(prior_w).alias(f"_sp_{n}") for n in sums],
        *[F.max(f"_mt_{n}").over(prior_w).alias(f"_mp_{n}") for n in maxes],
    )
    if initial is not None:
        start = initial.select(*keys, *[F.col(n).alias(f"_i_{n}") for n in [*sums, *maxes]])
        carried = carried.join(start, on=keys, how="left").select(
            *keys, BUCKET,
            *[(F.coalesce(F.col(f"_sp_{n}"), F.lit(0)) + F.coalesce(F.col(f"_i_{n}"), F.lit(0))).alias(f"_sp_{n}")
              for n in sums],
            *[F.greatest(F.col(f"_mp_{n}"), F.col(f"_i_{n}")).alias(f"_mp_{n}") for n in maxes],
        )
    joined = local.join(carried, on=[*keys, BUCKET], how="left")
    outs = [(F.coalesce(F.col(f"_sp_{n}"), F.lit(0)) + F.coalesce(F.col(f"_sl_{n}"), F.lit(0))).alias(n)
            for n in sums]
    outs += [F.greatest(F.col(f"_mp_{n}"), F.col(f"_ml_{n}")).alias(n) for n in maxes]
    helper = [c for c in joined.columns if c.startswith(("_sv_", "_mv_", "_sl_", "_ml_", "_sp_", "_mp_"))]
    return joined.select(*[c for c in joined.columns if c not in helper], *outs)


def exclusive_running_max(df: DataFrame, value: str, order: list[str], time_col: str,
                          bucket_seconds: int, out: str, keys: list[str] | None = None) -> DataFrame:
    """Adds ``out``, the greatest ``value`` over rows strictly before each row in ``order``.

    Without ``keys`` the scan is global; buckets spread it over tasks.
    """
    keys = list(keys or [])
    b = with_bucket(df, time_col, bucket_seconds)
    local_w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_ml", F.max(value).over(local_w))
    totals = b.groupBy(*keys, BUCKET).agg(F.max(value).alias("_mt"))
    prior_w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, BUCKET, F.max("_mt").over(prior_w).alias("_mp"))
    joined = local.join(carried, on=[*keys, BUCKET], how="left")
    return joined.withColumn(out, F.greatest("_mp", "_ml")).drop("_mp", "_ml", BUCKET)


def latest_rows(events: DataFrame, rows: DataFrame, keys: list[str], event_order: list[str], row_order: list[str],
                path: str) -> DataFrame:
    """Each event with ``latest``, the last of ``rows`` with its keys at or before its time; NULL if there is none.

    Both tables have the columns ``keys`` and a time, which ``event_order`` and ``row_order`` begin with; further
    columns of an order tell rows of one time apart. At the same time, rows come before events.

    Events and rows are written to ``path`` as one table in order of keys and time and cut into even buckets. Each bucket
    looks back within itself; the last row of the buckets before comes from a table with one row per key and bucket.
    """
    width = max(len(event_order), len(row_order))
    order = ["_at", "_is_event", *[f"_order{i}" for i in range(1, width)]]

    def placed(df: DataFrame, own_order: list[str], is_event: bool) -> DataFrame:
        positions = [F.col(own_order[i]).cast("bigint") if i < len(own_order) else F.lit(0).cast("bigint") for i in range(1, width)]
        return df.select(*keys, F.col(own_order[0]).alias("_at"), F.lit(is_event).alias("_is_event"),
                         *[p.alias(f"_order{i}") for i, p in enumerate(positions, 1)],
                         F.struct(*df.columns).alias("_event" if is_event else "_row"))

    both = in_order(placed(events, event_order, True).unionByName(placed(rows, row_order, False), allowMissingColumns=True),
                    [*keys, *order], path)
    so_far = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = both.withColumn("_latest", F.last("_row", ignorenulls=True).over(so_far)).where("_is_event")
    last = both.where("NOT _is_event").groupBy(*keys, BUCKET).agg(F.max_by("_row", F.struct(*order)).alias("_row"))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # A bucket with events but no rows needs what was carried to it as well.
    carried = (both.select(*keys, BUCKET).distinct().join(last, [*keys, BUCKET], "left")
               .select(*keys, BUCKET, F.last("_row", ignorenulls=True).over(earlier).alias("_carried")))
    return (local.join(carried, [*keys, BUCKET], "left")
            .select("_event.*", F.coalesce("_latest", "_carried").alias("latest")))
