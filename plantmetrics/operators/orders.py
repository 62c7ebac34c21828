"""Production orders: progress against target, and scrap events with what the machine showed at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantmetrics.operators.scan import latest_rows, running_totals
from plantmetrics.schemas import READING_ORDER, RECORD_KEY

#: What a scrap event is given from the reading before it.
CONDITIONS = ["temperature", "speed", "state", "alarm", "operator_name", "shift", "firmware_version"]


def production_order_report(readings: DataFrame) -> DataFrame:
    """Units made against target per machine and job, when the target was reached, and the hours left at the pace so far.

    ``completed_at`` is the time of the first reading at which the running sum of good units reaches the order's last
    target; later corrections (negative increments) don't undo it. Readings may be cut by position
    (``scan.in_order``); an order with very many readings is then spread over several tasks.
    """
    keys = ["machine_id", "job_id"]
    made = readings.where(F.col("job_id").isNotNull())
    order = F.struct(*READING_ORDER)
    units = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in ("good_units", "scrap_units")}
    totals = made.groupBy(*keys).agg(
        F.min("order_start_time").alias("order_start"), F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading"),
        F.max_by("target_units", F.when(F.col("target_units").isNotNull(), order)).alias("target_units"),
        *[F.sum(value).alias(name) for name, value in units.items()])
    running = running_totals(made, keys, READING_ORDER, sums={"made_so_far": units["good_units"]})
    reached = (running.select(*keys, "timestamp", "made_so_far").join(totals.select(*keys, "target_units"), keys)
               .where((F.col("target_units") > 0) & (F.col("made_so_far") >= F.col("target_units")))
               .groupBy(*keys).agg(F.min("timestamp").alias("completed_at")))
    hours = (F.unix_micros("last_reading") - F.unix_micros("first_reading")) / 3.6e9
    left = F.when(F.col("completed_at").isNotNull(), F.lit(0.0)).when(
        (F.col("good_units") > 0) & (hours > 0), (F.col("target_units") - F.col("good_units")) * hours / F.col("good_units"))
    has_target = F.col("target_units") > 0
    return totals.join(reached, keys, "left").select(
        *keys, "order_start", "first_reading", "last_reading", "target_units", "good_units", "scrap_units",
        F.when(has_target, F.col("good_units") / F.col("target_units")).alias("attainment"),
        "completed_at", F.when(has_target, left).alias("hours_left"))


def scrap_event_context(events: DataFrame, readings: DataFrame, path: str) -> DataFrame:
    """Every stored scrap event with its machine's latest reading at or before it.

    The conditions are those of that one reading, however old, with its nulls; all are null if there is none.
    ``path`` is a new folder for the rows in order of time.
    """
    wanted = events.select("id", "machine_id", "timestamp", "scrap_units", "scrap_reason")
    shown = readings.select(*RECORD_KEY, "machine_id", "timestamp", *CONDITIONS)
    found = latest_rows(wanted, shown, ["machine_id"], ["timestamp", "id"], READING_ORDER, path)
    return found.select(*wanted.columns, F.col("latest.timestamp").alias("reading_time"),
                        *[F.col(f"latest.{name}").alias(name) for name in CONDITIONS])
