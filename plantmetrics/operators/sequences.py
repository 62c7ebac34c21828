"""Per-machine sequences of readings: counters, episodes, transitions, smoothing.

Readings of a machine are ordered by timestamp, then kafka_partition, then
kafka_offset. Everything that needs the previous reading or a running total
goes through ``operators.scan``, which splits each machine into buckets, so a machine with a third of all readings is still spread over many
tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantmetrics.functions import count_when, is_exactly, unit_scrap_rate
from plantmetrics.functions.expressions import round_half_away, seconds_between, minutes_between
from plantmetrics.operators.scan import BUCKET, DEFAULT_BUCKET_SECONDS, running_totals, with_previous
from plantmetrics.schemas import READING_ORDER, RECORD_KEY, STATES
from plantmetrics.session import allow_checkpoints

# Pandas functions of this module are shipped to executors by value, so
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


KEY = ["machine_id"]
COUNTERS = ["production_count", "total_good_units", "total_scrap_units", "error_count", "downtime_incidents"]


def _entered(flag: Column, prev_flag: Column) -> Column:
    """A reading enters a state when it is in it and the previous reading is absent or not in it."""
    return flag & (F.col("prev").isNull() | ~F.coalesce(prev_flag, F.lit(False)))


def with_error_entries(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                       extra_prev: list[str] | None = None, initial: DataFrame | None = None) -> DataFrame:
    """Adds ``prev`` (the previous reading's state and time), ``is_error`` and ``entered_error``.

    ``initial`` (machine_id, ``prev``) gives each machine's reading before ``readings`` begin.
    """
    values = ["state", "timestamp", *(extra_prev or [])]
    prev = with_previous(readings, KEY, READING_ORDER, values, bucket_seconds=bucket_seconds, initial=initial)
    is_error = is_exactly("state", "ERROR")
    prev_error = F.col("prev.state") == F.lit("ERROR")
    return prev.withColumn("is_error", is_error).withColumn("entered_error", _entered(is_error, prev_error))


def downtime_counters(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      initial: DataFrame | None = None, keep_state: bool = False) -> DataFrame:
    """Running count of ERROR readings and of entries into ERROR, and the latest entry time.

    ``initial`` (machine_id, ``prev`` struct of state and timestamp, error_readings,
    error_entries, last_entry_time) continues the counters of readings scanned
    before; ``keep_state`` also returns the reading's ``state`` and bucket, which
    a continuation needs.
    """
    prev_init = initial.select("machine_id", "prev") if initial is not None else None
    staged = with_error_entries(readings, bucket_seconds, initial=prev_init)
    totals = running_totals(
        staged, KEY, READING_ORDER,
        sums={"error_readings": F.col("is_error").cast("bigint"),
              "error_entries": F.col("entered_error").cast("bigint")},
        maxes={"last_entry_time": F.when(F.col("entered_error"), F.col("timestamp"))},
        initial=initial.drop("prev") if initial is not None else None,
    )
    extra = ["state", BUCKET] if keep_state else []
    return totals.select(*RECORD_KEY, "machine_id", "timestamp",
                         F.col("error_readings").cast("bigint"), F.col("error_entries").cast("bigint"),
                         "last_entry_time", *extra)


def production_totals(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Running good and scrap totals from the per-reading increments, and the running scrap rate."""
    totals = running_totals(
        readings, KEY, READING_ORDER,
        sums={"total_good": F.coalesce(F.col("good_units"), F.lit(0)).cast("bigint"),
              "total_scrap": F.coalesce(F.col("scrap_units"), F.lit(0)).cast("bigint")},
        bucket_seconds=bucket_seconds,
    )
    return totals.select(*RECORD_KEY, "machine_id", "timestamp",
                         F.col("total_good").cast("bigint"), F.col("total_scrap").cast("bigint"),
                         unit_scrap_rate(F.col("total_good"), F.col("total_scrap")).alias("scrap_rate"))


def quality_steps(staged: DataFrame) -> DataFrame:
    """Adds the affine step ``q -> a * q + b`` of each reading of the smoothed quality.

    A RUNNING, alarm-free reading that made units moves q a fifth of the way to
    good / (good + scrap), clamped to [0, 1]; an entry into ERROR decays q by 5%.
    """
    good, scrap = F.col("good_units"), F.col("scrap_units")
    made = good.cast("bigint") + scrap.cast("bigint")
    productive = F.coalesce(is_exactly("state", "RUNNING") & (F.col("alarm") == F.lit(False)) & (made > 0),
                            F.lit(False))
    observed = F.least(F.greatest(good.cast("double") / made.cast("double"), F.lit(0.0)), F.lit(1.0))
    a = F.when(productive, F.lit(0.8)).when(F.col("entered_error"), F.lit(0.95)).otherwise(F.lit(1.0))
    b = F.when(productive, F.lit(0.2) * observed).otherwise(F.lit(0.0))
    return staged.withColumn("_a", a).withColumn("_b", b)


def composed(a: np.ndarray, b: np.ndarray, block: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """The maps ``q -> A q + B`` after each of the steps ``q -> a q + b``.

    Within a block, B is A times the sum of b / A. Blocks are short enough that the
    product of factors, none below 0.8, stays far from underflow.
    """
    big_a, big_b = np.empty(len(a)), np.empty(len(a))
    last_a, last_b = 1.0, 0.0
    for at in range(0, len(a), block):
        here = slice(at, at + block)
        product = np.cumprod(a[here])
        big_a[here] = product * last_a
        big_b[here] = product * (last_b + np.cumsum(b[here] / product))
        last_a, last_b = big_a[here][-1], big_b[here][-1]
    return big_a, big_b


def _compose_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
    """Within one machine-bucket, the composition (A, B) of all steps up to each reading."""
    pdf = pdf.sort_values(["timestamp", "kafka_partition", "kafka_offset"], kind="mergesort")
    big_a, big_b = composed(pdf["_a"].to_numpy(), pdf["_b"].to_numpy())
    return pd.DataFrame({
        "kafka_partition": pdf["kafka_partition"].to_numpy(),
        "kafka_offset": pdf["kafka_offset"].to_numpy(),
        "machine_id": pdf["machine_id"].to_numpy(),
        "timestamp": pdf["timestamp"].to_numpy(),
        "state": pdf["state"].to_numpy(),
        BUCKET: pdf[BUCKET].to_numpy(),
        "_A": big_a,
        "_B": big_b,
    })


def _start_values(initial: float):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        """Per machine: the quality at the start of each bucket, from the buckets before it."""
        pdf = pdf.sort_values(BUCKET)
        first = pdf["_q_init"].iloc[0] if "_q_init" in pdf.columns else None
        q = float(initial) if first is None or pd.isna(first) else float(first)
        starts = []
        for a, b in zip(pdf["_A"].to_numpy(), pdf["_B"].to_numpy()):
            starts.append(q)
            q = a * q + b
        return pd.DataFrame({"machine_id": pdf["machine_id"].to_numpy(), BUCKET: pdf[BUCKET].to_numpy(),
                             "_q0": starts})
    return fold


def smoothed_quality(readings: DataFrame, initial: float = 1.0,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS, start: DataFrame | None = None,
                     keep_state: bool = False) -> DataFrame:
    """Exponentially smoothed quality per machine after each reading, rounded to 3 places.

    Each step is affine, and affine maps compose, so the fold is a parallel
    scan: each machine-bucket composes its steps in one pandas group, a per-machine fold over bucket summaries gives each
    bucket's starting value, and a join applies it. The composed steps are read twice,
    so they are kept in the checkpoint folder. Only the output is rounded.

    ``start`` (machine_id, ``prev`` struct of state and timestamp, ``q``) continues
    machines whose earlier readings were folded before; ``keep_state`` also
    returns the unrounded ``q``, the ``state`` and the bucket of each reading.
    """
    prev_init = start.select("machine_id", "prev") if start is not None else None
    staged = quality_steps(with_error_entries(readings, bucket_seconds, initial=prev_init))
    steps = staged.select(*RECORD_KEY, "machine_id", "timestamp", "state", BUCKET, "_a", "_b")
    local_schema = ("kafka_partition int, kafka_offset bigint, machine_id string, timestamp timestamp, "
                    f"state string, {BUCKET} bigint, _A double, _B double")
    allow_checkpoints(readings.sparkSession)
    local = steps.groupBy("machine_id", BUCKET).applyInPandas(_compose_bucket, local_schema).checkpoint()
    last = local.groupBy("machine_id", BUCKET).agg(
        F.max_by(F.struct("_A", "_B"), F.struct("timestamp", "kafka_partition", "kafka_offset")).alias("_c"))
    summary = last.select("machine_id", BUCKET, F.col("_c._A").alias("_A"), F.col("_c._B").alias("_B"))
    if start is not None:
        summary = summary.join(start.select("machine_id", F.col("q").alias("_q_init")), "machine_id", "left")
    else:
        summary = summary.withColumn("_q_init", F.lit(None).cast("double"))
    starts = summary.groupBy("machine_id").applyInPandas(
        _start_values(initial), f"machine_id string, {BUCKET} bigint, _q0 double")
    joined = local.join(starts, on=["machine_id", BUCKET], how="inner")
    q = F.col("_A") * F.col("_q0") + F.col("_B")
    extra = [q.alias("q"), "state", BUCKET] if keep_state else []
    return joined.select(*RECORD_KEY, "machine_id", "timestamp", round_half_away(q, 3).alias("quality"), *extra)


def state_transitions(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Counts and probabilities of consecutive-reading state pairs per machine (NULL is a state)."""
    pairs = with_previous(readings, KEY, READING_ORDER, ["state"], bucket_seconds=bucket_seconds) \
        .where(F.col("prev").isNotNull()) \
        .select("machine_id", F.col("prev.state").alias("from_state"), F.col("state").alias("to_state"))
    counts = pairs.groupBy("machine_id", "from_state", "to_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"))
    w = Window.partitionBy("machine_id", "from_state")
    return counts.withColumn("probability",
                             F.col("transitions").cast("double") / F.sum("transitions").over(w).cast("double"))


def _steady_state(max_steps: int, tolerance: float):
    def solve(batches):
        idx = {st: i for i, st in enumerate(STATES)}
        counts = np.zeros((len(STATES), len(STATES)))
        for pdf in batches:
            for pairs in pdf["pairs"]:
                for pair in pairs if pairs is not None else []:
                    counts[idx[pair["from_state"]], idx[pair["to_state"]]] += pair["transitions"]
        p_matrix = np.zeros_like(counts)
        for i in range(len(STATES)):
            total = counts[i].sum()
            if total > 0:
                p_matrix[i] = counts[i] / total
            else:
                p_matrix[i, i] = 1.0
        p = np.full(len(STATES), 1.0 / len(STATES))
        for _ in range(max_steps):
            nxt = p @ p_matrix
            done = np.max(np.abs(nxt - p)) <= tolerance
            p = nxt
            if done:
                break
        yield pd.DataFrame({"state": STATES, "probability": p})
    return solve


def state_chain_steady_state(readings: DataFrame, max_steps: int = 100_000, tolerance: float = 1e-12,
                             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Long-run share of each state implied by the fleet's observed transition chain.

    Transitions are counted by Spark; the chain has at most 16 entries, which a
    global aggregate gathers into one row (one row even when there are none),
    and the power iteration runs on that fixed-size row.
    """
    pairs = with_previous(readings, KEY, READING_ORDER, ["state"], bucket_seconds=bucket_seconds) \
        .where(F.col("prev.state").isin(*STATES) & F.col("state").isin(*STATES)) \
        .groupBy(F.col("prev.state").alias("from_state"), F.col("state").alias("to_state")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("transitions"))
    chain = pairs.agg(F.collect_list(F.struct("from_state", "to_state", "transitions")).alias("pairs"))
    return chain.coalesce(1).mapInPandas(_steady_state(max_steps, tolerance), "state string, probability double")


def _episodes(staged: DataFrame, flag: str, entered: str, prev_flag: Column, extra_aggs: list[Column],
              bucket_seconds: int) -> DataFrame:
    """Maximal runs of readings where ``flag`` holds, numbered by a running count of entries."""
    numbered = running_totals(staged, KEY, READING_ORDER,
                              sums={"episode_no": F.col(entered).cast("bigint")},
                              bucket_seconds=bucket_seconds)
    exit_row = ~F.col(flag) & F.coalesce(prev_flag, F.lit(False))
    members = numbered.where(F.col(flag) | exit_row).withColumn("_exit", exit_row)
    order = F.struct("timestamp", "kafka_partition", "kafka_offset")
    in_run = ~F.col("_exit")
    return members.groupBy("machine_id", "episode_no").agg(
        F.min_by(F.struct("kafka_partition", "kafka_offset", "timestamp"),
                 F.when(in_run, order)).alias("_start"),
        F.max(F.when(in_run, F.col("timestamp"))).alias("_last_time"),
        F.max(F.when(F.col("_exit"), F.col("timestamp"))).alias("end_time"),
        count_when(in_run).cast("bigint").alias("readings"),
        *extra_aggs,
    )


def error_episodes(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   keep_number: bool = False) -> DataFrame:
    """Each maximal run of consecutive ERROR readings per machine, with start, end and duration."""
    staged = with_error_entries(readings, bucket_seconds)
    runs = _episodes(staged, "is_error", "entered_error", F.col("prev.state") == F.lit("ERROR"), [],
                     bucket_seconds)
    out = runs.select(
        "machine_id", F.col("_start.kafka_partition").alias("start_partition"),
        F.col("_start.kafka_offset").alias("start_offset"), F.col("_start.timestamp").alias("start_time"),
        F.col("_last_time").alias("last_error_time"), "end_time", "readings",
        seconds_between(F.col("end_time"), F.col("_start.timestamp")).alias("duration_sec"),
        "episode_no",
    )
    return out if keep_number else out.drop("episode_no")


def repair_and_failure_times(episodes: DataFrame) -> DataFrame:
    """Mean time to repair and between failures per machine, from numbered error episodes.

    Consecutive episodes are paired by an equi-join on their running number,
    not by a window over the machine, so a busy machine is not one task. The join
    reads the episodes twice, so they are kept in the checkpoint folder.
    """
    allow_checkpoints(episodes.sparkSession)
    episodes = episodes.checkpoint()
    nxt = episodes.select("machine_id", (F.col("episode_no") - 1).alias("episode_no"),
                          F.col("start_time").alias("_next_start"))
    paired = episodes.join(nxt, on=["machine_id", "episode_no"], how="left")
    uptime = F.when(F.col("end_time").isNotNull() & F.col("_next_start").isNotNull(),
                    seconds_between(F.col("_next_start"), F.col("end_time")))
    return paired.groupBy("machine_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("failures"),
        F.avg("duration_sec").alias("mttr_sec"),
        F.avg(uptime).alias("mtbf_sec"),
    )


def alarm_episodes(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Runs of consecutive alarmed readings per machine; a NULL alarm ends a run."""
    prev = with_previous(readings, KEY, READING_ORDER, ["alarm"], bucket_seconds=bucket_seconds)
    alarmed = F.coalesce(F.col("alarm"), F.lit(False))
    prev_alarm = F.col("prev.alarm") == F.lit(True)
    staged = prev.withColumn("_on", alarmed).withColumn("_entered", _entered(alarmed, prev_alarm))
    runs = _episodes(staged, "_on", "_entered", prev_alarm,
                     [F.max(F.when(~F.col("_exit"), F.col("temperature"))).alias("max_temperature")],
                     bucket_seconds)
    return runs.select(
        "machine_id", F.col("_start.kafka_partition").alias("start_partition"),
        F.col("_start.kafka_offset").alias("start_offset"), F.col("_start.timestamp").alias("start_time"),
        "end_time", "readings", "max_temperature",
    )


def counter_resets(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Readings where a running counter is below the machine's previous reading (both non-NULL)."""
    prev = with_previous(readings, KEY, READING_ORDER, COUNTERS, bucket_seconds=bucket_seconds)
    flags = [F.when(F.coalesce(F.col(c) < F.col(f"prev.{c}"), F.lit(False)), F.lit(c)) for c in COUNTERS]
    names = F.array_sort(F.array_compact(F.array(*flags)))
    return prev.select(*RECORD_KEY, "machine_id", "timestamp", names.alias("counters")) \
        .where(F.size("counters") > 0)


def reporting_gaps(readings: DataFrame, gap_seconds: float = 60.0,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive readings of a machine further apart than ``gap_seconds``."""
    prev = with_previous(readings, KEY, READING_ORDER, ["timestamp"], bucket_seconds=bucket_seconds)
    gap = seconds_between(F.col("timestamp"), F.col("prev.timestamp"))
    return prev.where(gap > F.lit(float(gap_seconds))).select(
        "machine_id", F.col("prev.timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        gap.alias("gap_sec"))


def machine_last_seen(readings: DataFrame, as_of, stale_minutes: int = 10) -> DataFrame:
    """Per machine: readings, last report time and state, minutes since, and staleness at ``as_of``."""
    from plantmetrics.plans.views import ts

    at = ts(as_of)
    order = F.struct("timestamp", "kafka_partition", "kafka_offset")
    agg = readings.groupBy("machine_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.max("timestamp").alias("last_seen"),
        F.max_by("state", order).alias("last_state"),
    )
    return agg.select(
        "machine_id", "readings", "last_seen", "last_state",
        minutes_between(at, F.col("last_seen")).alias("minutes_since"),
        (F.col("last_seen") < at - F.make_dt_interval(mins=F.lit(stale_minutes))).alias("stale"),
    )


def alert_incidents(alerts: DataFrame, gap_seconds: float = 600.0,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Alerts of one type on one machine merged into incidents.

    Alerts are ordered by time, then id, per (machine_id, alert_type); an alert
    more than ``gap_seconds`` after the previous one of its kind starts a new
    incident. Incidents are numbered by a bucketed running count, so a machine
    that alerts constantly is still spread over many tasks.
    """
    keys, order = ["machine_id", "alert_type"], ["timestamp", "id"]
    prev = with_previous(alerts, keys, order, ["timestamp"], bucket_seconds=bucket_seconds)
    starts = F.col("prev").isNull() | (seconds_between(F.col("timestamp"), F.col("prev.timestamp"))
                                       > F.lit(float(gap_seconds)))
    numbered = running_totals(prev, keys, order, sums={"incident_no": starts.cast("bigint")},
                              bucket_seconds=bucket_seconds)
    grouped = numbered.groupBy(*keys, "incident_no").agg(
        F.min_by("alert_level", F.struct("timestamp", "id")).alias("alert_level"),
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
    )
    return grouped.select(*keys, "alert_level", "start_time", "end_time", "alerts",
                          seconds_between(F.col("end_time"), F.col("start_time")).alias("duration_sec"))


def shift_handover_report(readings: DataFrame, span_seconds: int = 3600,
                          bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Production and alarms in the hour before and the hour after each shift handover of a machine.

    A handover is a reading whose reported shift differs from the machine's
    previous reading's (both non-NULL, exact text). Windows are [t - span, t)
    and [t, t + span). Instead of pairing readings with handovers, each
    handover adds three probe rows (at t - span, t and t + span) to the
    machine's readings; the bucketed running totals give every probe the
    machine's totals up to that instant (probes sort before readings at the
    same time), and a window's sum is the difference of two probes' totals.
    """
    prev = with_previous(readings, KEY, READING_ORDER, ["shift"], bucket_seconds=bucket_seconds)
    handovers = prev.where(F.col("shift").isNotNull() & F.col("prev.shift").isNotNull()
                           & (F.col("shift") != F.col("prev.shift"))).select(
        "machine_id", F.col("kafka_partition").alias("handover_partition"),
        F.col("kafka_offset").alias("handover_offset"), F.col("timestamp").alias("handover_time"),
        F.col("prev.shift").alias("from_shift"), F.col("shift").alias("to_shift"))
    span = F.make_dt_interval(secs=F.lit(int(span_seconds)))
    at = F.col("handover_time")
    probes = handovers.select(
        "machine_id", "handover_partition", "handover_offset",
        F.inline(F.array(*[F.struct(F.lit(i).alias("_which"), ts.alias("timestamp"))
                           for i, ts in enumerate([at - span, at, at + span])])))
    zero = F.lit(0).cast("bigint")
    rows = readings.select(
        "machine_id", "timestamp", F.lit(1).alias("_kind"), "kafka_partition", "kafka_offset",
        F.lit(None).cast("int").alias("handover_partition"), F.lit(None).cast("bigint").alias("handover_offset"),
        F.lit(None).cast("int").alias("_which"),
        F.lit(1).cast("bigint").alias("_n"), F.coalesce(F.col("good_units").cast("bigint"), zero).alias("_good"),
        F.coalesce(F.col("scrap_units").cast("bigint"), zero).alias("_scrap"),
        F.when(F.col("alarm") == F.lit(True), 1).otherwise(0).cast("bigint").alias("_alarm"),
    ).unionByName(probes.select(
        "machine_id", "timestamp", F.lit(0).alias("_kind"), F.col("handover_partition").alias("kafka_partition"),
        F.col("handover_offset").alias("kafka_offset"), "handover_partition", "handover_offset", "_which",
        zero.alias("_n"), zero.alias("_good"), zero.alias("_scrap"), zero.alias("_alarm")))
    totals = running_totals(
        rows, KEY, ["timestamp", "_kind", "kafka_partition", "kafka_offset", "_which"],
        sums={"n": F.col("_n"), "good": F.col("_good"), "scrap": F.col("_scrap"), "alarms": F.col("_alarm")},
        bucket_seconds=bucket_seconds)
    at_probe = totals.where(F.col("_kind") == 0).groupBy("machine_id", "handover_partition", "handover_offset").agg(
        *[F.max(F.when(F.col("_which") == i, F.col(m))).alias(f"_{m}{i}")
          for i in range(3) for m in ("n", "good", "scrap", "alarms")])
    joined = handovers.join(at_probe, ["machine_id", "handover_partition", "handover_offset"])
    return joined.select(
        "machine_id", "handover_partition", "handover_offset", "handover_time", "from_shift", "to_shift",
        *[(F.col(f"_{m}{b}") - F.col(f"_{m}{a}")).alias(f"{name}_{side}")
          for name, m in (("readings", "n"), ("good", "good"), ("scrap", "scrap"), ("alarms", "alarms"))
          for side, a, b in (("before", 0, 1), ("after", 1, 2))])


def hall_peak_downtime(episodes: DataFrame, registry: DataFrame) -> DataFrame:
    """The moment of each day at which most machines of a hall were down, and which ones.

    Many machines down at once point to a common cause, such as a power or network
    failure. A machine is down from an episode's start up to its end, or to the last
    error seen while the episode is open. Episodes are cut at midnight; starts and ends
    within a hall's day are then added up in order of time. Machines that the registry
    doesn't know form a hall of their own.
    """
    down = (episodes.select("machine_id", F.col("start_time").alias("begin"), F.coalesce("end_time", "last_error_time").alias("stop"))
            .where("begin < stop").join(registry.select("machine_id", "scope"), "machine_id", "left")
            .withColumn("day", F.explode(F.sequence(F.to_date("begin"), F.to_date(F.col("stop") - F.expr("INTERVAL 1 MICROSECOND")))))
            .select("scope", "day", "machine_id", F.greatest("begin", F.col("day").cast("timestamp")).alias("begin"),
                    F.least("stop", F.date_add("day", 1).cast("timestamp")).alias("stop")))
    steps = (down.select("scope", "day", F.explode(F.array(
        F.struct(F.col("begin").alias("time"), F.lit(1).alias("change")),
        F.struct(F.col("stop").alias("time"), F.lit(-1).alias("change")))).alias("step"))
        .groupBy("scope", "day", "step.time").agg(F.sum("step.change").alias("change")))
    running = F.sum("change").over(Window.partitionBy("scope", "day").orderBy("time"))
    peaks = (steps.select("scope", "day", "time", running.alias("down")).groupBy("scope", "day")
             .agg(F.max("down").alias("peak_down"), F.min_by("time", F.struct(-F.col("down"), "time")).alias("peak_time"))
             .withColumnsRenamed({"scope": "hall", "day": "peak_day"}))
    at_peak = down.join(peaks, F.col("scope").eqNullSafe(F.col("hall")) & (F.col("day") == F.col("peak_day"))
                        & (F.col("begin") <= F.col("peak_time")) & (F.col("peak_time") < F.col("stop")))
    return (at_peak.groupBy("scope", "day", "peak_down", "peak_time")
            .agg(F.sort_array(F.collect_set("machine_id")).alias("machines")))
