"""Readings that depart from what the same machine showed shortly before, in the same state."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantmetrics.schemas import RECORD_KEY

# Shipped to executors by value, so workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAUGES = ("temperature", "speed", "oee", "quality_score")
#: Differences up to this are rounding.
NEGLIGIBLE = 1e-9


Moments = tuple[np.ndarray, np.ndarray, np.ndarray]


def merged(left: Moments, right: Moments) -> Moments:
    """Count, mean and sum of squared deviations of two sets of values together."""
    count = left[0] + right[0]
    apart, share = right[1] - left[1], right[0] / np.maximum(count, 1)
    return count, left[1] + apart * share, left[2] + right[2] + apart * apart * left[0] * share


def trailing_moments(at: np.ndarray, values: np.ndarray, span: int) -> Moments:
    """Count, mean and sample standard deviation of the values in [t - span, t), for every t of ``at`` in ascending order.

    Each span is put together from blocks of 1, 2, 4 and more values. Nothing is ever subtracted from a longer sum,
    so one absurd value doesn't spoil the spans after it, and the deviation of equal values is exactly 0. Spans with an
    infinite value have no mean.
    """
    first, end = np.searchsorted(at, at - span), np.searchsorted(at, at)
    none = np.zeros(len(at))
    total: Moments = (none, none, none)
    blocks: Moments = (np.ones(len(values)), values, np.zeros(len(values)))
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        while (first < end).any():
            # A span that begins or ends within a pair of blocks takes its half of the pair on its own.
            for edge, odd in ((first, (first < end) & (first % 2 == 1)), (end - 1, (first < end) & (end % 2 == 1))):
                taken = merged(total, tuple(part[np.clip(edge, 0, len(part) - 1)] for part in blocks))
                total = tuple(np.where(odd, new, old) for new, old in zip(taken, total))
            first, end = (first + 1) // 2, end // 2
            even = len(blocks[0]) // 2 * 2
            blocks = merged(tuple(part[0:even:2] for part in blocks), tuple(part[1:even:2] for part in blocks))
            if not len(blocks[0]):
                break
        return total[0], total[1], np.sqrt(total[2] / (total[0] - 1))


def _departures(span: int, limit: float, min_values: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        """One machine's anomalies in one bucket, which also holds the span before it."""
        found = []
        for _, in_state in rows.sort_values("at").groupby("state", dropna=False, sort=False):
            for gauge in GAUGES:
                known = in_state[in_state[gauge].notna()]
                values = known[gauge].to_numpy(np.float64)
                if not known["own"].any():
                    continue
                count, mean, deviation = trailing_moments(known["at"].to_numpy(), values, span)
                away = np.abs(values - mean)
                far = known["own"].to_numpy() & (count >= min_values) & (away > NEGLIGIBLE) & (away > limit * deviation)
                found.append(known.loc[far, [*RECORD_KEY, "machine_id", "timestamp"]].assign(
                    gauge=gauge, value=values[far], baseline_mean=mean[far], baseline_stddev=deviation[far]))
        return pd.concat(found) if found else rows.iloc[:0][[*RECORD_KEY, "machine_id", "timestamp"]].assign(
            gauge="", value=0.0, baseline_mean=0.0, baseline_stddev=0.0)
    return find


def gauge_anomalies(readings: DataFrame, span_seconds: int = 3600, limit: float = 3.0, min_values: int = 30) -> DataFrame:
    """Readings whose temperature, speed, OEE or quality departs from the machine's own in the span before.

    A reading at time t is compared with the readings of its machine and state in [t - span, t). It is returned, once
    per gauge, if there are at least ``min_values`` values and it is more than ``limit`` sample standard deviations
    from their mean. Earlier anomalies count as well; readings of the same time don't.

    Time is cut into buckets as long as the span. Each bucket of a machine also gets the rows of the bucket
    before it, which hold all that its readings are compared with, so a busy machine is spread over its buckets.
    """
    span = int(span_seconds) * 1_000_000
    timed = readings.select(*RECORD_KEY, "machine_id", "timestamp", "state", *GAUGES, F.unix_micros("timestamp").alias("at"))
    own_bucket = F.floor(F.col("at") / span)
    spread = (timed.withColumn("bucket", F.explode(F.array(own_bucket, own_bucket + 1)))
              .withColumn("own", F.col("bucket") == own_bucket))
    types = {field.name: field.dataType.simpleString() for field in readings.schema}
    schema = ", ".join(f"{name} {types[name]}" for name in [*RECORD_KEY, "machine_id", "timestamp"])
    return spread.groupBy("machine_id", "bucket").applyInPandas(
        _departures(span, limit, min_values), f"{schema}, gauge string, value double, baseline_mean double, baseline_stddev double")
