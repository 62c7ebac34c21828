"""Which machines will enter the error state in the next minutes, learned from their past.

Every five-minute window of a machine is an example: what its readings looked like up to the end of the window,
and whether an error episode began within the horizon after it. Examples are split by time: the model learns from
those whose outcome was known before the cutoff and is judged on the windows after it.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 300_000_000  # microseconds
#: What a window is judged by. Each is cut into ranges of equal frequency, so absurd values and missing ones do no harm.
GAUGES = ["avg_temperature", "max_temperature", "avg_speed", "avg_oee", "avg_quality_score"]
COUNTS = ["alarm_count", "idle_seconds", "maintenance_seconds", "error_seconds", "total_readings", "recent_failures"]
#: Stands for a gauge without values, below all real ones, so that such windows get a range of their own.
MISSING = -1e15


def _window_ends(first: Column, last: Column) -> Column:
    """All window ends from ``first`` to ``last`` (microseconds); none if there is no whole window between them."""
    low, high = F.ceil(first / WINDOW) * WINDOW, F.floor(last / WINDOW) * WINDOW
    return F.when(low <= high, F.sequence(low, high, F.lit(WINDOW)))


def failure_examples(metrics: DataFrame, episodes: DataFrame, last_seen: DataFrame, horizon_seconds: int = 600,
                     memory_seconds: int = 3600) -> DataFrame:
    """Windows with the failures before their end and the outcome after it.

    ``failed`` tells whether an episode began in [window_end, window_end + horizon); it is NULL when the machine's
    last reading (``last_seen``: machine_id, last_reading) is earlier. ``recent_failures`` counts the episodes that began in the
    hour before the window's end. Each episode names the windows it concerns, so both are plain equi-joins.
    """
    start, horizon = F.unix_micros("start_time"), horizon_seconds * 1_000_000
    ahead = episodes.select("machine_id", F.explode(_window_ends(start - horizon + 1, start)).alias("end")).distinct()
    behind = (episodes.select("machine_id", F.explode(_window_ends(start + 1, start + memory_seconds * 1_000_000)).alias("end"))
              .groupBy("machine_id", "end").agg(F.count("*").alias("recent_failures")))
    joined = (metrics.withColumn("end", F.unix_micros("window_end")).join(ahead.withColumn("ahead", F.lit(True)), ["machine_id", "end"], "left")
              .join(behind, ["machine_id", "end"], "left").join(last_seen, "machine_id", "left"))
    known = F.unix_micros("last_reading") >= F.col("end") + horizon
    return joined.select(
        "machine_id", "window_start", "window_end", F.when(known, F.coalesce("ahead", F.lit(False))).alias("failed"),
        *[F.coalesce(F.col(name).cast("double"), F.lit(MISSING)).alias(name) for name in GAUGES],
        *[F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in COUNTS])


def fit_forecast(examples: DataFrame, least_failures: int = 50) -> PipelineModel | None:
    """Logistic regression on the ranges of all inputs; None if there are fewer failures, or others, than ``least_failures``."""
    counts = examples.groupBy("failed").count().collect()
    if min([row["count"] for row in counts if row["failed"] is not None] + [0] * (2 - len(counts))) < least_failures:
        return None
    inputs = GAUGES + COUNTS
    ranges, shown = [f"{name}_range" for name in inputs], [f"{name}_shown" for name in inputs]
    steps = [QuantileDiscretizer(inputCols=inputs, outputCols=ranges, numBucketsArray=[8] * len(inputs), handleInvalid="keep"),
             OneHotEncoder(inputCols=ranges, outputCols=shown, handleInvalid="keep"),
             VectorAssembler(inputCols=shown, outputCol="features"),
             LogisticRegression(labelCol="label", regParam=0.01, maxIter=50)]
    return Pipeline(stages=steps).fit(examples.withColumn("label", F.col("failed").cast("double")))


def failure_forecast(examples: DataFrame, model: PipelineModel | None, share: float) -> DataFrame:
    """Windows with their ``failure_probability``; ``share`` is everyone's if there is no model."""
    if model is None:
        scored = examples.withColumn("failure_probability", F.lit(float(share)))
    else:
        scored = model.transform(examples).withColumn("failure_probability", vector_to_array("probability")[1])
    return scored.select("machine_id", "window_start", "failed", "failure_probability")


def forecast_error(forecast: DataFrame, share: float) -> DataFrame:
    """Mean squared error of a forecast where the outcome is known, next to that of forecasting ``share`` for everyone."""
    outcome = F.col("failed").cast("double")
    return forecast.where("failed IS NOT NULL").agg(
        F.count("*").alias("windows"), F.avg((F.col("failure_probability") - outcome) ** 2).alias("forecast_error"),
        F.avg((F.lit(float(share)) - outcome) ** 2).alias("constant_error"))


def cutoff_of(metrics: DataFrame, part: float = 0.8) -> Any:
    """The time by which ``part`` of the span of all windows has passed; None without windows."""
    first, last = metrics.agg(F.min("window_start"), F.max("window_start")).first()
    return None if first is None else first + dt.timedelta(seconds=(last - first).total_seconds() * part)


def training_examples(examples: DataFrame, readings: DataFrame, cutoff: Any, horizon_seconds: int = 600) -> DataFrame:
    """Examples whose outcome was known from readings before ``cutoff``."""
    seen = readings.where(F.col("timestamp") < F.lit(cutoff)).groupBy("machine_id").agg(F.max("timestamp").alias("seen"))
    decided = F.col("window_end") + F.make_dt_interval(secs=F.lit(horizon_seconds))
    return examples.join(seen, "machine_id").where((decided <= F.col("seen")) & F.col("failed").isNotNull()).drop("seen")
