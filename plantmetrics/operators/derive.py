"""Row-level rules and fleet reports over cleaned readings.

The rules (scrap classification, condition quality, job progress, alert rules)
are deterministic expressions evaluated per reading; the reports are single
``groupBy().agg()`` plans.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantmetrics.functions import count_when, is_exactly, unit_scrap_rate
from plantmetrics.functions.expressions import seconds_between
from plantmetrics.schemas import RECORD_KEY

# Pandas functions of this module are shipped to executors by value, so
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Scrap reason to scrap category; any other non-NULL reason is UNKNOWN.
SCRAP_CATEGORIES = {
    "TEMPERATURE_HIGH": "MACHINE_ERROR",
    "SPEED_DEVIATION": "MACHINE_ERROR",
    "MACHINE_VIBRATION": "MACHINE_ERROR",
    "MATERIAL_DEFECT": "MATERIAL",
    "OPERATOR_ERROR": "OPERATOR",
    "QUALITY_CHECK": "QUALITY",
}
UNKNOWN_CATEGORY = "UNKNOWN"


def scrap_category(reason: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Category of a scrap reason by exact text; unlisted reasons give UNKNOWN, NULL stays NULL."""
    r = F.col(reason) if isinstance(reason, str) else reason
    table = F.create_map(*[F.lit(x) for kv in (mapping or SCRAP_CATEGORIES).items() for x in kv])
    return F.when(r.isNotNull(), F.coalesce(F.element_at(table, r), F.lit(UNKNOWN_CATEGORY)))


def classify_scrap(readings: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    return readings.select(*RECORD_KEY, "machine_id", "timestamp", "scrap_reason",
                           scrap_category("scrap_reason", mapping).alias("category"))


def scrap_category_mismatch(readings: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Readings with a reason whose reported category is NULL or differs from the mapped one."""
    expected = scrap_category("scrap_reason", mapping)
    staged = readings.where(F.col("scrap_reason").isNotNull()).select(
        *RECORD_KEY, "machine_id", "timestamp", "scrap_reason",
        F.col("scrap_category").alias("reported_category"), expected.alias("expected_category"))
    return staged.where(F.col("reported_category").isNull()
                        | (F.col("reported_category") != F.col("expected_category")))


def base_quality(temperature: Column, speed: Column, optimal: float = 1000.0) -> Column:
    """(1 - clamp((t - 50) / 100, 0, 0.3)) * (1 - min(|speed - optimal| / 1000, 0.2)); NULL if either is."""
    heat = F.least(F.greatest((temperature - 50.0) / 100.0, F.lit(0.0)), F.lit(0.3))
    drift = F.least(F.abs(speed - F.lit(float(optimal))) / 1000.0, F.lit(0.2))
    # least() and greatest() skip NULLs.
    return F.when(temperature.isNotNull() & speed.isNotNull(), (1.0 - heat) * (1.0 - drift))


def condition_quality(readings: DataFrame, optimal: float = 1000.0) -> DataFrame:
    """Expected quality and scrap rate of each reading from its temperature and speed."""
    base = base_quality(F.col("temperature"), F.col("speed"), optimal)
    return readings.select(*RECORD_KEY, "machine_id", "timestamp", base.alias("base_quality"),
                           (0.2 * (1.0 - base)).alias("expected_scrap_rate"))


def job_progress(readings: DataFrame) -> DataFrame:
    """Produced units (counter modulo target, sign of the counter) and progress of each reading."""
    target, count = F.col("target_units"), F.col("production_count")
    produced = F.when((target > 0) & count.isNotNull(), count % target)
    progress = F.when((target > 0) & produced.isNotNull(),
                      produced.cast("double") / target.cast("double")).otherwise(F.lit(0.0))
    return readings.select(*RECORD_KEY, "machine_id", "timestamp", produced.cast("int").alias("produced"),
                           progress.alias("progress"))


def maintenance_age(readings: DataFrame, as_of) -> DataFrame:
    """Per machine, the latest reported maintenance time and its age in days at ``as_of``."""
    from plantmetrics.plans.views import ts

    agg = readings.groupBy("machine_id").agg(F.max("last_maintenance").alias("last_maintenance"))
    days = seconds_between(ts(as_of), F.col("last_maintenance")) / 86400.0
    return agg.select("machine_id", "last_maintenance", days.alias("days_since"))


def productive() -> Column:
    """RUNNING, alarm-free and made units; false when any operand is NULL."""
    made = F.col("good_units").cast("bigint") + F.col("scrap_units").cast("bigint")
    return F.coalesce(is_exactly("state", "RUNNING") & (F.col("alarm") == F.lit(False)) & (made > 0),
                      F.lit(False))


def scrap_condition_gap(readings: DataFrame, optimal: float = 1000.0) -> DataFrame:
    """Observed scrap rate on productive readings against the rate their conditions predict.

    The expected rate is computed on the same row, so the per-record join of the
    two results is a projection, not a shuffle.
    """
    expected = 0.2 * (1.0 - base_quality(F.col("temperature"), F.col("speed"), optimal))
    staged = readings.where(productive()).select(
        "machine_id", "good_units", "scrap_units", expected.alias("expected_scrap_rate"))
    agg = staged.groupBy("machine_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("productive_readings"),
        F.sum(F.col("scrap_units").cast("bigint")).alias("_scrap"),
        F.sum(F.col("good_units").cast("bigint") + F.col("scrap_units").cast("bigint")).alias("_made"),
        F.avg("expected_scrap_rate").alias("expected_rate"),
    )
    observed = F.col("_scrap").cast("double") / F.col("_made").cast("double")
    return agg.select("machine_id", "productive_readings", observed.alias("observed_rate"), "expected_rate",
                      (observed - F.col("expected_rate")).alias("gap"))


def _tidy_name(values: pd.Series) -> pd.Series:
    """NFC form, white-space runs made one space, trimmed; empty becomes None."""
    def tidy(x):
        if x is None:
            return None
        out = " ".join(unicodedata.normalize("NFC", x).split())
        return out or None
    return values.map(tidy)


tidy_name = F.pandas_udf(_tidy_name, T.StringType())


def operator_performance(readings: DataFrame) -> DataFrame:
    """Production, scrap, OEE and alarms per operator, names normalised so spellings merge.

    Readings are first reduced per raw name and machine (combined map-side), so
    the Arrow-batched name normalisation runs once per distinct pair, not per reading.
    """
    per_name = readings.groupBy("operator_name", "machine_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("good_units").cast("bigint")).alias("_good"),
        F.sum(F.col("scrap_units").cast("bigint")).alias("_scrap"),
        F.sum("oee").alias("_oee_sum"),
        F.count("oee").alias("_oee_n"),
        count_when(F.col("alarm")).alias("_alarms"),
    )
    grouped = per_name.groupBy(tidy_name(F.col("operator_name")).alias("operator")).agg(
        F.sum("_n").cast("bigint").alias("readings"),
        F.count_distinct("machine_id").cast("bigint").alias("machines"),
        F.coalesce(F.sum("_good"), F.lit(0)).cast("bigint").alias("good_units"),
        F.coalesce(F.sum("_scrap"), F.lit(0)).cast("bigint").alias("scrap_units"),
        F.when(F.sum("_oee_n") > 0, F.sum("_oee_sum") / F.sum("_oee_n")).alias("avg_oee"),
        F.sum("_alarms").cast("bigint").alias("alarm_count"),
    )
    return grouped.select("operator", "readings", "machines", "good_units", "scrap_units",
                          unit_scrap_rate(F.col("good_units"), F.col("scrap_units")).alias("scrap_rate"),
                          "avg_oee", "alarm_count")


def firmware_comparison(readings: DataFrame) -> DataFrame:
    """OEE, temperature, alarm rate and error share per firmware version (NULL is a group)."""
    grouped = readings.groupBy("firmware_version").agg(
        F.count_distinct("machine_id").cast("bigint").alias("machines"),
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.avg("oee").alias("avg_oee"),
        F.avg("temperature").alias("avg_temperature"),
        count_when(F.col("alarm")).alias("_alarms"),
        count_when(F.col("state") == "ERROR").alias("_errors"),
    )
    return grouped.select(
        "firmware_version", "machines", "readings", "avg_oee", "avg_temperature",
        (F.col("_alarms").cast("double") / F.col("readings").cast("double")).alias("alarm_rate"),
        (F.col("_errors").cast("double") / F.col("readings").cast("double")).alias("error_share"),
    )


def arrival_delay_by_hour(readings: DataFrame) -> DataFrame:
    """Per hour of broker arrival: readings, mean and greatest event-to-arrival delay, and delays over 2 min."""
    delay = seconds_between(F.col("kafka_ts"), F.col("timestamp"))
    return readings.groupBy(F.date_trunc("hour", "kafka_ts").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.avg(delay).alias("mean_delay_sec"),
        F.max(delay).alias("max_delay_sec"),
        F.count_if(delay > 120.0).cast("bigint").alias("over_2_min"),
    )


def alarm_rate_by_temperature_band(readings: DataFrame) -> DataFrame:
    """Alarm rate per machine and dashboard temperature band (green, yellow, red; NULL temperature apart)."""
    from plantmetrics.functions import band_higher_worse

    band = band_higher_worse("temperature", 60, 80)
    grouped = readings.groupBy("machine_id", band.alias("temperature_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        count_when(F.col("alarm")).cast("bigint").alias("alarms"),
    )
    return grouped.withColumn("alarm_rate", F.col("alarms").cast("double") / F.col("readings").cast("double"))


# Alert rules: (type, level, condition). A NULL operand never matches.
def alert_rules() -> list[tuple[str, str, Column]]:
    t, s = F.col("temperature"), F.col("state")
    return [
        ("OVERHEAT", "CRITICAL", t > 75),
        ("MACHINE_ERROR", "CRITICAL", s == "ERROR"),
        ("HIGH_TEMPERATURE", "WARNING", (t >= 60) & (t <= 75)),
        ("LOW_OEE", "WARNING", F.col("oee") < 0.7),
        ("ALARM", "WARNING", F.col("alarm") == F.lit(True)),
        ("MAINTENANCE", "INFO", s == "MAINTENANCE"),
    ]


def _alert_message(alert_type: str) -> Column:
    templates = {
        "OVERHEAT": F.format_string("Temperature %.2f exceeds 75", F.col("temperature")),
        "MACHINE_ERROR": F.lit("Machine reported the ERROR state"),
        "HIGH_TEMPERATURE": F.format_string("Temperature %.2f is between 60 and 75", F.col("temperature")),
        "LOW_OEE": F.format_string("OEE %.3f is below 0.7", F.col("oee")),
        "ALARM": F.lit("Machine raised an alarm"),
        "MAINTENANCE": F.lit("Machine is in maintenance"),
    }
    return F.concat(F.col("machine_id"), F.lit(": "), templates[alert_type])


def machine_alerts(readings: DataFrame) -> DataFrame:
    """One alert per reading and matching rule, stateless, so it runs the same on a stream.

    The matching rules are built as an array of structs and exploded with
    ``inline``, a narrow per-row step with no shuffle.
    """
    candidates = F.array(*[
        F.struct(F.lit(name).alias("alert_type"), F.lit(level).alias("alert_level"),
                 F.coalesce(cond, F.lit(False)).alias("hit"), _alert_message(name).alias("alert_message"))
        for name, level, cond in alert_rules()
    ])
    matched = F.filter(candidates, lambda a: a["hit"])
    exploded = readings.select(*RECORD_KEY, "machine_id", "timestamp", "temperature", "speed", "oee",
                               F.col("state").alias("machine_state"), F.inline(matched))
    return exploded.select(*RECORD_KEY, "machine_id", "timestamp", "alert_type", "alert_level",
                           "alert_message", "temperature", "speed", "oee", "machine_state")



def oee_loss_breakdown(factors: DataFrame) -> DataFrame:
    """Splits each machine's daily gap to perfect OEE into availability, performance and quality losses.

    ``oee`` and the three losses add up to 1. Factors are clamped to [0, 1]. Repeated
    inserts of a reading count once; readings lacking a factor are only counted.
    """
    names = ["availability", "performance", "quality"]
    once = factors.select("machine_id", "timestamp", *names).distinct()
    complete = F.lit(True)
    for name in names:
        complete = complete & F.col(name).isNotNull() & ~F.isnan(name)
    a, p, q = (F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(name))) for name in names)

    def mean(share: Column) -> Column:
        return F.avg(F.when(complete, share))

    return once.groupBy("machine_id", F.to_date("timestamp").alias("day")).agg(
        count_when(complete).alias("readings"), count_when(~complete).alias("incomplete_readings"),
        mean(a * p * q).alias("oee"), mean(1 - a).alias("availability_loss"),
        mean(a * (1 - p)).alias("performance_loss"), mean(a * p * (1 - q)).alias("quality_loss"))
