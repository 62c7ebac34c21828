"""Column expressions shared by the operators.

All are plain ``Column -> Column`` builders over built-in Spark functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantmetrics.schemas import STATES


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round half away from zero, after taking the value to 12 decimal places.

    Doubles carry binary noise (0.9025 is stored as 0.90249999...), so the value
    is first fixed to 12 places as a decimal, then rounded; Spark's decimal
    rounding is half-up, which is half away from zero.
    """
    fixed = col(c).try_cast("decimal(28,12)")
    return F.round(fixed, places).cast("double")


def safe_ratio(num: Column | str, den: Column | str, default: float | None = 0.0) -> Column:
    """``num / den`` as a double when ``den > 0``, else ``default``."""
    n, d = col(num), col(den)
    value = n.cast("double") / d.cast("double")
    out = F.when(d > 0, value)
    return out.otherwise(F.lit(default).cast("double")) if default is not None else out


def is_exactly(c: Column | str, text: str) -> Column:
    """NULL-safe exact text comparison: NULL never matches."""
    return F.coalesce(col(c) == F.lit(text), F.lit(False))


def count_when(cond: Column) -> Column:
    """Count of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def state_total(running: Column | str, idle: Column | str, maintenance: Column | str,
                error: Column | str) -> Column:
    """T = greatest(running + idle + maintenance + error, 1).

    A NULL term makes the sum NULL, and ``greatest`` skips NULLs, so T is then 1.
    """
    s = col(running) + col(idle) + col(maintenance) + col(error)
    return F.greatest(s.cast("double"), F.lit(1.0))


def share_pct(count: Column | str, total: Column, places: int = 2) -> Column:
    """``count / total * 100`` rounded half away from zero."""
    return round_half_away(col(count).cast("double") / total * 100.0, places)


def health_score(avg_oee: Column | str, scrap_rate: Column | str, error_seconds: Column | str,
                 total: Column) -> Column:
    """avg_oee * (1 - coalesce(scrap_rate, 0)) * (1 - error_seconds / T), 3 places, unclamped."""
    raw = (col(avg_oee) * (1.0 - F.coalesce(col(scrap_rate), F.lit(0.0)))
           * (1.0 - col(error_seconds).cast("double") / total))
    return round_half_away(raw, 3)


def state_count_columns(state: Column | str = "state") -> list[Column]:
    """Per-state reading counts of a window: running_, maintenance_, idle_, error_seconds."""
    s = col(state)
    names = {"RUNNING": "running_seconds", "MAINTENANCE": "maintenance_seconds",
             "IDLE": "idle_seconds", "ERROR": "error_seconds"}
    return [count_when(s == F.lit(st)).alias(names[st]) for st in ["RUNNING", "MAINTENANCE", "IDLE", "ERROR"]]


def availability_pct(state: Column | str = "state") -> Column:
    """Aggregate: running readings / greatest(readings in the four states, 1) * 100, 2 places."""
    s = col(state)
    running = count_when(s == F.lit("RUNNING"))
    known = count_when(s.isin(*STATES))
    return round_half_away(running.cast("double") / F.greatest(known, F.lit(1)).cast("double") * 100.0, 2)


def unit_scrap_rate(good: Column, scrap: Column, places: int = 4) -> Column:
    """scrap / (good + scrap), rounded, 0.0 when nothing was made."""
    total = good + scrap
    return F.when(total != 0, round_half_away(scrap.cast("double") / total.cast("double"), places)) \
        .otherwise(F.lit(0.0))


def distinct_sorted_with_null(c: Column | str) -> Column:
    """Aggregate: distinct values sorted by code point, a NULL kept once and last.

    ``collect_set`` drops NULLs, so values are wrapped in a struct first.
    """
    wrapped = F.collect_set(F.struct(col(c).alias("v")))
    values = F.transform(wrapped, lambda s: s["v"])
    return F.array_sort(values)


def minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 60_000_000.0


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1_000_000.0


def band_higher_worse(value: Column | str, yellow: float, red: float) -> Column:
    """green below ``yellow``, yellow from it, red from ``red``; NULL stays NULL."""
    v = col(value)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v >= red, "red").when(v >= yellow, "yellow").otherwise("green"))


def band_higher_better(value: Column | str, yellow: float, green: float) -> Column:
    """red below ``yellow``, yellow from it, green from ``green``; NULL stays NULL."""
    v = col(value)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v >= green, "green").when(v >= yellow, "yellow").otherwise("red"))
