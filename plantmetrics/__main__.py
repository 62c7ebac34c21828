"""Run one named job over a folder of tables and write its result as Parquet.

    python -m plantmetrics machine_metrics_5min /data/factory /data/out/metrics
    python -m plantmetrics current_machine_status /data/factory /data/out/status --as-of "2026-03-03 23:55:00"
    python -m plantmetrics oee_series /data/factory /data/out/oee --start "2026-03-03 12:00:00" --end "2026-03-03 18:00:00"
    python -m plantmetrics --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from plantmetrics import jobs

# Helpers of the jobs module that are not jobs themselves.
_HELPERS = {"readings", "stored_readings", "compacted_metrics", "deduped_scrap", "latest_time"}


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plantmetrics", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding telemetry_raw.parquet and the stored tables")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--as-of", dest="as_of", help="time the dashboard jobs report as of (UTC)")
    parser.add_argument("--start", help="start of the time range of jobs that take one (UTC)")
    parser.add_argument("--end", help="end of the time range of jobs that take one (UTC)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not (args.folder and args.output):
        parser.error("give a job from --list, a folder and an output path")
    fn = registry[args.job]
    kwargs = {name: value for name in ("as_of", "start", "end") if (value := getattr(args, name))}
    if refused := kwargs.keys() - inspect.signature(fn).parameters:
        parser.error(f"{args.job} doesn't take " + ", ".join("--" + name.replace("_", "-") for name in sorted(refused)))
    from pyspark.sql import SparkSession

    spark = (SparkSession.builder.appName(f"plantmetrics-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    fn(spark, args.folder, **kwargs).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
