"""Times on the command line reach the job or are refused."""

from __future__ import annotations

import pytest

from plantmetrics import __main__ as command


def test_time_that_a_job_does_not_take_is_refused(capsys):
    with pytest.raises(SystemExit):
        command.main(["temperature_series", "in", "out", "--as-of", "2026-03-03 12:00:00"])
    assert "doesn't take --as-of" in capsys.readouterr().err


def test_range_reaches_the_job(spark, tmp_path, monkeypatch):
    def temperature_series(spark, folder, start=None, end=None):
        return spark.createDataFrame([(folder, start, end)], "folder string, start string, end string")

    monkeypatch.setattr(command, "available_jobs", lambda: {"temperature_series": temperature_series})
    command.main(["temperature_series", "in", str(tmp_path / "out"), "--start", "2026-03-03", "--end", "2026-03-04"])
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [("in", "2026-03-03", "2026-03-04")]
