"""The command line runs the scrape job and writes every output."""

from __future__ import annotations

import os

from conftest import data_dir
from tablerank import __main__ as cli
from tablerank.sources import sinks


def test_command_line_writes_outputs(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    cli.main(["--tables", data_dir("sf0.001"), "--out", out, "--formats", "csv,json", "--as-of", "2026-01-01T00:00:00"])
    assert sorted(os.listdir(out)) == ["csv", "dashboard", "json", "report", "status"]
    status = spark.read.parquet(sinks.current_version(os.path.join(out, "status")))
    report = spark.read.parquet(sinks.current_version(os.path.join(out, "report")))
    ok = status.filter("status = 'ok' AND valid_records > 0").count()
    assert report.count() == ok > 0
