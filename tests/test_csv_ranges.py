"""One CSV file read by several tasks."""

from __future__ import annotations

import csv
import os
import random

import pytest

from tablerank.sources import csv_ranges, data_file


@pytest.mark.parametrize(("split", "line_end"), [(40, "\n"), (300, "\r\n"), (1 << 27, "\n")])
def test_records_equal_those_of_a_serial_reader(spark, scratch_dir, split, line_end):
    rng = random.Random(split)
    pieces = ["a", "é", ",", '"', "\n", "\r\n", " ", "word", "\n\n", "x" * 90]
    rows = [[str(i), "".join(rng.choices(pieces, k=rng.randint(0, 9))), rng.choice(["", "z", 'q"'])] for i in range(300)]
    rows.append(["300", "line\n" * 60, "over several ranges"])
    path = os.path.join(scratch_dir, "rows.csv")
    with open(path, "w", newline="", encoding="utf-8-sig") as f:
        writer = csv.writer(f, lineterminator=line_end)
        writer.writerows([["id", "long\nname", "c"], *rows[:150]])
        f.write(line_end)
        writer.writerows(rows[150:])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        found = data_file._read_csv(spark, path)
        assert found.columns == ["id", "long\nname", "c"]
        assert sorted(([v or "" for v in r] for r in found.collect()), key=lambda r: int(r[0])) == rows
        if split < 1000:
            assert csv_ranges._lines(spark, path).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
