"""Streams stopped and resumed over a landing folder end in the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import differences, duckdb_tables
from conftest import data_dir
from tablerank import schemas
from tablerank.jobs import history, records
from tablerank.jobs.streams import INGEST_SCRAPED_ROWS_SQL
from tablerank.plans.transform import enriched_columns
from tablerank.sources import raw_log, tables
from tablerank.streaming import jobs as streams

AS_OF = "2026-03-14T19:03:58"


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Scraped rows landed in two parts; the second repeats some rows of the first and holds late rows."""
    rows = tables.scraped_rows(spark, data_dir("sf0.001"))
    root = str(tmp_path_factory.mktemp("landing"))
    folder = os.path.join(root, "rows")
    cut = F.pmod(F.xxhash64("run_id", "rank"), F.lit(3))
    first = rows.filter(cut != 0)
    second = rows.filter(cut == 0).unionByName(first.limit(200))
    first.write.parquet(os.path.join(folder, "part=1"))
    return folder, second, root


def _resume(spark, landing, start, name):
    folder, second, root = landing
    checkpoint = os.path.join(root, name, "_checkpoint")
    out = os.path.join(root, name)
    source = streams.read_stream(spark, folder, schemas.SCRAPED_ROWS, max_files_per_trigger=1)
    streams.run_until_caught_up(start(source, out, checkpoint))
    if not os.path.isdir(os.path.join(folder, "part=2")):
        second.write.parquet(os.path.join(folder, "part=2"))
    source = streams.read_stream(spark, folder, schemas.SCRAPED_ROWS, max_files_per_trigger=1)
    streams.run_until_caught_up(start(source, out, checkpoint))
    return out


def test_counts_resume_without_double_counting(spark, landing):
    out = _resume(spark, landing, streams.quality_counts_stream, "counts")
    con = duckdb_tables(data_dir("sf0.001"))
    problems = differences(streams.current_counts(spark, out), con, records.QUALITY_COUNTS_SQL)
    assert not problems, "\n".join(problems)


def test_current_population_resumes(spark, landing):
    out = _resume(spark, landing, streams.current_population_stream, "current")
    con = duckdb_tables(data_dir("sf0.001"))
    problems = differences(streams.current_population_table(spark, out), con, history.CURRENT_POPULATION_UPSERT_SQL)
    assert not problems, "\n".join(problems)


def test_enriched_runs_are_revised(spark, landing):
    def start(source, out, checkpoint):
        return streams.transform_records_stream(source, out, checkpoint, as_of=AS_OF)

    out = _resume(spark, landing, start, "enriched")
    con = duckdb_tables(data_dir("sf0.001"))
    got = streams.enriched_table(spark, out).select(enriched_columns(["run_id", "page_url"]))
    problems = differences(got, con, records.transform_records_sql("2026-03-14 19:03:58"))
    assert not problems, "\n".join(problems)


def test_ingested_rows_count_once_over_two_landings(spark, landing):
    runs = tables.scrape_runs(spark, data_dir("sf0.001"))

    def start(source, out, checkpoint):
        return streams.ingest_stream(source, runs, out, checkpoint)

    out = _resume(spark, landing, start, "ingest")
    con = duckdb_tables(data_dir("sf0.001"))
    problems = differences(streams.ingested_rows(spark, out), con, INGEST_SCRAPED_ROWS_SQL)
    assert not problems, "\n".join(problems)


def test_first_landing_moves_its_rows_once_and_keeps_no_fingerprints(spark, scratch_dir):
    rows = tables.scraped_rows(spark, data_dir("sf0.001"))
    new = raw_log.new_rows(rows, raw_log.stored_rows(spark, scratch_dir, raw_log.touched_runs(rows)))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan and "SortAggregate" not in plan
    assert raw_log.parts(new)["raw"].columns == list(schemas.RAW_COLUMNS)
    assert new.count() == rows.distinct().count()


def test_streamed_extraction_equals_batch_extraction(spark):
    from tablerank.jobs import pages
    from tablerank.jobs import streams as stream_jobs

    folder = data_dir("sf0.001")
    streamed = stream_jobs.stream_extract_records(spark, folder)
    batch = pages.extract_records(spark, folder)
    assert streamed.count() == batch.count()
    assert streamed.select(batch.columns).exceptAll(batch).count() == 0


def test_daily_volume_days_carry_their_full_counts(spark):
    from tablerank.jobs import streams as stream_jobs

    folder = data_dir("sf0.001")
    got = {r["day"]: (r["rows"], r["valid_rows"]) for r in stream_jobs.stream_daily_volume_watermarked(spark, folder).collect()}
    assert got
    con = duckdb_tables(folder)
    sql = f"""WITH {records.typed_rows_sql("scraped_rows")}
SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE population_numeric > 0) AS valid
FROM typed GROUP BY 1"""
    expected = {d: (n, v) for d, n, v in con.execute(sql).fetchall()}
    # Days still inside the watermark delay are not emitted yet; every emitted day is complete.
    assert set(got) <= set(expected)
    assert all(got[d] == expected[d] for d in got)
