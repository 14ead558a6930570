"""Every query with reference SQL returns the same rows as that SQL in DuckDB.

Run over the smallest scale and over the small copy of the tables that holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import differences, duckdb_tables
from conftest import data_root
from tablerank.jobs import  records

AS_OF = "2026-03-14T19:03:58"
AS_OF_TEXT = "2026-03-14 19:03:58"

SCALES = ["sf0.001", "odd"]


def _folder(scale: str) -> str:
    path = os.path.join(data_root(), scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


@pytest.fixture(scope="module")
def connections():
    return {}


def _con(connections, folder):
    if folder not in connections:
        connections[folder] = duckdb_tables(folder)
    return connections[folder]


@pytest.mark.parametrize("scale", SCALES)
def test_processing_stamp_is_one_time_for_every_valid_row(spark, connections, scale):
    folder = _folder(scale)
    df = records.processing_stamp(spark, folder, as_of=AS_OF)
    sql = f"""{records.ENRICHED_ROWS_SQL}
SELECT run_id, rank, '{AS_OF_TEXT}' AS processed_at, 2026 AS extraction_year FROM enriched"""
    problems = differences(df, _con(connections, folder), sql)
    assert not problems, "\n".join(problems)
