"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "scraped_rows",
    "scrape_runs",
    "page_snapshots",
    "country_continents",
    "export_files",
    "place_runs",
    "place_rows",
)


def duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with each table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.9g}")))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, int):
            out.append((1, float(v)) if abs(v) < 2**53 else (3, v))
        else:
            out.append((4, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def differences(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9, show: int = 5) -> list[str]:
    """Describe how the Spark rows differ from the SQL rows; empty when they agree.

    Columns must agree by name and order; rows are compared as multisets,
    doubles within ``rel`` relative tolerance.
    """
    result = con.execute(sql)
    sql_columns = [d[0] for d in result.description]
    sql_rows = [tuple(_norm(v) for v in r) for r in result.fetchall()]
    problems = []
    if list(spark_df.columns) != sql_columns:
        problems.append(f"columns differ: spark {spark_df.columns} sql {sql_columns}")
        return problems
    spark_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} sql {len(sql_rows)}")
    spark_rows.sort(key=_sort_key)
    sql_rows.sort(key=_sort_key)
    for a, b in zip(spark_rows, sql_rows):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= show:
                break
    return problems
