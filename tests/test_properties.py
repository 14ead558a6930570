"""Invariants over generated scraped rows: counts add up, results ignore partitioning,
shares sum to one and hierarchy parents equal the sum of their children."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import fixtures
from tablerank.operators import aggregates, records, views
from tablerank.plans.transform import transform_records

AS_OF = "2026-01-01T00:00:00"

# Made-up cell texts in the shapes scrapers meet: grouped digits, footnotes,
# signs, words, blanks and nulls.
populations = st.one_of(
    st.integers(min_value=0, max_value=2_000_000_000).map(lambda n: f"{n:,}"),
    st.integers(min_value=1, max_value=900_000_000).map(lambda n: f"{n:,}[{n % 9}]"),
    st.integers(min_value=1, max_value=10**7).map(lambda n: f"-{n}"),
    st.sampled_from(["N/A", "—", "", "0", "1.5 million", "99999999999999999999"]),
    st.none(),
)
shares = st.one_of(
    st.floats(min_value=0, max_value=30, allow_nan=False).map(lambda x: f"{x:.1f}%"),
    st.sampled_from(["<0.1%", " 5.5 % ", "1,2%", "n/a", ""]),
    st.none(),
)
names = st.sampled_from(["Alpha", "Beta[a]", "Gamma (G)", "(Delta)", " Eta ", "Alpha", "Zeta"])
rows = st.lists(
    st.tuples(st.integers(min_value=1, max_value=3), st.integers(min_value=1, max_value=40), names, populations, shares),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _raw(spark, generated):
    parts = []
    for run in sorted({g[0] for g in generated}):
        picked = [(rank, name, pop, share) for r, rank, name, pop, share in generated if r == run]
        parts.append(fixtures.scraped_rows(spark, picked, run_id=run))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df


def _rounded(row):
    return tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)


@SETTINGS
@given(generated=rows)
def test_counts_add_up(spark, generated):
    raw = _raw(spark, generated)
    counts = aggregates.quality_counts(records.distinct_rows(raw)).collect()
    assert sum(c["total_records"] for c in counts) == raw.distinct().count()
    for c in counts:
        assert c["valid_records"] + c["invalid_records"] == c["total_records"]
        assert c["null_population"] <= c["invalid_records"]
    enriched = transform_records(raw, as_of=AS_OF)
    assert enriched.count() == sum(c["valid_records"] for c in counts)
    by_class = aggregates.category_distribution(enriched).groupBy("run_id").sum("row_count").collect()
    valid = {c["run_id"]: c["valid_records"] for c in counts}
    assert all(r[1] == valid[r[0]] for r in by_class)


@SETTINGS
@given(generated=rows)
def test_results_ignore_partitioning_and_order(spark, generated):
    raw = _raw(spark, generated)
    a = transform_records(raw, as_of=AS_OF).collect()
    b = transform_records(raw.repartition(5).orderBy("country"), as_of=AS_OF).collect()
    assert sorted(map(_rounded, a), key=repr) == sorted(map(_rounded, b), key=repr)


@SETTINGS
@given(generated=rows, top_n=st.sampled_from([5, 20, 50]))
def test_shares_and_hierarchy(spark, generated, top_n):
    enriched = transform_records(_raw(spark, generated), as_of=AS_OF)
    view = views.prepare_view(enriched, fixtures.continents(spark))
    selection = views.dashboard_selection(view, top_n=top_n).cache()
    totals = {}
    for r in views.share_by_name(selection).collect():
        totals[r["run_id"]] = totals.get(r["run_id"], 0.0) + r["share"]
    assert all(math.isclose(t, 1.0, rel_tol=1e-9) for t in totals.values())
    nodes = views.hierarchy(selection).collect()
    for parent in (n for n in nodes if n["level"] == "continent"):
        children = [
            n["population"] for n in nodes
            if n["level"] == "country" and n["run_id"] == parent["run_id"] and n["continent"] == parent["continent"]
        ]
        assert parent["population"] == sum(children)
    for r in selection.collect():
        assert r["position"] <= top_n
    selection.unpersist()
