"""The 50-row population list: enriched columns, reports and the dashboard view."""

from __future__ import annotations

import math

import pytest

import fixtures
from tablerank.operators import aggregates, records, views
from tablerank.plans.transform import transform_records

AS_OF = "2026-03-14 19:03:58"


@pytest.fixture(scope="module")
def enriched(spark):
    return transform_records(fixtures.golden_rows(spark), as_of=AS_OF).cache()


def _by_rank(df):
    return {r["rank"]: r for r in df.collect()}


def test_enriched_rows(enriched):
    rows = _by_rank(enriched)
    assert len(rows) == 50
    expected = {
        1: ("Mega Poblado", 1417.49, 17.2, 1, None, None),
        2: ("Mega Poblado", 1404.89, 34.3, 2, 12602000, 12.6),
        3: ("Muy Grande", 341.78, 38.5, 3, 1063105143, 1063.11),
        8: ("Muy Grande", 169.83, 52.3, 8, 43592126, 43.59),
        50: ("Mediano", 29.91, 84.1, 50, 1807435, 1.81),
    }
    for rank, (category, millions, cumulative, dense, diff, diff_m) in expected.items():
        r = rows[rank]
        assert r["population_category"] == category
        assert r["population_millions"] == millions
        assert math.isclose(r["cumulative_percentage"], cumulative, rel_tol=1e-12)
        assert r["relative_rank"] == dense
        assert r["population_diff"] == diff
        assert r["population_diff_millions"] == diff_m
    first = rows[1]
    assert first["population_clean"] == "1417492000"
    assert first["processed_at"] == AS_OF
    assert first["extraction_year"] == 2026


def test_summary_statistics(enriched):
    stats = {r["statistic"]: r for r in aggregates.summary_statistics(enriched).collect()}
    expected = {
        "count": (50, 50, 50),
        "mean": (138572070.8, 1.682, 138.572),
        "std": (271473537.838054, 3.300816, 271.473315),
        "min": (29911840, 0.4, 29.91),
        "25%": (39071424.25, 0.5, 39.075),
        "50%": (56143852, 0.65, 56.145),
        "75%": (112537249.5, 1.4, 112.535),
        "max": (1417492000, 17.2, 1417.49),
    }
    for name, values in expected.items():
        got = stats[name]
        for column, value in zip(("population_numeric", "percentage_numeric", "population_millions"), values):
            assert math.isclose(got[column], value, rel_tol=1e-6), (name, column)


def test_report_figures(enriched):
    report = aggregates.analysis_report(enriched).collect()[0]
    assert report["total_population"] == 6_928_603_540
    assert report["row_count"] == 50
    assert report["leader_country"] == "India"
    assert math.isclose(report["top10_share"], 55.7, rel_tol=1e-9)
    counts = (report["n_pequeno"], report["n_mediano"], report["n_grande"], report["n_muy_grande"], report["n_mega_poblado"])
    assert counts == (0, 20, 14, 14, 2)
    from tablerank.jobs.reports import format_report

    text = format_report(aggregates.analysis_report(enriched)).collect()[0]
    assert text["total_text"] == "6.93B"
    assert text["mean_text"] == "138.6M"
    assert text["top10_text"] == "55.7%"
    assert text["total_grouped"] == "6,928,603,540"


def test_category_distribution_lists_empty_classes(enriched):
    rows = {r["population_category"]: r["row_count"] for r in aggregates.category_distribution(enriched).collect()}
    assert rows == {"Pequeño": 0, "Mediano": 20, "Grande": 14, "Muy Grande": 14, "Mega Poblado": 2}


def test_default_dashboard_view(spark, enriched):
    view = views.prepare_view(enriched, fixtures.continents(spark))
    selection = views.dashboard_selection(view).cache()
    rows = selection.collect()
    assert len(rows) == 20
    assert sum(r["population_numeric"] for r in rows) == 5_575_337_582
    india = [r for r in rows if r["country_clean"] == "India"][0]
    assert india["position"] == 1
    assert round(india["share_of_selection"] * 100, 4) == 25.4243
    assert sum(r["in_detail"] for r in rows) == 15
    assert math.isclose(max(r["cumulative_pop"] for r in rows), 5.575337582, rel_tol=1e-12)
    counts = {r["population_category"]: r["row_count"] for r in views.class_counts_present(selection).collect()}
    assert counts == {"Muy Grande": 14, "Grande": 4, "Mega Poblado": 2}
    nodes = views.hierarchy(selection).collect()
    assert len([n for n in nodes if n["level"] == "country"]) == 20
    assert len({n["continent"] for n in nodes if n["level"] == "continent"}) == 4


def test_continent_nodes_over_all_rows(spark, enriched):
    view = views.prepare_view(enriched, fixtures.continents(spark))
    nodes = views.hierarchy(views.dashboard_selection(view, top_n=50))
    got = {r["continent"]: r for r in nodes.filter("level = 'continent'").collect()}
    expected = {
        "Asia": (4462654053, 947.0276),
        "Africa": (1058698537, 105.2387),
        "Americas": (861577756, 217.5086),
        "Europe": (513953919, 87.9929),
        "Other": (31719275, 31.72),
    }
    assert set(got) == set(expected)
    for continent, (population, weighted) in expected.items():
        assert got[continent]["population"] == population
        assert round(got[continent]["weighted_millions"], 4) == weighted


def test_empty_continent_gives_no_rows(spark, enriched):
    view = views.prepare_view(enriched, fixtures.continents(spark))
    assert views.dashboard_selection(view, continent="Oceania").count() == 0


def test_missing_required_column_is_rejected(spark, enriched):
    with pytest.raises(views.MissingColumns):
        views.prepare_view(enriched.drop("percentage_numeric"), fixtures.continents(spark))


def test_results_do_not_depend_on_partitioning(spark, enriched):
    shuffled = transform_records(fixtures.golden_rows(spark).repartition(7), as_of=AS_OF)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, enriched.collect()))
    assert records.valid_records(fixtures.golden_rows(spark)).count() == 50


def test_split_groups_match_whole_groups(spark):
    """Cutting every run into small rank and value ranges gives the same metrics."""
    import os

    from conftest import data_dir
    from tablerank.sources import tables

    raw = tables.scraped_rows(spark, data_dir("sf0.001"))
    raw = raw.unionByName(fixtures.scraped_rows(spark, fixtures.EDGE_ROWS, run_id=-1))
    whole = transform_records(raw, as_of=AS_OF)
    split = transform_records(raw, as_of=AS_OF, hot_rows=3, rank_range=4, value_bits=3)
    assert os.path.isdir(data_dir("sf0.001"))
    assert sorted(map(_rounded, split.collect())) == sorted(map(_rounded, whole.collect()))


def _rounded(row):
    return tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)


def test_value_range_positions_match_the_window(spark):
    from conftest import data_dir
    from tablerank.sources import tables

    raw = tables.scraped_rows(spark, data_dir("sf0.001")).unionByName(
        fixtures.scraped_rows(spark, fixtures.EDGE_ROWS + [(14, "Tie", "50,000,000", "1%")], run_id=-1)
    )
    valid = records.valid_records(raw)
    lookup = fixtures.continents(spark)
    plain = views.prepare_view(valid, lookup)
    every_run = valid.select("run_id").distinct()
    split = views.prepare_view(valid, lookup, hot=every_run)
    key = ["run_id", "rank", "country_clean", "population_numeric", "percentage_numeric", "view_position"]
    assert sorted(map(tuple, split.select(key).collect()), key=repr) == sorted(
        map(tuple, plain.select(key).collect()), key=repr
    )


def test_report_figures_of_oversized_runs_match(spark):
    from conftest import data_dir
    from tablerank.sources import tables

    raw = tables.scraped_rows(spark, data_dir("sf0.001")).unionByName(
        fixtures.scraped_rows(spark, fixtures.EDGE_ROWS, run_id=-1)
    )
    enriched = transform_records(raw, as_of=AS_OF).cache()
    every_run = enriched.select("run_id").distinct()
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    previous = {key: spark.conf.get(key) for key in keys}
    # Many small sort ranges, so quartile positions cross range borders.
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for build in (aggregates.analysis_report, aggregates.top_k_share, aggregates.kpi_figures, aggregates.summary_statistics):
            plain = build(enriched)
            split = build(enriched, hot=every_run).select(plain.columns)
            assert sorted(map(_rounded, split.collect()), key=repr) == sorted(map(_rounded, plain.collect()), key=repr)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
