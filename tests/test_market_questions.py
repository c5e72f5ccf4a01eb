"""Deliveries, bloc members, suggestions, evidence and opening sites, against plain computations."""

from math import asin, cos, radians, sin, sqrt

import pytest
from pyspark.sql import functions as F

from roastery.operators import core, delivery_states, reporting, second_source, sites, staging, suggestions
from roastery.plans import queries
from roastery.plans.tables import TableGraph
from roastery.session import run_folder
from roastery.sources.sinks import SavedTables
from roastery.sources.tables import BALANCE_DELIVERIES, SCHEMAS, RawSources, read_raw
from roastery.streaming.delivery_stream import read_delivery_stream, stream_deliveries

from conftest import data_dir, rows_of


def rows(df):
    return rows_of(df.collect())


@pytest.fixture(scope="module")
def graph(spark):
    return TableGraph(RawSources(spark, data_dir("sf0.001")))


@pytest.fixture(scope="module")
def deliveries(spark):
    """A few arrivals of the sample: some deliveries come once, some again."""
    return read_raw(spark, data_dir("sf0.001"), BALANCE_DELIVERIES)


def balance_after(graph, deliveries, arrival):
    """The raw balance with, of every delivery, the rows of its last version up to an arrival."""
    seen = deliveries.where(F.col("arrival_no") <= arrival)
    last = seen.groupBy("delivery_id").agg(F.max("arrival_no").alias("arrival_no"))
    balance = graph.raw.coffee_balance
    return balance.unionByName(seen.join(last, ["delivery_id", "arrival_no"]).select(*balance.columns))


def test_recommendations_after_every_third_delivery(spark, graph, deliveries):
    found = {}
    for r in queries.recommendations_by_delivery(spark, data_dir("sf0.001")).collect():
        found.setdefault(r.arrival_no, []).append(r)
    arrivals = sorted(r.arrival_no for r in deliveries.select("arrival_no").distinct().collect())
    assert sorted(found) == arrivals
    before = {r.country_id for r in reporting.recommended_markets(graph.market_score).collect()}
    for arrival in arrivals:
        best = sorted(found[arrival], key=lambda r: r.position)
        assert [r.is_new for r in best] == [r.country_id not in before for r in best]
        before = {r.country_id for r in best}
        if arrival in arrivals[::5]:
            state = graph.replacing(stage_coffee=staging.stage_coffee(balance_after(graph, deliveries, arrival)))
            expected = reporting.recommended_markets(state.market_score).orderBy("position").collect()
            assert [(r.position, r.country_id, r.composite_score) for r in best] == [(r.position, r.country_id, r.composite_score) for r in expected]
            assert [r.consumption_m_bags for r in best] == pytest.approx([r.consumption_m_bags for r in expected])


def test_only_years_that_growth_can_reach_are_repeated(spark):
    """Made-up figures: AAA has seven years with consumption and population, BBB has two."""
    fact = [("AAA", y, None if y == 2013 else 1.0) for y in range(2009, 2018)] + [("BBB", 2016, 1.0), ("BBB", 2017, 1.0)]
    fact_c = spark.createDataFrame(fact, "country_id string, year long, domestic_consumption_kg double")
    people = [(c, y, 5) for c, y, _ in fact if y != 2009] + [("AAA", 2017, 6)]
    fact_p = spark.createDataFrame(people, "country_id string, year long, population long")
    assert rows(delivery_states.growth_years_start(fact_c, fact_p)) == [("AAA", 2011)]


def test_a_delivery_saves_only_its_own_years(spark):
    """Made-up deliveries: the second version of D1 no longer reports 2021, which the first load lacks."""
    inbox, root = run_folder(spark, "inbox"), run_folder(spark, "delivery-stream")
    codes = spark.createDataFrame([("Q1", "AAA")], "usda_code string, iso3 string")
    dim = spark.createDataFrame([("AAA", "AAA")], "country_id string, iso3 string")
    first = spark.createDataFrame([("AAA", y, 60.0, None, None, None) for y in (1990, 2020)],
                                  ", ".join(["country_id string", "year long", *(f"{c} double" for c in core.MEASURE_COLUMNS)]))
    for arrival, years in ((1, ("2020", "2021")), (2, ("2020",))):
        made = [(arrival, "D1", "", "", "Q1", "Q", y, 2025, 1, 1, "Domestic Consumption", 7, "", "1") for y in years]
        spark.createDataFrame(made, SCHEMAS[BALANCE_DELIVERIES]).coalesce(1).write.parquet(f"{inbox}/{arrival}")
    fact = stream_deliveries(read_delivery_stream(spark, f"{inbox}/*"), first, codes, dim, root)
    assert rows(fact.select("year", "domestic_consumption_kg")) == [(1990, 60.0), (2020, 60060.0)]
    saved = SavedTables(spark, f"{root}/tables").read("delivered_years")["delivered_years"]
    assert rows(saved.select("year").distinct()) == [(2020,), (2021,)]


def test_streamed_deliveries_replace_their_versions(spark, graph, deliveries):
    inbox, root = run_folder(spark, "inbox"), run_folder(spark, "delivery-stream")
    codes, dim = graph.stage_crosswalk.checkpoint(), graph.dim_country.checkpoint()
    first = graph.fact_coffee.checkpoint()
    arrivals = sorted(r.arrival_no for r in deliveries.select("arrival_no").distinct().collect())[:6]
    for part in (arrivals[3:], arrivals[:3]):  # out of order, with a restart in between
        for arrival in part:
            deliveries.where(F.col("arrival_no") == arrival).repartition(2).write.parquet(f"{inbox}/{arrival:03d}")
        fact = stream_deliveries(read_delivery_stream(spark, f"{inbox}/*", files_per_batch=3), first, codes, dim, root)
    again = stream_deliveries(read_delivery_stream(spark, f"{inbox}/*"), first, codes, dim, root)
    expected = rows(core.fact_coffee(staging.stage_coffee(balance_after(graph, deliveries, arrivals[-1])), codes, dim))
    assert rows(fact) == expected and rows(again) == expected


def test_bloc_members_fill_countries_without_consumption(spark):
    kinds = "country_id string, year long, domestic_consumption_kg double, production_kg double, imports_kg double, exports_kg double"
    fact = spark.createDataFrame([("AAA", 2020, 5.0, None, None, None), ("BBB", 2020, None, 7.0, None, None)], kinds)
    dim = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "country_id string")
    members = [(" bbb", 2020, 1.5), ("BBB", 2020, 2.0), ("BBB", 2021, 3.0), ("BBB", None, 9.0), ("AAA", 2021, 9.0), ("CCC", 2020, float("nan")),
               ("CCC", 2021, float("inf")), ("CCC", 2022, None), ("ZZZ", 2020, 1.0)]
    members = second_source.bloc_member_consumption(fact, dim, spark.createDataFrame(members, "area_code string, year long, consumption_t double"))
    assert rows(members) == [("BBB", 2020, 2000.0), ("BBB", 2021, 3000.0)]
    assert rows(second_source.with_bloc_members(fact, members)) == rows_of([
        ("AAA", 2020, 5.0, None, None, None), ("BBB", 2020, 2000.0, 7.0, None, None), ("BBB", 2021, 3000.0, None, None, None)])


def test_score_with_bloc_members_keeps_the_others(spark, graph):
    found = queries.market_score_with_bloc_members(spark, data_dir("sf0.001")).collect()
    own = {r.country_id: r.domestic_consumption_kg for r in graph.market_score.collect()}
    assert {r.country_id: r.domestic_consumption_kg for r in found if not r.from_second_source} == own
    assert len(found) > len(own)


def test_accepted_suggestions_correct_the_crosswalk(spark):
    suggested = spark.createDataFrame([("Q1", "AAA"), ("Q1", None), ("Q2", "AAA"), ("Q2", "BBB"), ("Q3", None), ("Q4", "BBB")], "usda_code string, country_id string")
    accepted = suggestions.accepted_suggestions(suggested)
    assert rows(accepted) == [("Q1", "AAA"), ("Q4", "BBB")]
    crosswalk = spark.createDataFrame([("Q1", "One", "OLD", None), ("Q2", "Two", None, "x")], "usda_code string, usda_name string, iso3 string, note string")
    assert rows(suggestions.corrected_crosswalk(crosswalk, accepted)) == rows_of([("Q1", "One", "AAA", None), ("Q2", "Two", None, "x"), ("Q4", None, "BBB", None)])
    score = lambda *markets: spark.createDataFrame(markets, "country_id string, market_rank long, domestic_consumption_kg double")
    dim = spark.createDataFrame([("AAA", "Aland"), ("BBB", "Bland")], "country_id string, country_name string")
    impact = suggestions.suggestion_impact(score(("AAA", 1, 5.0)), score(("AAA", 2, 5.0), ("BBB", 1, 9.0)), accepted, dim)
    assert sorted(map(tuple, impact.collect())) == [("AAA", "Aland", 1, 2, 5.0, 5.0, ["Q1"]), ("BBB", "Bland", None, 1, None, 9.0, ["Q4"])]


def test_evidence_adds_up_to_the_panel(spark, graph):
    totals = {}
    for r in queries.recommendation_evidence(spark, data_dir("sf0.001")).collect():
        totals[r.country_id, r.role, r.year] = totals.get((r.country_id, r.role, r.year), 0) + r.value_kg
    panel = {(r.country_id, r.year): r.domestic_consumption_kg for r in graph.consumption_per_capita.collect() if r.domestic_consumption_kg is not None}
    expected = {}
    for r in reporting.recommended_markets(graph.market_score).collect():
        years = sorted(year for country, year in panel if country == r.country_id)
        expected |= {(r.country_id, "latest", years[-1]): panel[r.country_id, years[-1]]}
        if len(years) > 5:
            expected |= {(r.country_id, "base", years[-6]): panel[r.country_id, years[-6]]}
    assert totals == pytest.approx(expected)


def great_circle_km(a, b):
    (lat, lon), (lat2, lon2) = (map(radians, p) for p in (a, b))
    h = sin((lat2 - lat) / 2) ** 2 + cos(lat) * cos(lat2) * sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * asin(min(1, sqrt(h)))


def test_sites_count_cafes_across_the_meridian_and_at_the_poles(spark):
    towns = {1: (10.0, 179.99), 2: (89.99, 0.0), 3: (-90.0, 7.0), 4: (0.0, 0.0), 5: (91.0, 0.0), 6: (None, 1.0), 7: (10.0, 50.0)}
    cafes = [(10.0, -179.98), (10.05, 179.95), (89.99, 180.0), (89.95, 90.0), (-89.95, -120.0), (0.0, 0.08), (0.0, 0.08), (0.0, 0.1), (0.063, 0.064),
             (None, 0.0), (0.0, None), (0.0, 181.0), (float("nan"), 0.0)]
    placed = [c for c in cafes if None not in c and c[0] == c[0] and abs(c[1]) <= 180]
    expected = {k: sum(great_circle_km(t, c) <= 10 for c in placed) if t[0] is not None and abs(t[0]) <= 90 else None for k, t in towns.items()}
    assert expected == {1: 2, 2: 2, 3: 1, 4: 3, 5: None, 6: None, 7: 0}
    town_rows = [(k, " aaa" if k % 2 else "AAA", f"Town {k}", *p, None if k == 7 else 100) for k, p in towns.items()] + [(8, "BBB", "Unscored", 0.0, 0.0, 5)]
    found = sites.opening_sites(
        spark.createDataFrame([("AAA", 4)], "country_id string, market_rank long"),
        spark.createDataFrame(town_rows, "town_id long, area_code string, town_name string, lat double, lon double, population long"),
        spark.createDataFrame([(k, *c) for k, c in enumerate(cafes)], "cafe_id long, lat double, lon double")).collect()
    assert {r.town_id: r.n_cafes for r in found} == expected
    assert [r.town_id for r in sorted(found, key=lambda r: r.town_rank)] == [3, 1, 2, 4, 5, 6, 7]
    assert {r.town_id: r.residents_per_cafe for r in found} == {k: None if n is None or k == 7 else 100 / (n + 1) for k, n in expected.items()}
