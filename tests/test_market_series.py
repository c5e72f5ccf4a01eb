"""Reports, histories and audits over eleven made-up years whose results are worked out by hand.

Aland doubles its consumption every year from 1,000 bags of 60 kg in 2015.
Bland has 50,000 bags a year, but 25,000 in 2019 and no row for 2022. Cland
stops after 2023 and lacks a population for 2015. Dland reports 2025 only, with
production and trade, and lacks the population of 2022. EU maps to no country.
A figure of 1 is a thousand bags: 60,000 kg. Everyone has a million people.
"""

import numpy as np
import pytest

from roastery.plans import queries
from roastery.plans.warehouse import WAREHOUSE_TABLES, NoScoredMarkets
from roastery.session import run_folder
from roastery.sources.tables import COFFEE_BALANCE, SCHEMAS

YEARS = range(2015, 2026)
USE = "Domestic Consumption"
FIGURES = (
    [("A1", y, USE, 2 ** (y - 2015)) for y in YEARS]
    + [("B1", y, USE, 25 if y == 2019 else 50) for y in YEARS if y != 2022]
    + [("C1", y, USE, 10) for y in YEARS if y < 2024]
    + [("D1", 2025, USE, 7), ("D1", 2025, "Production", 20), ("D1", 2025, "Imports", 5), ("D1", 2025, "Exports", 2), ("EU", 2025, USE, 99)]
)
NAMES = {"AAA": "Aland", "BBB": "Bland", "CCC": "Cland", "DDD": "Dland"}
NO_PEOPLE = {("CCC", 2015), ("DDD", 2022), *(("DDD", y) for y in range(2015, 2020))}
KG = 60_000.0


def write_sources(spark, path, figures):
    balance = [("0711100", "Coffee, Green", code, f"{code} land", str(year), year, 6, 1, attribute, 7, "bags", str(value))
               for code, year, attribute, value in figures]
    spark.createDataFrame(balance, SCHEMAS[COFFEE_BALANCE]).write.parquet(f"{path}/coffee_balance.parquet")
    codes = [(f"{iso3[0]}1", name, iso3, None) for iso3, name in NAMES.items()] + [("EU", "Bloc", None, None)]
    spark.createDataFrame(codes, "usda_code string, usda_name string, iso3 string, note string").write.parquet(f"{path}/code_crosswalk.parquet")
    people = [(name, iso3, "Population, total", "POP.TOTAL", *(None if (iso3, y) in NO_PEOPLE else "1000000" for y in YEARS)) for iso3, name in NAMES.items()]
    kinds = ", ".join(f"{c} string" for c in ("country_name", "country_code", "indicator_name", "indicator_code", *(f"y{y}" for y in YEARS)))
    spark.createDataFrame(people, kinds).write.parquet(f"{path}/population_wide.parquet")
    registry = [(iso3[:2], iso3, "001", "Y", "N", name, name, name, "1, 2") for iso3, name in NAMES.items()]
    kinds = "iso2_code string, iso3_code string, onu_code string, is_ilo_member string, is_receiving_quest string, label_en string, label_fr string, label_sp string, geo_point_2d string"
    spark.createDataFrame(registry, kinds).write.parquet(f"{path}/country_registry.parquet")


@pytest.fixture(scope="module")
def folder(spark):
    path = run_folder(spark, "market-series")
    write_sources(spark, path, FIGURES)
    return path


@pytest.fixture
def found(spark, folder):
    """The rows of a query in a fixed order, numbers rounded to six digits."""
    def run(query, *columns, **options):
        df = getattr(queries, query)(spark, folder, **options)
        tidy = lambda v: round(v, 6) if isinstance(v, float) else v
        return sorted((tuple(map(tidy, r)) for r in df.select(*(columns or df.columns)).collect()), key=lambda r: [(v is None, v) for v in r])
    return run


BLAND_5Y = round(100 * (2**0.2 - 1), 6)


def test_growth_of_every_year(found):
    rows = {r[:2]: r[2:] for r in found("market_growth_history")}
    assert len(rows) == 30
    assert rows["AAA", 2025] == (1024 * KG, 100.0, 100.0, 100.0) and rows["AAA", 2019] == (16 * KG, 100.0, None, None)
    assert rows["BBB", 2025] == (50 * KG, 0.0, BLAND_5Y, None) and rows["BBB", 2019] == (25 * KG, -50.0, None, None)


def test_growth_over_calendar_years_differs_where_a_year_is_missing(found):
    assert found("market_growth_calendar_years") == [
        ("AAA", 2025, 100.0, 100.0, 100.0, False), ("BBB", 2025, 0.0, 0.0, 0.0, True), ("DDD", 2025, None, None, None, False)]


def test_scores_of_every_year_and_rank_moves(found):
    rows = {r[:2]: r[2:] for r in found("market_score_history", "country_id", "year", "size_score", "growth_score", "composite_score", "market_rank")}
    assert [rows[c, 2016] for c in ("AAA", "BBB", "CCC")] == [(0.0, 0.0, 0.0, 3), (1.0, 0.0, 0.6, 1), (0.5, 0.0, 0.3, 2)]
    assert [rows[c, 2025] for c in ("AAA", "BBB", "DDD")] == [(1.0, 1.0, 1.0, 1), (0.5, 0.5, 0.5, 2), (0.0, 0.0, 0.0, 3)]
    assert found("rank_movers") == [("AAA", 1, 1, 0), ("BBB", 2, 2, 0), ("DDD", 3, None, None)]


def test_weightings(found):
    grid = found("market_score_weight_grid")
    assert len({r[:2] for r in grid}) == 6 and all(round(a + b, 9) == 1 for a, b, *_ in grid)
    assert sorted({r[2:] for r in grid}) == [("AAA", 1.0, 1), ("BBB", 0.5, 2), ("DDD", 0.0, 3)] and len(grid) == 18


def test_quantiles_and_forecast(found):
    assert found("per_capita_quantiles_by_year")[-1] == (2025, 3, 3.0, 49.752, 61.44)
    expected = []
    for code, country in (("A1", "AAA"), ("B1", "BBB")):
        years, values = zip(*[(y, v * KG) for c, y, a, v in FIGURES if c == code][-10:])
        slope, start = np.polyfit(np.array(years) - 2025, values, 1)
        expected.append((country, 10, slope, start + slope))
    for row, (country, n, slope, forecast) in zip(found("consumption_trend_forecast"), expected, strict=True):
        assert row[:2] == (country, n) and row[2:] == pytest.approx((slope, forecast), rel=1e-6)


def test_coverage_audits(found):
    assert found("consumption_year_gaps") == [("BBB", 2022)]
    assert found("markets_missing_latest_year") == [("CCC", "Cland", 2023)]
    assert found("population_coverage_gaps") == [("DDD", 2020, 2025, 5, 1)]
    coverage = found("trend_coverage")
    assert coverage[0] == (2015, 3, 2, 10 * KG) and coverage[-1] == (2025, 3, 3, 0.0) and len(coverage) == 11
    assert found("core_key_violations") == []
    matched = KG * sum(v for c, _, a, v in FIGURES if a == USE and c != "EU")
    assert found("staged_kg_reconciliation") == [
        (USE, matched + 99 * KG, matched, 99 * KG), ("Exports", 2 * KG, 2 * KG, 0.0), ("Imports", 5 * KG, 5 * KG, 0.0), ("Production", 20 * KG, 20 * KG, 0.0)]


def test_dashboard(found):
    growth = round(100 * (1081 - 562) / 562, 6)
    assert found("headline_kpis") == [(2025, 1.081, growth, "Aland", "1.1 M bags", "+92.3%")]
    assert found("latest_demand_map") == [("AAA", "Aland", 1024 * KG, 61.44), ("BBB", "Bland", 50 * KG, 3.0), ("DDD", "Dland", 7 * KG, 0.42)]
    assert found("market_ranking_top15") == [
        (1, 1, "AAA", "Aland", 1.024, "Net importer"), (2, 2, "BBB", "Bland", 0.05, "Net importer"), (3, 3, "DDD", "Dland", 0.007, "Net producer")]
    assert found("recommended_markets", "position", "country_id", "composite_score") == [(1, "AAA", 1.0), (2, "BBB", 0.5), (3, "DDD", 0.0)]
    assert found("fastest_growing_markets") == [(1, "AAA", "Aland", 100.0, 1024 * KG), (2, "BBB", "Bland", BLAND_5Y, 50 * KG)]
    assert found("most_mature_markets", "position", "country_id", "per_capita_kg") == [(1, "AAA", 61.44), (2, "BBB", 3.0), (3, "DDD", 0.42)]
    assert found("country_list") == [(1, "Aland", True), (2, "Bland", False), (3, "Cland", False), (4, "Dland", False)]
    assert found("country_drilldown") == [(y, "Consumption", 2 ** (y - 2015) * KG) for y in YEARS]
    assert found("country_drilldown", name="Dland") == [(2025, "Consumption", 7 * KG), (2025, "Imports", 5 * KG), (2025, "Production", 20 * KG)]


def test_supply(found):
    assert found("world_supply_balance")[-1] == (2025, 3, 20 * KG, 1081 * KG, 5 * KG, 2 * KG, -1061 * KG)
    assert found("import_dependency")[-1] == ("DDD", "Dland", 3, "Net producer", round(2000 / 7, 6), 3 * KG, round(300 / 7, 6))


REPORT = {
    "staging.coffee rows": 35, "staging.population rows": 37, "staging.country_codes rows": 4, "staging.coffee_crosswalk rows": 5,
    "core.dim_country rows": 4, "core.fact_coffee rows": 31, "core.fact_population rows": 37, "analytics.consumption_per_capita rows": 30,
    "analytics.market_score rows": 3, "latest data year": 2025, "unmatched coffee codes": 1, "unmatched population codes": 0}


@pytest.mark.parametrize("name", ["validation_report", "build_warehouse", "rebuild_core_and_analytics", "resume_build_after_stop"])
def test_reports_of_builds(found, name):
    assert dict(found(name)) == {check: str(value) for check, value in REPORT.items()}


def test_snapshots(found):
    counts = dict(found("warehouse_snapshot_export"))
    assert set(counts) == {f"{layer}.{name}" for layer, name in WAREHOUSE_TABLES} and counts["analytics.validation_report"] == 12
    assert all(counts[check.removesuffix(" rows")] == n for check, n in REPORT.items() if check.endswith(" rows"))
    assert dict(found("warehouse_snapshot_restore")) == counts


def test_no_scored_market_stops_the_job(spark, found):
    assert found("scored_market_count") == [(3,)]
    path = run_folder(spark, "no-markets")
    write_sources(spark, path, [("EU", 2025, USE, 9)])
    for job in (queries.scored_market_count, queries.build_warehouse):
        with pytest.raises(NoScoredMarkets):
            job(spark, path)
