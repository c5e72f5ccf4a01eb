"""Queries over a handful of made-up rows whose results are worked out by hand.

Two countries: Aland (AAA, with a current and a former source code) and
Bland (BBB). A bag figure of 1 is 60,000 kg. Aland's figure for 2022 is revised
from 10 to 12, Bland lacks a population for 2022, and EU maps to no country.
"""

import os
import shutil

import pytest

from roastery.operators import staging
from roastery.plans import queries, warehouse
from roastery.session import run_folder
from roastery.sources.sinks import SavedTables, Warehouse, append_changes, read_newest
from roastery.sources.tables import COFFEE_BALANCE, SCHEMAS, RawSources

BAGS = [  # code, market year, thousand bags, release year, release month
    ("A1", "2022", "10", 2022, 6), ("A1", "2022", "12", 2023, 6), ("A1", "2023", "20", 2023, 6), ("A2", "2023", "5", 2023, 6),
    ("A1", "2025", "30", 2025, 6), ("B1", "2022", "7", 2022, 6), ("B1", "2025", "8", 2025, 6), ("EU", "2025", "99", 2025, 6),
]
PEOPLE = [("Aland", "AAA", "600000", "600000", "600000", "600000"), ("Bland", "BBB", None, "480000", "480000", "480000")]


@pytest.fixture(scope="module")
def folder(spark):
    path = run_folder(spark, "worked-example")
    balance = [("0711100", "Coffee, Green", code, f"{code} land", year, release, month, 125, "Domestic Consumption", 7, "bags", value)
               for code, year, value, release, month in BAGS]
    spark.createDataFrame(balance, SCHEMAS[COFFEE_BALANCE]).repartition(3).write.parquet(f"{path}/coffee_balance.parquet")
    spark.createDataFrame([("A1", "A", "AAA", None), ("A2", "A", "AAA", None), ("B1", "B", "BBB", None), ("EU", "E", None, None)],
                          "usda_code string, usda_name string, iso3 string, note string").write.parquet(f"{path}/code_crosswalk.parquet")
    people = spark.createDataFrame([(n, c, "Population, total", "POP.TOTAL", *y) for n, c, *y in PEOPLE],
                                   "country_name string, country_code string, indicator_name string, indicator_code string, "
                                   "y2022 string, y2023 string, y2024 string, y2025 string")
    people.write.parquet(f"{path}/population_wide.parquet")
    spark.createDataFrame([(c[:2], c, "001", "Y", "N", n, n, n, "1, 2") for n, c, *_ in PEOPLE],
                          "iso2_code string, iso3_code string, onu_code string, is_ilo_member string, is_receiving_quest string, "
                          "label_en string, label_fr string, label_sp string, geo_point_2d string").write.parquet(f"{path}/country_registry.parquet")
    return path


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_facts_sum_revisions_or_take_the_latest(spark, folder):
    columns = ("country_id", "year", "domestic_consumption_kg")
    later = [("AAA", 2023, 1_500_000.0), ("AAA", 2025, 1_800_000.0), ("BBB", 2022, 420_000.0), ("BBB", 2025, 480_000.0)]
    assert rows(queries.fact_coffee(spark, folder), *columns) == [("AAA", 2022, 1_320_000.0), *later]
    assert rows(queries.fact_coffee_latest_release(spark, folder), *columns) == [("AAA", 2022, 720_000.0), *later]


def test_years_come_from_the_population_sheet(spark, folder):
    assert rows(queries.stage_population(spark, folder), "iso3", "year")[-1] == ("BBB", 2025)
    assert queries.latest_data_year(spark, folder).collect()[0][0] == 2025
    panel = rows(queries.consumption_per_capita(spark, folder), "country_id", "year", "per_capita_kg", "is_latest_year")
    assert panel == [("AAA", 2022, 2.2, False), ("AAA", 2023, 2.5, False), ("AAA", 2025, 3.0, True), ("BBB", 2025, 1.0, True)]


def test_world_trend_and_score(spark, folder):
    assert rows(queries.consumption_by_year(spark, folder), "year", "world_consumption_kg") == [
        (2022, 1_320_000.0), (2023, 1_500_000.0), (2025, 2_280_000.0)]
    assert [(y, round(p, 3)) for y, p in rows(queries.yoy_by_year(spark, folder), "year", "yoy_pct")] == [(2023, 13.636), (2025, 52.0)]
    assert rows(queries.market_score(spark, folder), "country_id", "market_rank", "size_score") == [("AAA", 1, 1.0), ("BBB", 2, 0.0)]


def test_audits(spark, folder):
    assert rows(queries.unmatched_codes(spark, folder), "source", "code") == [("coffee", "EU")]
    assert rows(queries.coffee_without_population(spark, folder), "country_id", "year") == [("BBB", 2022)]
    assert rows(queries.release_activity(spark, folder), "calendar_year", "month", "n_rows", "n_cells", "n_revised_cells") == [
        (2022, 6, 2, 2, 0), (2023, 6, 3, 3, 1), (2025, 6, 3, 3, 0)]


@pytest.mark.parametrize("name", ["stream_stage_coffee", "stream_fact_coffee", "stream_unmatched_coffee_codes", "stream_revision_conflicts"])
def test_streams_read_a_folder_of_parts(spark, folder, name):
    batch = {"stream_stage_coffee": queries.stage_coffee, "stream_fact_coffee": queries.fact_coffee,
             "stream_revision_conflicts": queries.revision_conflicts}.get(name)
    found = getattr(queries, name)(spark, folder)
    expected = rows(batch(spark, folder), *found.columns) if batch else [("EU", "EU land")]
    assert str(rows(found, *found.columns)) == str(expected)


def test_repeated_batch_loses_no_row(spark):
    path = run_folder(spark, "changes")
    kind = "country_id string, year long, kg double"
    append_changes(spark.createDataFrame([("A", 2020, 1.0), ("B", 2020, 2.0)], kind), path, 0)
    for _ in range(2):  # the second time as after a stop before the batch was noted as done
        append_changes(spark.createDataFrame([("A", 2020, 5.0)], kind), path, 1)
    assert rows(read_newest(spark, path, ["country_id", "year"], ["country_id", "year", "kg"]), "*") == [("A", 2020, 5.0), ("B", 2020, 2.0)]


def test_staged_copies_are_reused_and_torn_ones_rebuilt(spark, folder):
    raw, root = RawSources(spark, folder), run_folder(spark, "staged-test")
    local, wh = root.removeprefix("file:"), Warehouse(spark, run_folder(spark, "staged-wh"), prefix="staged_test_")
    versions = lambda: len(os.listdir(f"{local}/stage_coffee"))
    os.makedirs(f"{local}/finished/_temporary/0")  # as after a stop while the first list was being written
    counts = rows(warehouse.load_staging(raw, root, wh), "*")
    assert counts == [("staging.coffee", 8), ("staging.coffee_crosswalk", 4), ("staging.country_codes", 2), ("staging.population", 7)]
    assert rows(warehouse.load_staging(raw, root, wh), "*") == counts and versions() == 1
    SavedTables(spark, root).save({"stage_coffee": staging.stage_coffee(raw.coffee_balance).limit(3)})
    assert rows(warehouse.load_staging(raw, root, wh), "*")[0] == ("staging.coffee", 3) and versions() == 2
    newest = max(os.listdir(f"{local}/stage_coffee"))
    shutil.move(f"{local}/stage_coffee/{newest}", f"{local}/moved")
    assert rows(warehouse.load_staging(raw, root, wh), "*") == counts and versions() == 2
