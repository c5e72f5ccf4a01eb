"""Delivered files, refreshes, regions, name matching and the backtest over made-up rows worked out by hand."""

import os

from roastery.operators import growth_checks, regions, suggestions
from roastery.plans.warehouse import table_changes
from roastery.session import run_folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def files(spark, **texts):
    """Write each text as a file and return their paths."""
    folder = run_folder(spark, "delivered").removeprefix("file:")
    os.makedirs(folder)
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    return {name: f"file:{folder}/{name}" for name in texts}


REGISTRY = ("ISO2 CODE;ISO3 CODE;ONU CODE;IS ILO MEMBER;IS RECEIVING QUEST;LABEL EN;LABEL FR;LABEL SP;geo_point_2d\n"
            'NA;NAA;004;Y;N;"Nord; Republic";Nord;Norte;"1.5, 2"\n'
            "NB; naa ;005;Y;N;Later;Later;Later;\n")
POPULATION = ('"Data Source","Made up",\n\n"Last Updated Date","2030-01-01",\n\n'
              '"Country Name","Country Code","Indicator Name","Indicator Code","2024","2031",\n'
              '"Nord, The","NAA","Population, total","POP.TOTAL",,"12.7",\n')


def test_table_changes(spark):
    kind = "id string, kg double, note string"
    old = spark.createDataFrame([("same", 1.0, None), ("near", 1.0, "x"), ("far", 1.0, "x"), ("lost", 1.0, "x"), ("filled", None, "x")], kind)
    new = spark.createDataFrame([("same", 1.0, None), ("near", 1.0 + 1e-12, "x"), ("far", 1.1, "x"), ("new", 1.0, "x"), ("filled", 0.0, "x")], kind)
    assert rows(table_changes(old, new, ["id"])) == [(1, 1, 2, 2)]
    assert rows(table_changes(new, new, ["id"])) == [(0, 0, 0, 5)]
    assert rows(table_changes(old.limit(0), old.limit(0), ["id"])) == [(0, 0, 0, 0)]


def test_regional_demand(spark):
    fact = spark.createDataFrame([("AAA", 2020, 30.0), ("BBB", 2020, 10.0), ("BBB", 2021, None), ("CCC", 2021, 5.0)],
                                 "country_id string, year long, domestic_consumption_kg double")
    people = spark.createDataFrame([("R1", 2020, 20), ("R1", 2020, 10), ("R2", 2021, 0)], "iso3 string, year long, population long")
    groups = [(" aaa", "region", "r1"), ("AAA", "region", "R1"), ("BBB", "region", "R1"), ("BBB", "income group", "R2"),
              ("CCC", "region", "R2"), ("CCC", "region", " "), (" ", "region", "R2"), ("CCC", "region", None)]
    members = regions.group_members(spark.createDataFrame(groups, "area_code string, group_type string, group_code string"))
    assert rows(regions.regional_demand(fact, people, members)) == [
        ("income group", "R2", 2020, 1, 10.0, None, None),
        ("region", "R1", 2020, 2, 40.0, 20, 2.0),
        ("region", "R2", 2021, 1, 5.0, 0, None),
    ]


def test_crosswalk_suggestions(spark):
    names = [("Q1", "Nörd, Republic of"), ("Q1", "Nörd, Republic of"), ("Q2", "Twin"), ("Q3", "--"), ("Q4", "Nord Nord"),
             ("Q5", "Sud"), ("Q6", "Sud"), ("Q7", "SÜD")]
    staged = spark.createDataFrame(names, "usda_code string, usda_name string")
    crosswalk = spark.createDataFrame([("Q5", None), ("Q6", "SSS"), ("Q7", "ZZZ")], "usda_code string, iso3 string")
    dim = spark.createDataFrame([("NNN",), ("SSS",), ("TTT",)], "iso3 string")
    labels = spark.createDataFrame([("NNN", "REPUBLIC OF NORD"), ("NNN", "Twin"), ("TTT", "twin"), ("TTT", "..."), ("SSS", "sud"),
                                    ("OLD", "Nord Nord")], "iso3 string, label string")
    assert rows(suggestions.crosswalk_suggestions(staged, crosswalk, dim, labels)) == [
        ("Q1", "Nörd, Republic of", 1, "NNN"), ("Q2", "Twin", 2, None), ("Q3", "--", 0, None), ("Q4", "Nord Nord", 0, None),
        ("Q7", "SÜD", 1, "SSS")]


def test_recommendation_backtest(spark):
    scored = [("A", 2000, 1, 10.0), ("B", 2000, 2, 10.0), ("C", 2000, 2, 10.0), ("D", 2000, 3, 20.0),
              ("A", 2001, 1, 10.0), ("A", 2006, 1, 1.0)]
    scored = spark.createDataFrame(scored, "country_id string, year long, market_rank long, domestic_consumption_kg double")
    panel = spark.createDataFrame([("A", 2005, 30.0), ("B", 2005, 0.0), ("C", 2005, None), ("D", 2005, 30.0)],
                                  "country_id string, year long, domestic_consumption_kg double")
    assert rows(growth_checks.recommendation_backtest(scored, panel)) == [
        (2000, 2, 3, 50.0, 50.0, False), (2001, 0, 0, None, None, None)]
