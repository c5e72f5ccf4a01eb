"""A five-country panel that can be checked by hand, and the ranking edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from roastery.operators import analytics
from roastery.operators.ranking import RankSpec, with_approx_percent_ranks, with_ranks

# Consumption in thousands of bags per year; population is 6,000,000 everywhere.
SERIES = {
    "AAA": {2019: 100, 2020: 110, 2021: 120, 2022: 130, 2023: 160, 2024: 200},
    "BBB": {2019: 400, 2020: 390, 2021: 380, 2022: 370, 2023: 350, 2024: 300},
    "CCC": {2019: 10, 2020: 20, 2021: 40, 2022: 80, 2023: 160, 2024: 320},
    "DDD": {2019: 50, 2020: 50, 2022: 50, 2023: 50, 2024: 60},
    "EEE": {2019: 0, 2020: 5, 2021: 5, 2022: 5, 2023: 5, 2024: 10},
}
PRODUCTION_2024 = {"AAA": 50, "BBB": 10, "CCC": 500, "EEE": 0}
IMPORTS_2024 = {"AAA": 50, "BBB": 290}
KG = 60_000.0


@pytest.fixture(scope="module")
def golden(spark):
    fact_rows, pop_rows, dim_rows = [], [], []
    for c, years in SERIES.items():
        dim_rows.append((c, c[:2], c, "001", f"Country {c}", 0.0, 0.0))
        for y, v in years.items():
            prod = PRODUCTION_2024.get(c) if y == 2024 else None
            imp = IMPORTS_2024.get(c) if y == 2024 else None
            fact_rows.append((c, y, v * KG, None if prod is None else prod * KG, None if imp is None else imp * KG, None))
            pop_rows.append((c, y, 6_000_000))
    fact_c = spark.createDataFrame(
        fact_rows,
        "country_id string, year long, domestic_consumption_kg double, production_kg double, "
        "imports_kg double, exports_kg double",
    )
    fact_p = spark.createDataFrame(pop_rows, "country_id string, year long, population long")
    dim = spark.createDataFrame(
        dim_rows, "country_id string, iso2 string, iso3 string, onu_code string, country_name string, lat double, lon double"
    )
    panel = analytics.consumption_per_capita(fact_c, fact_p, dim)
    growth = analytics.market_growth(panel)
    return panel, growth, analytics.market_score(panel, growth)


def test_golden_market_score(golden):
    _, _, score = golden
    rows = {r.country_id: r for r in score.collect()}
    expected = [
        ("CCC", 1, 3.2, 100.0, 100.0, 1.0, 1.0, 1.0, "Net producer"),
        ("BBB", 2, 3.0, -14.2857, -5.5912, 0.75, 0.5, 0.65, "Net importer"),
        ("AAA", 3, 2.0, 25.0, 14.8698, 0.5, 0.75, 0.6, "Net producer"),
        ("DDD", 4, 0.6, 20.0, None, 0.25, 0.0, 0.15, "Net importer"),
        ("EEE", 5, 0.1, 100.0, None, 0.0, 0.0, 0.0, "Net producer"),
    ]
    for cid, rank, pc, yoy, c5, size, growth, comp, supply in expected:
        r = rows[cid]
        assert r.market_rank == rank
        assert r.per_capita_kg == pytest.approx(pc)
        assert round(r.yoy_pct, 4) == pytest.approx(yoy)
        assert (r.cagr_5y_pct is None) == (c5 is None)
        if c5 is not None:
            assert round(r.cagr_5y_pct, 4) == pytest.approx(c5)
        assert r.cagr_10y_pct is None
        assert (r.size_score, r.growth_score, r.composite_score) == (size, growth, comp)
        assert r.supply_position == supply


def test_golden_global_trend(golden):
    panel, _, _ = golden
    trend = {r.year: r for r in analytics.global_trend(panel).collect()}
    assert trend[2019].world_consumption_kg == 33_600_000 and trend[2019].yoy_pct is None
    assert trend[2021].covered_population == 24_000_000
    assert trend[2021].world_per_capita_kg == pytest.approx(1.3625)
    assert round(trend[2020].yoy_pct, 4) == 2.6786
    assert round(trend[2024].yoy_pct, 4) == 22.7586


def _window_ranks(df, col):
    from pyspark.sql import Window

    w = Window.orderBy(col)
    return {r.i: (r.pr, r.dr) for r in df.select(
        "i", F.percent_rank().over(w).alias("pr"), F.dense_rank().over(Window.orderBy(F.col(col).desc())).alias("dr")
    ).collect()}


@pytest.mark.parametrize("n,distinct", [(1, 1), (2, 1), (7, 3), (400, 37), (1000, 1000)])
def test_bucketed_ranks_equal_plain_windows(spark, n, distinct):
    df = spark.range(n).select(F.col("id").alias("i"), ((F.col("id") * 7919) % distinct).cast("double").alias("v"))
    ranked = with_ranks(df, [RankSpec("pr", "v", percent=True), RankSpec("dr", "v", descending=True, dense=True)],
                        steps=8)
    got = {r.i: (r.pr, r.dr) for r in ranked.collect()}
    assert got == _window_ranks(df, "v")


def test_bucketed_ranks_within_groups(spark):
    df = spark.range(600).select(
        F.col("id").alias("i"), (F.col("id") % 3).alias("g"), ((F.col("id") * 31) % 17).cast("double").alias("v")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("g").orderBy("v")
    expected = {r.i: r.pr for r in df.select("i", F.percent_rank().over(w).alias("pr")).collect()}
    got = {r.i: r.pr for r in with_ranks(df, [RankSpec("pr", "v", percent=True)], by=["g"], steps=4).collect()}
    assert got == expected


def test_one_candidate_scores_zero_and_ranks_first(spark):
    df = spark.createDataFrame([("X", 5.0, None)], "country_id string, domestic_consumption_kg double, cagr_5y_pct double")
    r = analytics.score_candidates(df).collect()[0]
    assert (r.size_score, r.growth_score, r.composite_score, r.market_rank) == (0.0, 0.0, 0.0, 1)


def test_rank_uses_unrounded_composite(spark):
    # size 2/24 with growth 0 and size 0 with growth 3/24 both show 0.05, but rank differently.
    a = 0.6 * (2 / 24) + 0.4 * 0.0
    b = 0.6 * 0.0 + 0.4 * (3 / 24)
    assert round(a, 4) == round(b, 4) == 0.05 and a != b
    df = spark.createDataFrame([("A", a), ("B", b)], "i string, c double")
    got = {r.i: r.r for r in with_ranks(df, [RankSpec("r", "c", descending=True, dense=True)]).collect()}
    assert got["B"] == 1 and got["A"] == 2


def test_round_half_away_from_zero(spark):
    from roastery.functions.measures import round_half_away

    got = spark.createDataFrame([(0.00015,), (0.25,), (-0.00015,)], "x double").select(
        round_half_away("x", 4).alias("r")).collect()
    assert [r.r for r in got] == [0.0002, 0.25, -0.0002]


def test_cagr_rules(spark):
    from roastery.functions.measures import cagr

    df = spark.createDataFrame([(10.0, -5.0), (0.0, 5.0), (10.0, 0.0), (10.0, None), (32.0, 1.0)], "c double, b double")
    got = [r.g for r in df.select(cagr("c", "b", 5).alias("g")).collect()]
    assert got[0] is None and got[1] == -100.0 and got[2] is None and got[3] is None
    assert got[4] == pytest.approx(100.0)


def test_approx_percent_ranks_are_close(spark):
    df = spark.range(50_000).select(F.col("id").alias("i"), ((F.col("id") * 7919) % 13_001).cast("double").alias("v"),
                                    F.when(F.col("id") % 3 == 0, -999.0).otherwise(-F.col("id") / 7).alias("w"))
    exact = {r.i: (r.pv, r.pw) for r in with_ranks(df, [RankSpec("pv", "v", percent=True), RankSpec("pw", "w", percent=True)]).collect()}
    found = with_approx_percent_ranks(df, {"a": F.col("v"), "b": F.col("w")}).collect()
    assert len(found) == 50_000 and all(0 <= r.a <= 1 and 0 <= r.b <= 1 for r in found)
    assert max(max(abs(exact[r.i][0] - r.a), abs(exact[r.i][1] - r.b)) for r in found) <= 0.01
    assert [r.a for r in with_approx_percent_ranks(df.limit(1), {"a": F.col("v")}).collect()] == [0.0]


def test_metric_text_rounds_and_signs(spark):
    from roastery.functions.formatting import format_metric

    df = spark.createDataFrame([(1234567.25,), (-0.04,), (-3.25,), (0.0,), (None,)], "x double")
    got = [r.t for r in df.select(format_metric("x", 1, signed=True, suffix="%").alias("t")).collect()]
    assert got == ["+1,234,567.3%", "+0.0%", "-3.3%", "+0.0%", None]
