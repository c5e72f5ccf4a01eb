"""Analytics layer: per-capita panel, world trend, market growth and the market score.

Scale notes
-----------
* The panel is one join of the two facts on their common grain
  (country_id, year); country attributes come from the dimension.
* The "latest year" is a global ``max`` — a one-row aggregate, so attaching it
  to every row is a broadcast of exactly one row.
* Growth lags run in a window partitioned by country, so each task holds one
  country's series (at most one row per year).
* The world trend aggregates to one row per year before its lag, so its
  un-partitioned window sees at most a few dozen rows.
* Percentile scores and ranks over all markets use the bucketed exact ranks of
  :mod:`roastery.operators.ranking`, never a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.measures import (
    GROWTH_WEIGHT,
    MISSING_GROWTH,
    SIZE_WEIGHT,
    cagr,
    pct_change,
    round_half_away,
    safe_ratio,
    supply_position,
    weighted_score,
)
from roastery.operators.core import MEASURE_COLUMNS
from roastery.operators.ranking import RankSpec, with_rank, with_ranks
from roastery.session import cut_lineage

PANEL_COLUMNS = (
    "country_id", "country_name", "iso2", "iso3", "lat", "lon", "year",
    *MEASURE_COLUMNS, "population", "per_capita_kg", "is_latest_year",
)

# Row offsets of the growth horizons: one, five and ten rows back in a country's series.
GROWTH_HORIZONS = (1, 5, 10)


def latest_year(panel: DataFrame) -> DataFrame:
    """One row, ``latest_year``: the greatest year with consumption, NULL when there is none."""
    return panel.where(F.col("domestic_consumption_kg").isNotNull()).agg(
        F.max("year").cast("bigint").alias("latest_year")
    )


def panel_rows(fact_c: DataFrame, fact_p: DataFrame, dim: DataFrame) -> DataFrame:
    """Country-years present in both facts, with country attributes and kg per person."""
    return (
        fact_c.join(fact_p, ["country_id", "year"])
        .join(dim.select("country_id", "country_name", "iso2", "iso3", "lat", "lon"), "country_id")
        .withColumn("per_capita_kg", safe_ratio("domestic_consumption_kg", "population"))
    )


def flag_latest_year(joined: DataFrame) -> DataFrame:
    """Add ``is_latest_year``: the row's year equals the greatest year with consumption (NULL if none).

    ``joined`` is read twice (for the one-row maximum and for the rows), so
    pass stored rows (a checkpoint or a table) when it comes from a long plan.
    """
    latest = latest_year(joined)
    return joined.crossJoin(F.broadcast(latest)).select(
        *PANEL_COLUMNS[:-1], (F.col("year") == F.col("latest_year")).alias("is_latest_year")
    )


def consumption_per_capita(fact_c: DataFrame, fact_p: DataFrame, dim: DataFrame) -> DataFrame:
    """Country-year panel of rows present in both facts, with kg per person and the latest-year flag."""
    joined = panel_rows(fact_c, fact_p, dim)
    latest = latest_year(joined)
    return joined.crossJoin(F.broadcast(latest)).select(
        *PANEL_COLUMNS[:-1], (F.col("year") == F.col("latest_year")).alias("is_latest_year")
    )


def global_trend(panel: DataFrame) -> DataFrame:
    """World consumption, covered population, per-capita demand and YoY for each year.

    Only rows with consumption count, for population too, so coverage can
    change from year to year. YoY compares with the previous *output* row.
    """
    yearly = (
        panel.where(F.col("domestic_consumption_kg").isNotNull())
        .groupBy("year")
        .agg(
            F.sum("domestic_consumption_kg").alias("world_consumption_kg"),
            F.sum("population").cast("bigint").alias("covered_population"),
        )
    )
    prev = F.lag("world_consumption_kg").over(Window.orderBy("year"))
    return yearly.select(
        "year",
        "world_consumption_kg",
        "covered_population",
        F.when(F.col("covered_population") != 0, F.col("world_consumption_kg") / F.col("covered_population")).alias(
            "world_per_capita_kg"
        ),
        pct_change("world_consumption_kg", prev).alias("yoy_pct"),
    )


def consumption_series(panel: DataFrame) -> DataFrame:
    """Panel rows that carry consumption: the series all growth measures run on."""
    return panel.where(F.col("domestic_consumption_kg").isNotNull())


def growth_history(panel: DataFrame, horizons: Sequence[int] = GROWTH_HORIZONS) -> DataFrame:
    """YoY and compound growth for every row of each country's consumption series.

    Lags count *rows* of the series ordered by year, not calendar years, so a
    missing year stretches the span while the exponent stays ``1 / n``.
    """
    w = Window.partitionBy("country_id").orderBy("year")
    c = F.col("domestic_consumption_kg")
    one, five, ten = horizons
    series = consumption_series(panel)
    return series.select(
        *series.columns,
        pct_change(c, F.lag(c, one).over(w)).alias("yoy_pct"),
        cagr(c, F.lag(c, five).over(w), five).alias("cagr_5y_pct"),
        cagr(c, F.lag(c, ten).over(w), ten).alias("cagr_10y_pct"),
    )


def market_growth_history(panel: DataFrame) -> DataFrame:
    """Growth for every country and year of the consumption series."""
    return growth_history(panel).select(
        "country_id", "year", "domestic_consumption_kg", "yoy_pct", "cagr_5y_pct", "cagr_10y_pct"
    )


def market_growth(panel: DataFrame) -> DataFrame:
    """Per-country growth at the latest year of the series; countries absent that year drop out.

    The window runs first and the filter to the latest year after it, so the
    lags still see each country's earlier rows.
    """
    hist = growth_history(panel)
    latest = latest_year(panel)
    return (
        hist.crossJoin(F.broadcast(latest))
        .where(F.col("year") == F.col("latest_year"))
        .select(
            "country_id", "country_name", "year", "domestic_consumption_kg", "per_capita_kg",
            "yoy_pct", "cagr_5y_pct", "cagr_10y_pct",
        )
    )


def score_candidates(candidates: DataFrame, by: Sequence[str] = (),
                     weights: tuple[float, float] = (SIZE_WEIGHT, GROWTH_WEIGHT)) -> DataFrame:
    """Size and growth percentile scores, the composite and its dense rank.

    ``candidates`` needs ``domestic_consumption_kg`` and ``cagr_5y_pct``; a
    missing growth rate ranks as -999. Scores and ranks are computed within
    each group of ``by`` (none: all candidates together). The rank is taken on
    the unrounded composite, highest first.
    """
    scored = with_ranks(cut_lineage(candidates), percentile_specs(), by=by)
    scored = cut_lineage(scored.withColumn("_composite", weighted_score("size_score", "growth_score", *weights)))
    scored = with_rank(scored, "_composite", "market_rank", by=by, descending=True, dense=True)
    return scored.withColumn("composite_score", round_half_away("_composite", 4))


def percentile_specs() -> list[RankSpec]:
    """Size (latest consumption) and growth (five-year rate, missing as -999) percentile scores."""
    return [
        RankSpec("size_score", "domestic_consumption_kg", percent=True),
        RankSpec("growth_score", F.coalesce(F.col("cagr_5y_pct"), F.lit(MISSING_GROWTH)), percent=True,
                 lowest=MISSING_GROWTH),
    ]


def market_candidates(panel: DataFrame) -> DataFrame:
    """Latest-year panel rows with positive consumption and population."""
    return panel.where(
        F.col("is_latest_year") & (F.col("domestic_consumption_kg") > 0) & (F.col("population") > 0)
    )


MARKET_SCORE_COLUMNS = (
    "country_id", "country_name", "iso2", "iso3", "lat", "lon", "year", "domestic_consumption_kg",
    "population", "per_capita_kg", "production_kg", "imports_kg", "exports_kg", "yoy_pct",
    "cagr_5y_pct", "cagr_10y_pct", "size_score", "growth_score", "composite_score",
    "supply_position", "market_rank",
)


def market_score(panel: DataFrame, growth: DataFrame,
                 weights: tuple[float, float] = (SIZE_WEIGHT, GROWTH_WEIGHT)) -> DataFrame:
    """Rank latest-year candidate markets by the weighted size/growth percentile score."""
    cand = market_candidates(panel).join(
        growth.select("country_id", "yoy_pct", "cagr_5y_pct", "cagr_10y_pct"), "country_id", "left"
    )
    scored = score_candidates(cand, weights=weights)
    return scored.select(
        *MARKET_SCORE_COLUMNS[:-2],
        supply_position("production_kg", "imports_kg").alias("supply_position"),
        "market_rank",
    )


def market_score_history(panel: DataFrame, growth_hist: DataFrame, last_years: int | None = None) -> DataFrame:
    """Market score and rank recomputed separately within every year of the panel.

    Years are scored independently, so ``last_years`` may restrict the work to
    the latest that many candidate years without changing their results.
    """
    cand = panel.where((F.col("domestic_consumption_kg") > 0) & (F.col("population") > 0))
    if last_years is not None:
        newest = cand.agg(F.max("year").alias("_newest"))
        cand = cand.crossJoin(F.broadcast(newest)).where(
            F.col("year") > F.col("_newest") - F.lit(last_years)
        ).drop("_newest")
    cand = cand.join(growth_hist.select("country_id", "year", "cagr_5y_pct"), ["country_id", "year"], "left")
    scored = score_candidates(cand, by=["year"])
    return scored.select(
        "country_id", "year", "domestic_consumption_kg", "cagr_5y_pct", "size_score", "growth_score",
        "composite_score", supply_position("production_kg", "imports_kg").alias("supply_position"), "market_rank",
    )


# Size/growth weightings compared by the weight grid, from pure size to pure growth.
WEIGHT_GRID = ((1.0, 0.0), (0.8, 0.2), (0.6, 0.4), (0.4, 0.6), (0.2, 0.8), (0.0, 1.0))


def market_score_weight_grid(panel: DataFrame, growth: DataFrame,
                             grid: Sequence[tuple[float, float]] = WEIGHT_GRID) -> DataFrame:
    """Composite score and rank of the latest-year candidates under several weightings.

    The percentile scores are computed once; the grid is a small literal
    table cross-joined to the candidates, and the rank is taken within each
    weighting with the same bucketed exact rank.
    """
    cand = market_candidates(panel).join(growth.select("country_id", "cagr_5y_pct"), "country_id", "left")
    scored = cut_lineage(with_ranks(cand, percentile_specs()))
    spark = panel.sparkSession
    grid_df = spark.createDataFrame([(float(a), float(b)) for a, b in grid], "size_weight double, growth_weight double")
    combos = scored.select("country_id", "size_score", "growth_score").crossJoin(F.broadcast(grid_df))
    combos = cut_lineage(combos.withColumn(
        "_composite", weighted_score("size_score", "growth_score", F.col("size_weight"), F.col("growth_weight"))
    ))
    ranked = with_rank(combos, "_composite", "market_rank", by=["size_weight", "growth_weight"], descending=True,
                       dense=True)
    return ranked.select(
        "size_weight", "growth_weight", "country_id",
        round_half_away("_composite", 4).alias("composite_score"), "market_rank",
    )
