"""Checks and extensions of the growth measures: spreads, calendar-year growth, trend fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.measures import cagr, pct_change
from roastery.operators.analytics import consumption_series, latest_year
from roastery.operators.ranking import _KEY, RankSpec, value_ranks


def per_capita_quantiles(panel: DataFrame, quantiles: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Per year: count, continuous median and 90th percentile, and maximum of per-capita demand.

    The percentile ``q`` sits at position ``1 + q * (n - 1)`` of the sorted
    values (1-based), interpolated linearly. Positions come from the bucketed exact
    ranks, so a year's values are never gathered into one task: each
    distinct value knows its first position and row count, and the values
    at the two neighbouring positions are picked with a conditional ``max``.
    """
    rows = panel.where(F.col("per_capita_kg").isNotNull()).select("year", "per_capita_kg")
    ranked = value_ranks(rows, [RankSpec("per_capita", "per_capita_kg")], by=["year"])
    n = F.col("group_rows")
    first = F.col("rank")
    last = F.col("rank") + F.col("value_rows") - 1
    aggs = [F.max("group_rows").alias("n_countries"), F.max(_KEY).alias("max_kg")]
    for i, q in enumerate(quantiles):
        # 0-based position q * (n - 1): its fraction is taken before any offset is added.
        pos = F.lit(q) * (n - 1).cast("double")
        lo, hi = F.floor(pos) + 1, F.ceil(pos) + 1
        aggs += [
            F.max(F.when((first <= lo) & (lo <= last), F.col(_KEY))).alias(f"_lo{i}"),
            F.max(F.when((first <= hi) & (hi <= last), F.col(_KEY))).alias(f"_hi{i}"),
            F.max(pos - F.floor(pos)).alias(f"_f{i}"),
        ]
    per_year = ranked.groupBy("year").agg(*aggs)
    out = [F.col("year"), F.col("n_countries").cast("bigint").alias("n_countries")]
    for i, name in enumerate(("median_kg", "p90_kg")):
        lo, hi, f = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_f{i}")
        out.append((lo + (hi - lo) * f).alias(name))
    out.append(F.col("max_kg"))
    return per_year.select(*out)


def approx_per_capita_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: exact count and approximate median and 90th percentile from a quantile sketch.

    ``percentile_approx`` merges partial sketches, so each year costs a fixed
    amount of memory however many countries it has. The returned values are
    present in the data and their ranks lie within ``n / accuracy`` of the targets.
    """
    rows = panel.where(F.col("per_capita_kg").isNotNull())
    q = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.percentile_approx("per_capita_kg", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "year", "n_countries", F.col("_q")[0].alias("approx_median_kg"), F.col("_q")[1].alias("approx_p90_kg")
    )


def calendar_year_growth(panel: DataFrame, growth: DataFrame) -> DataFrame:
    """Latest-year growth against the consumption of exactly 1, 5 and 10 calendar years earlier.

    The earlier values are picked with one conditional aggregate per country
    over the three relevant years, joined to the latest-year growth rows;
    ``differs_from_rows`` marks where the row-based five-year rate differs.
    """
    series = consumption_series(panel).select("country_id", "year", "domestic_consumption_kg")
    latest = latest_year(panel)
    y = F.col("year")
    L = F.col("latest_year")
    c = F.col("domestic_consumption_kg")
    back = (
        series.crossJoin(F.broadcast(latest))
        .where(y.isin(L - 1, L - 5, L - 10))
        .groupBy("country_id")
        .agg(
            F.max(F.when(y == L - 1, c)).alias("p1"),
            F.max(F.when(y == L - 5, c)).alias("p5"),
            F.max(F.when(y == L - 10, c)).alias("p10"),
        )
    )
    g = growth.select("country_id", "year", "domestic_consumption_kg", F.col("cagr_5y_pct").alias("_rows_cagr_5y"))
    j = g.join(back, "country_id", "left")
    cur = F.col("domestic_consumption_kg")
    return j.select(
        "country_id",
        "year",
        pct_change(cur, "p1").alias("yoy_pct"),
        cagr(cur, "p5", 5).alias("cagr_5y_pct"),
        cagr(cur, "p10", 10).alias("cagr_10y_pct"),
    ).join(g.select("country_id", "_rows_cagr_5y"), "country_id").select(
        "country_id", "year", "yoy_pct", "cagr_5y_pct", "cagr_10y_pct",
        (~F.col("cagr_5y_pct").eqNullSafe(F.col("_rows_cagr_5y"))).alias("differs_from_rows"),
    )


def trend_forecast(panel: DataFrame, growth: DataFrame, window_years: int = 10, min_years: int = 3) -> DataFrame:
    """Next-year consumption per market from an ordinary least-squares line over its last years.

    For each country in ``growth``, the last ``window_years`` rows of its
    consumption series at or before the latest year are fitted with
    ``consumption = a + b * year``; countries with fewer than ``min_years``
    rows get no forecast. The last rows are chosen in a window partitioned by
    country; the fit is a grouped regression aggregate.
    """
    latest = latest_year(panel)
    series = (
        consumption_series(panel)
        .join(growth.select("country_id"), "country_id", "left_semi")
        .crossJoin(F.broadcast(latest))
        .where(F.col("year") <= F.col("latest_year"))
    )
    recent = series.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("country_id").orderBy(F.col("year").desc()))
    ).where(F.col("_rn") <= window_years)
    # Years are centred on the latest year, so the sums stay small: with whole
    # kilogram values they are exact, and the closed-form fit below is a
    # single rounding away from the exact least-squares line.
    x = (F.col("year") - F.col("latest_year")).cast("double")
    y = F.col("domestic_consumption_kg")
    sums = recent.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
    )
    n = F.col("n_years").cast("double")
    b = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    at_latest = (F.col("sy") - F.col("b") * F.col("sx")) / n
    fit = sums.where(F.col("n_years") >= min_years).withColumn("b", b)
    return fit.select(
        "country_id", "n_years", F.col("b").alias("slope_kg_per_year"), (at_latest + F.col("b")).alias("forecast_kg")
    )


def recommendation_backtest(scored: DataFrame, panel: DataFrame, picks: int = 3, years: int = 5) -> DataFrame:
    """Growth of each year's ``picks`` best-ranked markets against all scored markets over the next ``years`` years.

    ``scored`` is the market score of every year. A market without consumption
    exactly ``years`` later is left out of both sums, and no other market takes
    its place among the picks. Years whose outcome lies past the latest scored
    year have no row. ``scored`` is read several times; pass stored rows.
    """
    now = scored.select("country_id", "year", "market_rank", "domestic_consumption_kg")
    later = panel.where(F.col("domestic_consumption_kg").isNotNull()).select(
        "country_id", (F.col("year") - years).alias("year"), F.col("domestic_consumption_kg").alias("later_kg")
    )

    def growth(markets: DataFrame, count: str, pct: str) -> DataFrame:
        change = F.lit(100.0) * (F.sum("later_kg") / F.sum("domestic_consumption_kg") - F.lit(1.0))
        return markets.join(later, ["country_id", "year"]).groupBy("year").agg(
            F.count(F.lit(1)).alias(count), change.alias(pct)
        )

    best_first = Window.partitionBy("year").orderBy("market_rank", "country_id")
    picked = now.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= picks)
    last = now.agg(F.max("year").alias("last"))
    return (
        now.select("year").distinct()
        .crossJoin(F.broadcast(last)).where(F.col("year") + years <= F.col("last"))
        .join(growth(picked, "n_picks", "picks_growth_pct"), "year", "left")
        .join(growth(now, "n_markets", "market_growth_pct"), "year", "left")
        .select(
            "year", F.coalesce("n_picks", F.lit(0)).cast("bigint").alias("n_picks"),
            F.coalesce("n_markets", F.lit(0)).cast("bigint").alias("n_markets"),
            "picks_growth_pct", "market_growth_pct",
            (F.col("picks_growth_pct") > F.col("market_growth_pct")).alias("beat_market"),
        )
    )
