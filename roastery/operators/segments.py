"""Market segmentation, rank movement and approximate scores for very many markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.measures import GROWTH_WEIGHT, MISSING_GROWTH, SIZE_WEIGHT, weighted_score
from roastery.operators.core import code_to_country
from roastery.operators.ranking import with_approx_percent_ranks, with_rank
from roastery.session import cut_lineage

# Momentum bands of the five-year compound growth rate, in percent per year.
DECLINE_BELOW = 0.0
GROWTH_FROM = 3.0


def rank_movers(score_history: DataFrame) -> DataFrame:
    """Rank at the latest year against the rank a year earlier; positive change means it moved up."""
    latest = score_history.agg(F.max("year").alias("_L"))
    now = score_history.crossJoin(F.broadcast(latest)).where(F.col("year") == F.col("_L")).select(
        "country_id", F.col("market_rank").alias("rank_now"), "_L"
    )
    before = score_history.select("country_id", F.col("year").alias("_prev_year"), F.col("market_rank").alias("rank_before"))
    joined = now.join(
        before, (now["country_id"] == before["country_id"]) & (before["_prev_year"] == now["_L"] - 1), "left"
    )
    return joined.select(
        now["country_id"], "rank_now", "rank_before",
        (F.col("rank_before") - F.col("rank_now")).alias("rank_change"),
    )


def approx_scores(candidates: DataFrame, weights: tuple[float, float] = (SIZE_WEIGHT, GROWTH_WEIGHT)) -> DataFrame:
    """Size and growth percentile scores estimated from one quantile sketch each.

    Meant for millions of markets: no shuffle of the candidates, only one row
    with both sketches broadcast to them. Each score lies within 0.01 of the
    exact ``percent_rank``.
    """
    est = with_approx_percent_ranks(cut_lineage(candidates), {
        "size_score": F.col("domestic_consumption_kg"), "growth_score": F.coalesce(F.col("cagr_5y_pct"), F.lit(MISSING_GROWTH))})
    return est.select(
        "country_id", "size_score", "growth_score",
        weighted_score("size_score", "growth_score", *weights).alias("composite_score"),
    )


def approx_distinct_codes(staged: DataFrame, staged_pop: DataFrame, staged_xwalk: DataFrame, dim: DataFrame,
                          lg_config_k: int = 12) -> DataFrame:
    """Approximate number of distinct unmatched code values per source.

    Unmatched rows are found with anti-joins against the codes that do reach
    a country, without first de-duplicating them; each source's codes then
    feed a mergeable HLL sketch (exact for small counts, a few percent error
    beyond).
    """
    reached = code_to_country(staged_xwalk, dim).select("usda_code")
    coffee = staged.select("usda_code").join(reached, "usda_code", "left_anti").select(
        F.lit("coffee").alias("source"), F.col("usda_code").alias("code")
    )
    population = staged_pop.select("iso3").join(dim.select("iso3"), "iso3", "left_anti").select(
        F.lit("population").alias("source"), F.col("iso3").alias("code")
    )
    rows = coffee.unionByName(population)
    return rows.groupBy("source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("code", lg_config_k)).alias("approx_distinct_codes")
    )


def market_segments(score: DataFrame) -> DataFrame:
    """Scored markets grouped by maturity (per-capita demand) and momentum (five-year growth).

    Maturity splits the scored markets into per-capita terciles by exact
    percentile ('emerging', 'developing', 'mature'); momentum bands the
    five-year growth ('declining' below 0 %, 'steady' below 3 %, 'growing'
    from 3 %, 'unknown' without a rate). ``segment`` joins the two labels.
    """
    ranked = with_rank(score.where(F.col("per_capita_kg").isNotNull()), "per_capita_kg", "_pc_pct", percent=True)
    unranked = score.where(F.col("per_capita_kg").isNull()).withColumn("_pc_pct", F.lit(None).cast("double"))
    rows = ranked.unionByName(unranked)
    p = F.col("_pc_pct")
    maturity = (
        F.when(p.isNull(), F.lit("unknown"))
        .when(p < F.lit(1.0 / 3.0), F.lit("emerging"))
        .when(p < F.lit(2.0 / 3.0), F.lit("developing"))
        .otherwise(F.lit("mature"))
    )
    g = F.col("cagr_5y_pct")
    momentum = (
        F.when(g.isNull(), F.lit("unknown"))
        .when(g < F.lit(DECLINE_BELOW), F.lit("declining"))
        .when(g < F.lit(GROWTH_FROM), F.lit("steady"))
        .otherwise(F.lit("growing"))
    )
    return rows.select(
        "country_id", "country_name", "year", "per_capita_kg", "cagr_5y_pct", "market_rank",
        maturity.alias("maturity"), momentum.alias("momentum"),
        F.concat_ws(" / ", maturity, momentum).alias("segment"),
    )


def world_supply_balance(fact_c: DataFrame) -> DataFrame:
    """Per year: world production, consumption, imports and exports of all reached countries.

    Unlike the world trend, this reads the coffee fact directly, so countries
    without population still count. ``surplus_kg`` is production minus
    consumption (NULL measures count as 0); ``reporting_countries`` counts
    country-years with any measure.
    """
    z = F.lit(0.0)
    per_year = fact_c.groupBy("year").agg(
        F.count(F.lit(1)).alias("reporting_countries"),
        F.coalesce(F.sum("production_kg"), z).alias("production_kg"),
        F.coalesce(F.sum("domestic_consumption_kg"), z).alias("consumption_kg"),
        F.coalesce(F.sum("imports_kg"), z).alias("imports_kg"),
        F.coalesce(F.sum("exports_kg"), z).alias("exports_kg"),
    )
    return per_year.select(
        "year", "reporting_countries", "production_kg", "consumption_kg", "imports_kg", "exports_kg",
        (F.col("production_kg") - F.col("consumption_kg")).alias("surplus_kg"),
    )


def import_dependency(score: DataFrame) -> DataFrame:
    """Supply risk of each scored market: self-sufficiency and reliance on net imports.

    ``self_sufficiency_pct`` is production over consumption (NULL without
    production); ``net_imports_kg`` is imports minus exports (NULL measures
    count as 0); ``import_dependency_pct`` is net imports over consumption.
    """
    z = F.lit(0.0)
    c = F.col("domestic_consumption_kg")
    net = F.coalesce(F.col("imports_kg"), z) - F.coalesce(F.col("exports_kg"), z)
    return score.select(
        "country_id", "country_name", "market_rank", "supply_position",
        (F.lit(100.0) * F.col("production_kg") / c).alias("self_sufficiency_pct"),
        net.alias("net_imports_kg"),
        (F.lit(100.0) * net / c).alias("import_dependency_pct"),
    )
