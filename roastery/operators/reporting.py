"""Reporting queries behind the dashboard: headline, charts, ranking tables and drill-down.

Each returns a DataFrame; top-k reports order by rank and break ties by
``country_id`` so the cut-off is deterministic. In top-k reports ``position``
comes from ``row_number`` over the *limited* rows only (Spark plans the sort
and limit as a ``TakeOrderedAndProject``); full sorted lists are numbered
from a distributed sort (:func:`positions_in_order`). No window sees all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.formatting import format_metric
from roastery.functions.measures import kg_to_million_bags
from roastery.session import cut_lineage

# Dashboard drill-down: fact column -> metric label; exports are not shown.
DRILLDOWN_METRICS = (
    ("domestic_consumption_kg", "Consumption"),
    ("production_kg", "Production"),
    ("imports_kg", "Imports"),
)


def top_k(df: DataFrame, order: list, k: int, position: str = "position") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``position`` column.

    The limit is the feature of the report. Spark turns the sort plus limit
    into a per-partition top-k merged on the driver side of the plan, so only
    ``k`` rows per partition move.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def positions_in_order(df: DataFrame, order: list, position: str = "position") -> DataFrame:
    """Number every row 1, 2, ... in ``order`` without moving all rows into one task.

    ``orderBy`` is a range-partitioned sort, so partition ``p`` holds a sorted,
    contiguous slice; a row's position is the number of rows in earlier
    partitions (a window over one row per partition) plus its place in its
    own partition. The sorted rows are checkpointed so the range sort runs once.
    """
    ranked = cut_lineage(
        df.orderBy(*order).select(
            "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
        )
    )
    per_part = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    offsets = per_part.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return ranked.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("bigint").alias(position)
    )


def _by_rank(score: DataFrame) -> list:
    return [F.col("market_rank").asc(), F.col("country_id").asc()]


def top_market(score: DataFrame) -> DataFrame:
    """One row (or none): the best-ranked market's name, ties by country_id."""
    return score.orderBy(*_by_rank(score)).limit(1).select(F.col("country_name").alias("top_market"))


def headline_kpis(panel: DataFrame, trend: DataFrame, score: DataFrame) -> DataFrame:
    """One row: latest year, world consumption in million bags, world YoY and the top market."""
    spark = panel.sparkSession
    one = spark.range(1).select(F.lit(1).alias("_k"))
    latest = panel.where(F.col("is_latest_year")).agg(F.max("year").cast("bigint").alias("latest_year"))
    last_trend = trend.orderBy(F.col("year").desc()).limit(1).select(
        kg_to_million_bags("world_consumption_kg").alias("world_consumption_m_bags"),
        F.col("yoy_pct").alias("world_yoy_pct"),
        F.lit(1).alias("_k"),
    )
    top = top_market(score).withColumn("_k", F.lit(1))
    row = (
        one.crossJoin(F.broadcast(latest))
        .join(F.broadcast(last_trend), "_k", "left")
        .join(F.broadcast(top), "_k", "left")
    )
    return row.select(
        "latest_year",
        "world_consumption_m_bags",
        "world_yoy_pct",
        "top_market",
        format_metric("world_consumption_m_bags", 1, suffix=" M bags").alias("world_consumption_text"),
        format_metric("world_yoy_pct", 1, signed=True, suffix="%").alias("world_yoy_text"),
    )


def consumption_by_year(trend: DataFrame) -> DataFrame:
    """World consumption series for the trend chart, in year order."""
    return trend.select("year", "world_consumption_kg").orderBy("year")


def yoy_by_year(trend: DataFrame) -> DataFrame:
    """World YoY series for the bar chart, without years lacking a value."""
    return trend.where(F.col("yoy_pct").isNotNull()).select("year", "yoy_pct").orderBy("year")


def latest_demand_map(panel: DataFrame) -> DataFrame:
    """Latest-year total and per-capita demand per country; NULL metrics stay."""
    return panel.where(F.col("is_latest_year")).select(
        "iso3", "country_name", "domestic_consumption_kg", "per_capita_kg"
    )


def market_ranking(score: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best-ranked markets with consumption in million bags and supply position."""
    return top_k(score, _by_rank(score), k).select(
        "position", "market_rank", "country_id", "country_name",
        kg_to_million_bags("domestic_consumption_kg").alias("consumption_m_bags"), "supply_position",
    )


def recommended_markets(score: DataFrame, k: int = 3) -> DataFrame:
    """Which markets to enter: the ``k`` best with size, supply position and composite score."""
    return top_k(score, _by_rank(score), k).select(
        "position", "country_id", "country_name",
        kg_to_million_bags("domestic_consumption_kg").alias("consumption_m_bags"),
        "supply_position", "composite_score",
    )


def fastest_growing_markets(growth: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` markets with the highest five-year growth at the latest year."""
    return top_k(
        growth.where(F.col("cagr_5y_pct").isNotNull()),
        [F.col("cagr_5y_pct").desc(), F.col("country_id").asc()], k,
    ).select("position", "country_id", "country_name", "cagr_5y_pct", "domestic_consumption_kg")


def most_mature_markets(panel: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest-year markets with the highest consumption per person."""
    rows = panel.where(F.col("is_latest_year") & F.col("per_capita_kg").isNotNull())
    return top_k(rows, [F.col("per_capita_kg").desc(), F.col("country_id").asc()], k).select(
        "position", "country_id", "country_name", "per_capita_kg", "domestic_consumption_kg"
    )


def country_names(panel: DataFrame) -> DataFrame:
    """Distinct non-NULL country names of the panel."""
    return panel.where(F.col("country_name").isNotNull()).select("country_name").distinct()


def default_country(panel: DataFrame, score: DataFrame) -> DataFrame:
    """One row with the default drill-down name: the top market if listed, else the first name."""
    names = country_names(panel)
    top = top_market(score)
    listed_top = top.join(names, F.col("top_market") == F.col("country_name"), "left_semi").select(
        F.col("top_market").alias("name"), F.lit(0).alias("_pref")
    )
    first = names.agg(F.min("country_name").alias("name")).where(F.col("name").isNotNull()).select(
        "name", F.lit(1).alias("_pref")
    )
    return listed_top.unionByName(first).orderBy("_pref").limit(1).select("name")


def country_list(panel: DataFrame, score: DataFrame) -> DataFrame:
    """Sorted country names for the picker with the default choice flagged.

    Names sort by code point (Spark compares UTF-8 bytes, which orders code
    points the same way); positions come from a distributed sort
    (:func:`positions_in_order`).
    """
    names = country_names(panel)
    chosen = default_country(panel, score)
    ordered = positions_in_order(names, [F.col("country_name")])
    return ordered.join(F.broadcast(chosen), F.col("country_name") == F.col("name"), "left").select(
        "position", "country_name", F.col("name").isNotNull().alias("is_default")
    )


def country_drilldown(panel: DataFrame, name: str | None = None, score: DataFrame | None = None) -> DataFrame:
    """One country's consumption, production and imports history in long form.

    ``name`` defaults to the picker's default (needs ``score``). Countries
    sharing the name all contribute; NULL values give no row.
    """
    if name is None:
        if score is None:
            raise ValueError("country_drilldown needs a name or the market score for the default")
        rows = panel.join(F.broadcast(default_country(panel, score)), F.col("country_name") == F.col("name"), "left_semi")
    else:
        rows = panel.where(F.col("country_name") == F.lit(name))
    long = rows.select(
        "year",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("metric"), F.col(c).alias("kg")) for c, label in DRILLDOWN_METRICS])
        ).alias("m"),
    )
    return long.select("year", "m.metric", "m.kg").where(F.col("kg").isNotNull())
