"""What the warehouse would recommend after each of several deliveries.

A delivery that arrives again replaces its earlier version whole. Deliveries
are summed once per country and year; every state of the balance is then a
choice of those sums, and all states are scored together. Only the years that
some state's latest growth rests on are repeated for each state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions.measures import cagr, kg_to_million_bags
from roastery.operators.analytics import score_candidates
from roastery.operators.core import MEASURE_COLUMNS, code_to_country, pivot_measures
from roastery.operators.staging import stage_coffee
from roastery.session import cut_lineage

VERSION = ["delivery_id", "arrival_no"]


def delivered_facts(deliveries: DataFrame, staged_xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """The coffee fact's measures per version of a delivery, country and year."""
    by_code = pivot_measures(stage_coffee(deliveries, keep=VERSION), [*VERSION, "usda_code", "year"])
    reached = by_code.join(code_to_country(staged_xwalk, dim), "usda_code")
    return reached.groupBy(*VERSION, "country_id", "year").agg(*(F.sum(c).alias(c) for c in MEASURE_COLUMNS))


def version_states(deliveries: DataFrame) -> DataFrame:
    """(state, arrival_no, delivery_id, version): the versions that count after each arrival; states are numbered from 1."""
    versions = deliveries.select(*VERSION).distinct()
    arrivals = versions.select("arrival_no").distinct().withColumn("state", F.row_number().over(Window.orderBy("arrival_no")))
    numbered = versions.join(arrivals, "arrival_no")  # one row for each arrival of a delivery
    until = F.coalesce(F.lead("state").over(Window.partitionBy("delivery_id").orderBy("state")) - 1, F.max("state").over(Window.partitionBy()))
    counting = numbered.withColumn("until", until).select("delivery_id", F.col("arrival_no").alias("version"), F.explode(F.sequence("state", "until")).alias("state"))
    return counting.join(arrivals, "state")


def growth_years_start(fact_c: DataFrame, fact_p: DataFrame, rows_back: int = 5) -> DataFrame:
    """(country_id, since): the earliest year that growth over ``rows_back`` rows can reach after any delivery.

    Deliveries add figures to the first load's fact ``fact_c`` and never take one of its rows away. So the latest year
    never moves back, and the first load's own latest years are enough to count back from it. A country with
    fewer years has no row here; all its years are needed.
    """
    years = fact_c.where("domestic_consumption_kg is not null").join(fact_p, ["country_id", "year"]).select("country_id", "year").distinct()
    place = F.row_number().over(Window.partitionBy("country_id").orderBy(F.desc("year")))
    return years.withColumn("place", place).where(F.col("place") == rows_back + 1).select("country_id", F.col("year").alias("since"))


def recommendations_by_delivery(fact_c: DataFrame, fact_p: DataFrame, dim: DataFrame, delivered: DataFrame, states: DataFrame, picks: int = 3) -> DataFrame:
    """The best ``picks`` markets after each arrival, and whether each is new among them.

    ``fact_c`` is the coffee fact before the deliveries; it is read twice, so
    pass stored rows. ``delivered`` and ``states`` come from the functions above. A state without scored markets
    has no rows.
    """
    since = cut_lineage(growth_years_start(fact_c, fact_p))

    def needed(facts: DataFrame) -> DataFrame:
        return facts.join(since, "country_id", "left").where("since is null or year >= since")

    columns = ["state", "country_id", "year", "domestic_consumption_kg"]
    last = states.agg(F.coalesce(F.max("state"), F.lit(0)).alias("last"))
    first = needed(fact_c).crossJoin(F.broadcast(last)).withColumn("state", F.explode(F.sequence(F.lit(0), "last"))).select(*columns)
    added = needed(delivered).withColumnRenamed("arrival_no", "version").join(states, ["delivery_id", "version"]).select(*columns)
    facts = first.unionByName(added).groupBy("state", "country_id", "year").agg(F.sum("domestic_consumption_kg").alias("domestic_consumption_kg"))
    panel = facts.where("domestic_consumption_kg is not null").join(fact_p, ["country_id", "year"])
    kg, rows = F.col("domestic_consumption_kg"), Window.partitionBy("state", "country_id").orderBy("year")
    grown = panel.withColumn("cagr_5y_pct", cagr(kg, F.lag(kg, 5).over(rows), 5))
    latest = panel.groupBy("state").agg(F.max("year").alias("year"))
    scored = score_candidates(grown.join(latest, ["state", "year"]).where("domestic_consumption_kg > 0 and population > 0"), by=["state"])
    place = F.row_number().over(Window.partitionBy("state").orderBy("market_rank", "country_id")).cast("bigint")
    best = scored.where(F.col("market_rank") <= picks).withColumn("position", place).where(F.col("position") <= picks)
    before = best.select((F.col("state") + 1).alias("state"), "country_id", F.lit(False).alias("is_new"))
    arrivals = states.select("state", "arrival_no").distinct()
    return (best.join(arrivals, "state").join(before, ["state", "country_id"], "left").join(dim.select("country_id", "country_name"), "country_id")
            .select("arrival_no", "position", "country_id", "country_name", kg_to_million_bags("domestic_consumption_kg").alias("consumption_m_bags"),
                    "composite_score", F.coalesce("is_new", F.lit(True)).alias("is_new")))
