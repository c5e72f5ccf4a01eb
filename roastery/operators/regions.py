"""Demand per world region and income group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.parsing import normalize_code
from roastery.functions.measures import safe_ratio


def group_members(raw: DataFrame) -> DataFrame:
    """Distinct (group_type, group_code, country_id) of the area list; rows without a group or area code are left out."""
    members = raw.select(
        "group_type", normalize_code("group_code").alias("group_code"), normalize_code("area_code").alias("country_id")
    )
    return members.where("group_code is not null and country_id is not null").distinct()


def regional_demand(fact_c: DataFrame, staged_pop: DataFrame, members: DataFrame) -> DataFrame:
    """Consumption and kilograms per person of every group and year in which a member reports consumption.

    The denominator is the group's own row of the population sheet, never a
    sum over members, so members without population rows still count. A
    country counts fully in each of its groups. A few groups hold nearly all
    countries; the sums are combined before the shuffle, so that makes no
    task larger than the others.
    """
    demand = (
        fact_c.where(F.col("domestic_consumption_kg").isNotNull())
        .join(members, "country_id")
        .groupBy("group_type", "group_code", "year")
        .agg(F.count(F.lit(1)).alias("n_countries"), F.sum("domestic_consumption_kg").alias("consumption_kg"))
    )
    people = staged_pop.groupBy(F.col("iso3").alias("group_code"), "year").agg(F.max("population").alias("population"))
    return demand.join(people, ["group_code", "year"], "left").select(
        "group_type", "group_code", "year", "n_countries", "consumption_kg", "population",
        F.when(F.col("population") > 0, safe_ratio("consumption_kg", "population")).alias("per_capita_kg"),
    )
