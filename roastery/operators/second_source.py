"""Consumption from a second source for countries that the balance reports only within a bloc."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.parsing import normalize_code
from roastery.operators.core import FACT_COFFEE_COLUMNS

KG_PER_TONNE = 1000


def bloc_member_consumption(fact_c: DataFrame, dim: DataFrame, members: DataFrame) -> DataFrame:
    """Kilograms per (country_id, year) for countries whose consumption the fact lacks in every year.

    ``members`` has tonnes per (area_code, year). Rows without a year or a
    finite figure are ignored; of several figures for a year the greatest counts.
    """
    reported = members.where(F.col("year").isNotNull() & (F.abs("consumption_t") < float("inf")) & ~F.isnan("consumption_t"))
    yearly = reported.groupBy(normalize_code("area_code").alias("country_id"), "year").agg(F.max(F.col("consumption_t") * KG_PER_TONNE).alias("member_kg"))
    own = fact_c.where("domestic_consumption_kg is not null").select("country_id").distinct()
    return yearly.join(dim.select("country_id"), "country_id", "left_semi").join(own, "country_id", "left_anti")


def with_bloc_members(fact_c: DataFrame, members: DataFrame) -> DataFrame:
    """The coffee fact with the members' consumption: rows keep their other measures, missing rows are added."""
    filled = {"domestic_consumption_kg": F.coalesce("domestic_consumption_kg", "member_kg")}
    return fact_c.join(members, ["country_id", "year"], "full_outer").withColumns(filled).select(*FACT_COFFEE_COLUMNS)
