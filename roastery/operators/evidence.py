"""The delivered balance rows behind a recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.operators.analytics import consumption_series
from roastery.operators.core import code_to_country
from roastery.operators.staging import stage_figures


def growth_years(panel: DataFrame, growth: DataFrame, rows_back: int = 5) -> DataFrame:
    """(country_id, role, year): each market's latest year and the base year of its growth, ``rows_back`` rows earlier."""
    series = consumption_series(panel).select("country_id", "year")
    base = F.lag("year", rows_back).over(Window.partitionBy("country_id").orderBy("year"))
    latest = series.withColumn("base", base).join(growth.select("country_id", "year"), ["country_id", "year"])
    roles = F.explode(F.array(F.struct(F.lit("latest").alias("role"), "year"), F.struct(F.lit("base").alias("role"), F.col("base").alias("year"))))
    return latest.select("country_id", roles.alias("r")).select("country_id", "r.role", "r.year").where("year is not null")


def consumption_evidence(raw_balance: DataFrame, staged_xwalk: DataFrame, dim: DataFrame, years: DataFrame) -> DataFrame:
    """Every balance row that the coffee fact adds to a country's consumption in the given (country_id, role, year).

    Repeats, revisions and rows of all source codes of a country appear, with
    their delivered texts unchanged; rows without a readable value add nothing
    and are left out. The wanted codes and years are few, so the balance is
    joined to them before anything else.
    """
    wanted = code_to_country(staged_xwalk, dim).join(years, "country_id")
    figures = stage_figures(raw_balance).where((F.col("attribute") == "Domestic Consumption") & F.col("value_kg").isNotNull())
    return figures.join(wanted, ["usda_code", "year"]).select(
        "country_id", "role", "year", "country_code", "country_name", "calendar_year", "month", F.col("delivered_value").alias("value"), "value_kg")
