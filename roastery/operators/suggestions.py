"""Countries suggested for source codes that the crosswalk does not resolve."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(text: str) -> str:
    marked = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return "".join(ch for ch in marked if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(T.StringType())
def fold_case_and_accents(texts: pd.Series) -> pd.Series:
    """Text without case and accents. Spark has no function for canonical decomposition."""
    return texts.map(_plain, na_action="ignore")


def name_words(name: Column | str) -> Column:
    """The sorted words (runs of letters and digits) of a name, ignoring case and accents; NULL without words."""
    words = F.array_sort(F.regexp_extract_all(fold_case_and_accents(name), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def crosswalk_suggestions(staged: DataFrame, staged_xwalk: DataFrame, dim: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per unresolved (usda_code, usda_name) with the country whose label has the same words.

    Unresolved codes have no crosswalk row, or one whose ISO3 the dimension
    lacks; codes that the crosswalk maps to no ISO3 on purpose are left out.
    ``registry`` holds every label of a country as (iso3, label) rows. A name
    that fits several countries gets their number but no suggestion. Balance
    rows are reduced to distinct names before anything else sees them.
    """
    settled = (
        staged_xwalk.select("usda_code", "iso3")
        .join(dim.select("iso3", F.lit(True).alias("known")), "iso3", "left")
        .where("iso3 is null or known")
    )
    names = staged.select("usda_code", "usda_name").distinct().join(settled, "usda_code", "left_anti")
    countries = (
        registry.join(dim.select("iso3"), "iso3", "left_semi")
        .select("iso3", "label").distinct()
        .select("iso3", name_words("label").alias("words"))
        .where("words is not null").distinct()
        .groupBy("words").agg(F.count(F.lit(1)).alias("found"), F.min("iso3").alias("country"))
    )
    return names.withColumn("words", name_words("usda_name")).join(countries, "words", "left").select(
        "usda_code", "usda_name", F.coalesce("found", F.lit(0)).cast("bigint").alias("n_countries"),
        F.when(F.col("found") == 1, F.col("country")).alias("country_id"),
    )


def accepted_suggestions(suggested: DataFrame) -> DataFrame:
    """(usda_code, country_id) of the codes for which all suggestions that name a country name the same one."""
    named = suggested.where("country_id is not null").groupBy("usda_code").agg(F.min("country_id").alias("country_id"), F.max("country_id").alias("other"))
    return named.where("country_id = other").drop("other")


def corrected_crosswalk(staged_xwalk: DataFrame, accepted: DataFrame) -> DataFrame:
    """The crosswalk with the accepted countries; a code without a row gets one, nothing else changes."""
    iso3 = {"iso3": F.coalesce("country_id", "iso3")}
    return staged_xwalk.join(accepted, "usda_code", "full_outer").withColumns(iso3).select(*staged_xwalk.columns)


def suggestion_impact(before: DataFrame, after: DataFrame, accepted: DataFrame, dim: DataFrame) -> DataFrame:
    """Rank and consumption of every market in either score, with the accepted codes of its country."""
    ranked = [score.select("country_id", F.col("market_rank").alias(f"rank_{when}"), F.col("domestic_consumption_kg").alias(f"consumption_{when}_kg"))
              for when, score in (("before", before), ("after", after))]
    codes = accepted.groupBy("country_id").agg(F.array_sort(F.collect_list("usda_code")).alias("codes"))
    both = ranked[0].join(ranked[1], "country_id", "full_outer").join(codes, "country_id", "left").join(dim.select("country_id", "country_name"), "country_id", "left")
    return both.select("country_id", "country_name", "rank_before", "rank_after", "consumption_before_kg", "consumption_after_kg",
                       F.coalesce("codes", F.array().cast("array<string>")).alias("accepted_codes"))
