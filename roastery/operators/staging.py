"""Staging: clean the four raw sources into typed, normalised rows.

Staging never de-duplicates facts: repeated rows and revisions of the
commodity balance stay, because the warehouse sums them. Only the country
registry keeps one row per ISO3 code (the first in input order).

Every function here is narrow (no shuffle) except the registry de-duplication,
which is a partial aggregation on the ISO3 code, so a hot code never lands in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.measures import bags_to_kg
from roastery.functions.parsing import (
    normalize_code,
    parse_stripped,
    strip_blanks,
    whole_year_of,
)
from roastery.sources.tables import INPUT_FILE, INPUT_ROW, year_columns

# The four balance attributes the warehouse keeps, compared exactly (case and blanks count).
KEPT_ATTRIBUTES = ("Domestic Consumption", "Production", "Imports", "Exports")

STAGED_COFFEE_COLUMNS = ("usda_code", "usda_name", "year", "attribute", "value", "value_kg")


def _kept(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("attribute_description").isin(*KEPT_ATTRIBUTES))


def stage_coffee(raw: DataFrame, keep_release: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Staged coffee rows: four kept attributes, parsed year and value, kilograms, normalised code.

    Rows without a code or with a year that is not a whole number are
    dropped; an unreadable value becomes NULL and the row stays. Repeats and
    revisions all stay. ``keep_release`` also keeps ``calendar_year`` and
    ``month`` of the release that reported the figure, ``keep`` further columns.
    """
    release = [*(["calendar_year", "month"] if keep_release else []), *keep]
    parsed = _parsed_balance(raw, release)
    return parsed.where(_parsed_once(F.col("usda_code").isNotNull() & F.col("year").isNotNull())).select(
        "usda_code", "usda_name", "year", "attribute", "value", bags_to_kg("value").alias("value_kg"), *release
    )


def _parsed_once(condition):
    """A row filter over parsed columns that keeps the parsing projection below it intact.

    The parsing projection carries the (non-deterministic) partition id;
    referencing it here stops Catalyst from pushing the filter under that
    projection, where it would re-evaluate every parse expression per row.
    """
    return condition & (F.col("_part") >= 0)


def _parsed_balance(raw: DataFrame, extra: list[str], keep_raw: bool = False) -> DataFrame:
    """Kept-attribute rows with code, year and value parsed; texts are stripped once, then parsed."""
    raw_cols = ["country_code", "market_year", "attribute_description", F.col("value").alias("_value_text")] if keep_raw else []
    stripped = _kept(raw).select(
        normalize_code("country_code").alias("usda_code"),
        F.col("country_name").alias("usda_name"),
        strip_blanks("market_year").alias("_year_text"),
        F.col("attribute_description").alias("attribute"),
        strip_blanks("value").alias("_value_stripped"),
        *extra,
        *raw_cols,
    )
    # The partition id is non-deterministic, so Catalyst neither merges these
    # projections nor copies the parse expressions into later filters: each
    # text is stripped and parsed once per row.
    numbers = stripped.select(
        "*",
        parse_stripped("_year_text").alias("_year_number"),
        parse_stripped("_value_stripped").alias("value"),
        F.spark_partition_id().alias("_part"),
    )
    return numbers.select("*", whole_year_of("_year_number").alias("year"))


def stage_figures(raw: DataFrame) -> DataFrame:
    """Staged code, year, attribute and kilograms beside the texts that were delivered (``delivered_value`` for the value)."""
    delivered = ["country_code", "country_name", "calendar_year", "month", F.col("value").alias("delivered_value")]
    parsed = _parsed_balance(raw, delivered)
    return parsed.where(_parsed_once(F.col("usda_code").isNotNull() & F.col("year").isNotNull())).select(
        "usda_code", "year", "attribute", bags_to_kg("value").alias("value_kg"), *delivered[:-1], "delivered_value"
    )


def coffee_rejected_rows(raw: DataFrame) -> DataFrame:
    """Kept-attribute balance rows that staging drops or whose value it nulls, with the reason.

    The first reason that applies wins: 'missing code', 'bad year', 'bad
    value'. Raw texts are copied unchanged. Rejected rows plus the clean rows
    of :func:`stage_coffee` account for every kept-attribute row exactly once.
    """
    reason = (
        F.when(F.col("usda_code").isNull(), F.lit("missing code"))
        .when(F.col("year").isNull(), F.lit("bad year"))
        .when(F.col("value").isNull(), F.lit("bad value"))
    )
    parsed = _parsed_balance(raw, [], keep_raw=True).withColumn("reason", reason)
    return parsed.where(_parsed_once(F.col("reason").isNotNull())).select(
        "country_code", "market_year", "attribute_description", F.col("_value_text").alias("value"), "reason",
    )


def stage_crosswalk(raw: DataFrame) -> DataFrame:
    """Normalised crosswalk: codes stripped and upper-cased, blank ISO3 as NULL; no row dropped."""
    return raw.select(
        F.upper(strip_blanks("usda_code")).alias("usda_code"),
        F.col("usda_name"),
        normalize_code("iso3").alias("iso3"),
        F.col("note"),
    )


def _population_cells(raw: DataFrame) -> DataFrame:
    return raw.unpivot(
        ["country_code", "country_name"], year_columns(raw.columns), "year_column", "cell"
    ).select(
        normalize_code("country_code").alias("iso3"),
        F.col("country_name"),
        F.substring("year_column", 2, 4).cast("bigint").alias("year"),
        F.col("cell"),
    )


def stage_population(raw: DataFrame) -> DataFrame:
    """Long population: one row per code and year whose cell reads as a number, truncated.

    Aggregates (world, regions, income groups) stay; repeated input rows give
    repeated output rows. The unpivot is a narrow expand, so it never shuffles.
    """
    cells = _population_cells(raw).select(
        "iso3", F.col("country_name").alias("country_name_src"), "year", strip_blanks("cell").alias("_cell")
    )
    parsed = cells.select(
        "iso3", "country_name_src", "year", parse_stripped("_cell").try_cast("bigint").alias("population"),
        F.spark_partition_id().alias("_part"),
    )
    return parsed.where(_parsed_once(F.col("population").isNotNull())).select(
        "iso3", "country_name_src", "year", "population"
    )


def population_rejected_cells(raw: DataFrame) -> DataFrame:
    """Population cells that hold text but no readable number ('..', empty, blank)."""
    cells = _population_cells(raw).where(F.col("cell").isNotNull()).select(
        "iso3", "year", "cell", strip_blanks("cell").alias("_cell")
    )
    parsed = cells.select("*", parse_stripped("_cell").alias("_number"), F.spark_partition_id().alias("_part"))
    return parsed.where(_parsed_once(F.col("_number").isNull())).select("iso3", "year", "cell")


def _registry_keyed(raw: DataFrame) -> DataFrame:
    return raw.select("*", normalize_code("iso3_code").alias("iso3"))


def stage_country_codes(raw: DataFrame) -> DataFrame:
    """Registry cleaned to one row per ISO3: the first row in input order wins.

    ``raw`` must carry the input-order columns of
    :func:`roastery.sources.tables.read_raw`. The first row is found with a
    ``min`` over (file, row, payload), a partial aggregation, so repeated
    codes are combined map-side before the shuffle.
    """
    firsts = (
        _registry_keyed(raw)
        .where(F.col("iso3").isNotNull())
        .groupBy("iso3")
        .agg(
            F.min(
                F.struct(
                    F.col(INPUT_FILE).alias("f"),
                    F.col(INPUT_ROW).alias("r"),
                    F.col("iso2_code").alias("iso2_code"),
                    F.col("onu_code").alias("onu_code"),
                    F.col("label_en").alias("label_en"),
                    F.col("geo_point_2d").alias("geo_point_2d"),
                )
            ).alias("first")
        )
    )
    point = F.col("first.geo_point_2d")
    comma = F.instr(point, ",")
    parts = firsts.select(
        normalize_code("first.iso2_code").alias("iso2"),
        "iso3",
        F.col("first.onu_code").alias("onu_code"),
        F.col("first.label_en").alias("country_name"),
        strip_blanks(F.when(comma > 0, F.substring_index(point, ",", 1)).otherwise(point)).alias("_lat"),
        strip_blanks(F.when(comma > 0, point.substr(comma + 1, F.length(point)))).alias("_lon"),
    )
    return parts.select(
        "iso2", "iso3", "onu_code", "country_name",
        parse_stripped("_lat").alias("lat"), parse_stripped("_lon").alias("lon"),
    )


def registry_labels(raw: DataFrame) -> DataFrame:
    """Every label of every registry row, repeats of a code included, as (iso3, label)."""
    labels = F.explode(F.array("label_en", "label_fr", "label_sp")).alias("label")
    return _registry_keyed(raw).where(F.col("iso3").isNotNull()).select("iso3", labels)


def country_registry_rejects(raw: DataFrame) -> DataFrame:
    """Registry rows that staging discards: 'no iso3', or 'repeated iso3' after an earlier row."""
    keyed = _registry_keyed(raw)
    no_code = keyed.where(F.col("iso3").isNull()).select(
        "iso3", "iso3_code", "label_en", F.lit("no iso3").alias("reason")
    )
    coded = keyed.where(F.col("iso3").isNotNull())
    firsts = coded.groupBy("iso3").agg(F.min(F.struct(F.col(INPUT_FILE).alias("f"), F.col(INPUT_ROW).alias("r"))).alias("p"))
    firsts = firsts.select("iso3", F.col("p.f").alias(INPUT_FILE), F.col("p.r").alias(INPUT_ROW))
    repeats = coded.join(firsts, ["iso3", INPUT_FILE, INPUT_ROW], "left_anti").select(
        "iso3", "iso3_code", "label_en", F.lit("repeated iso3").alias("reason")
    )
    return no_code.unionByName(repeats)


def attribute_profile(raw: DataFrame) -> DataFrame:
    """Row counts per raw attribute text and whether staging keeps it."""
    return raw.groupBy("attribute_description").agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(
        "attribute_description",
        "row_count",
        F.coalesce(F.col("attribute_description").isin(*KEPT_ATTRIBUTES), F.lit(False)).alias("kept"),
    )
