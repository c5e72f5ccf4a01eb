"""Core layer: the country dimension and the two facts at (country, year).

Source codes of the commodity balance are not ISO codes; they reach a
country only through the crosswalk (source code -> ISO3) and then the
dimension. Several source codes may fold into one country.

Scale notes
-----------
The balance is the large input and one source code may hold a large share of
its rows. :func:`fact_coffee` therefore pre-aggregates staged rows per
(source code, year) *before* any join: the partial aggregate collapses a hot
code map-side to one row per year and task, so the shuffle and the joins see
at most (codes x years) rows. The crosswalk and the dimension grow with the
number of areas; joins against them are left to Catalyst, which broadcasts a
side only when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise plans a shuffle join (AQE may still switch at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Staged attribute -> fact column.
MEASURES = (
    ("Domestic Consumption", "domestic_consumption_kg"),
    ("Production", "production_kg"),
    ("Imports", "imports_kg"),
    ("Exports", "exports_kg"),
)
MEASURE_COLUMNS = tuple(c for _, c in MEASURES)
FACT_COFFEE_COLUMNS = ("country_id", "year") + MEASURE_COLUMNS


def dim_country(staged_codes: DataFrame) -> DataFrame:
    """Country dimension keyed by ISO3 (``country_id = iso3``)."""
    return staged_codes.where(F.col("iso3").isNotNull()).select(
        F.col("iso3").alias("country_id"), "iso2", "iso3", "onu_code", "country_name", "lat", "lon"
    )


def pivot_measures(staged: DataFrame, keys: list[str], value: str = "value_kg",
                   with_rows: bool = False) -> DataFrame:
    """One filtered sum per kept attribute in a single aggregate; an absent measure is NULL, not 0.

    ``with_rows`` adds ``staged_rows``, the number of staged rows in the group.
    """
    extra = [F.count(F.lit(1)).alias("staged_rows")] if with_rows else []
    return staged.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("attribute") == a, F.col(value))).alias(c) for a, c in MEASURES], *extra
    )


def coffee_by_code(staged: DataFrame) -> DataFrame:
    """Staged rows summed per (usda_code, usda_name, year): four measures and the row count.

    One pass over the balance feeds every coffee-derived table: the fact
    (:func:`fold_to_countries`), the unmatched source codes and the staged
    row count all read this table, which is about as large as codes x years.
    """
    return pivot_measures(staged, ["usda_code", "usda_name", "year"], with_rows=True)


def code_to_country(staged_xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """Source code -> country_id for codes whose crosswalk ISO3 is a dimension country."""
    return (
        staged_xwalk.where(F.col("iso3").isNotNull())
        .select("usda_code", "iso3")
        .join(dim.select("country_id", "iso3"), "iso3")
        .select("usda_code", "country_id")
    )


def fold_to_countries(by_code: DataFrame, staged_xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """Resolve per-code measure rows to countries and add up codes that fold together."""
    reached = by_code.join(code_to_country(staged_xwalk, dim), "usda_code")
    return reached.groupBy("country_id", "year").agg(*[F.sum(c).alias(c) for c in MEASURE_COLUMNS])


def fact_coffee(staged: DataFrame, staged_xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """Coffee fact per (country_id, year): four measures in kilograms.

    Repeated rows, revisions and several source codes of one country are all
    added together; rows that reach no country are left out.
    """
    by_code = pivot_measures(staged, ["usda_code", "year"])
    return fold_to_countries(by_code, staged_xwalk, dim).select(*FACT_COFFEE_COLUMNS)


def fact_population(staged_pop: DataFrame, dim: DataFrame) -> DataFrame:
    """Population fact: staged rows whose code is a dimension country; nothing is summed."""
    return staged_pop.join(dim.select("iso3"), "iso3").select(
        F.col("iso3").alias("country_id"), "year", "population"
    )


def latest_release_cells(staged_with_release: DataFrame) -> DataFrame:
    """One row per (usda_code, year, attribute): the greatest value_kg of its latest release.

    The latest release is the greatest (calendar_year, month). One ``max``
    over a struct finds it, so a cell with many revisions is reduced map-side.
    """
    latest = staged_with_release.groupBy("usda_code", "year", "attribute").agg(
        F.max(F.struct("calendar_year", "month", "value_kg")).alias("top")
    )
    return latest.select("usda_code", "year", "attribute", F.col("top.value_kg").alias("value_kg"))


def fact_coffee_latest_release(staged_with_release: DataFrame, staged_xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """Coffee fact that counts only the latest release of each figure (see :func:`latest_release_cells`)."""
    cells = latest_release_cells(staged_with_release)
    by_code = pivot_measures(cells, ["usda_code", "year"])
    return fold_to_countries(by_code, staged_xwalk, dim).select(*FACT_COFFEE_COLUMNS)


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that have a NULL part or occur more than once, with their row counts."""
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | any_null)
    )


def core_key_violations(dim: DataFrame, fact_c: DataFrame, fact_p: DataFrame) -> DataFrame:
    """Primary-key violations of the three core tables, one row per table and key value."""
    d = check_primary_key(dim, ["country_id"]).select(
        F.lit("dim_country").alias("table_name"), "country_id", F.lit(None).cast("bigint").alias("year"), "row_count"
    )
    c = check_primary_key(fact_c, ["country_id", "year"]).select(
        F.lit("fact_coffee").alias("table_name"), "country_id", "year", "row_count"
    )
    p = check_primary_key(fact_p, ["country_id", "year"]).select(
        F.lit("fact_population").alias("table_name"), "country_id", "year", "row_count"
    )
    return d.unionByName(c).unionByName(p)


def crosswalk_code_violations(staged_xwalk: DataFrame) -> DataFrame:
    """Staged crosswalk codes that are NULL, empty or repeated; a repeated code would multiply facts."""
    counted = staged_xwalk.groupBy("usda_code").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(
        F.col("usda_code").isNull() | (F.col("usda_code") == "") | (F.col("row_count") > 1)
    )


class KeyViolation(RuntimeError):
    """Raised when a key check finds rows; the affected table is not written."""


def require_empty(violations: DataFrame, what: str) -> None:
    """Fail with :class:`KeyViolation` when ``violations`` has any row (looks at one row only)."""
    found = violations.take(1)
    if found:
        raise KeyViolation(f"{what}: key violated, for example {found[0].asDict()}")


def recompute_touched(staged_all: DataFrame, increment: DataFrame, staged_xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows of the country-years that an increment touches, recomputed from all staged rows.

    ``staged_all`` holds the increment too. With a store partitioned by year,
    only the years that the increment has are read; their rows are summed per
    code before any join. Rows are recomputed rather than added to, so merging
    an increment again changes nothing.
    """
    years = [row.year for row in increment.select("year").distinct().collect()]  # one for each market year at most
    codes = code_to_country(staged_xwalk, dim)
    touched = increment.select("usda_code", "year").distinct().join(codes, "usda_code").select("country_id", "year").distinct()
    code_years = touched.join(codes, "country_id").select("usda_code", "year")
    by_code = pivot_measures(staged_all.where(F.col("year").isin(years)), ["usda_code", "year"])
    affected = by_code.join(code_years, ["usda_code", "year"], "left_semi")
    return fold_to_countries(affected, staged_xwalk, dim).select(*FACT_COFFEE_COLUMNS)
