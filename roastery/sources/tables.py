"""Raw source tables with declared schemas.

The warehouse receives four raw sources. They are read with declared
column types (never inferred), and Catalyst prunes every column a job does not
use. The population sheet gains a column each year, so its years are taken from
the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COFFEE_BALANCE = "coffee_balance"
CODE_CROSSWALK = "code_crosswalk"
POPULATION_WIDE = "population_wide"
COUNTRY_REGISTRY = "country_registry"
AREA_GROUPS = "area_groups"
BALANCE_DELIVERIES = "balance_deliveries"
MEMBER_CONSUMPTION = "member_consumption"
TOWNS = "towns"
CAFES = "cafes"

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    COFFEE_BALANCE: T.StructType(
        [
            T.StructField("commodity_code", _S),
            T.StructField("commodity_description", _S),
            T.StructField("country_code", _S),
            T.StructField("country_name", _S),
            T.StructField("market_year", _S),
            T.StructField("calendar_year", _L),
            T.StructField("month", _L),
            T.StructField("attribute_id", _L),
            T.StructField("attribute_description", _S),
            T.StructField("unit_id", _L),
            T.StructField("unit_description", _S),
            T.StructField("value", _S),
        ]
    ),
    CODE_CROSSWALK: T.StructType(
        [
            T.StructField("usda_code", _S),
            T.StructField("usda_name", _S),
            T.StructField("iso3", _S),
            T.StructField("note", _S),
        ]
    ),
    POPULATION_WIDE: T.StructType(
        [
            T.StructField("country_name", _S),
            T.StructField("country_code", _S),
            T.StructField("indicator_name", _S),
            T.StructField("indicator_code", _S),
        ]
    ),
    COUNTRY_REGISTRY: T.StructType(
        [
            T.StructField("iso2_code", _S),
            T.StructField("iso3_code", _S),
            T.StructField("onu_code", _S),
            T.StructField("is_ilo_member", _S),
            T.StructField("is_receiving_quest", _S),
            T.StructField("label_en", _S),
            T.StructField("label_fr", _S),
            T.StructField("label_sp", _S),
            T.StructField("geo_point_2d", _S),
        ]
    ),
    AREA_GROUPS: T.StructType(
        [
            T.StructField("area_code", _S),
            T.StructField("group_type", _S),
            T.StructField("group_code", _S),
        ]
    ),
}

SCHEMAS[BALANCE_DELIVERIES] = T.StructType([T.StructField("arrival_no", _L), T.StructField("delivery_id", _S), *SCHEMAS[COFFEE_BALANCE]])
SCHEMAS[MEMBER_CONSUMPTION] = T.StructType([T.StructField("area_code", _S), T.StructField("year", _L), T.StructField("consumption_t", _D)])
SCHEMAS[TOWNS] = T.StructType([T.StructField("town_id", _L), T.StructField("area_code", _S), T.StructField("town_name", _S),
                               T.StructField("lat", _D), T.StructField("lon", _D), T.StructField("population", _L)])
SCHEMAS[CAFES] = T.StructType([T.StructField("cafe_id", _L), T.StructField("lat", _D), T.StructField("lon", _D)])

# Columns that carry the input order of a row: file, then position in the file.
INPUT_FILE = "_input_file"
INPUT_ROW = "_input_row"


def table_path(base: str, name: str) -> str:
    """Location of a raw table under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def year_columns(names: list[str]) -> list[str]:
    """Names made of ``y`` and four digits, in order: the years of the wide population sheet."""
    return sorted(c for c in names if len(c) == 5 and c[0] == "y" and c[1:].isdigit())


def read_raw(spark: SparkSession, base: str, name: str, with_input_order: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    The population sheet also has a text column for every year that any of
    its files has.

    ``with_input_order`` adds ``_input_file`` and ``_input_row`` from the
    Parquet file metadata, so "first row in input order" can be decided
    without a single-partition sort.
    """
    path, schema = table_path(base, name), SCHEMAS[name]
    if name == POPULATION_WIDE:
        years = year_columns(spark.read.option("mergeSchema", "true").parquet(path).columns)
        schema = T.StructType([*schema.fields, *(T.StructField(y, _S) for y in years)])
    df = spark.read.schema(schema).parquet(path)
    if with_input_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(INPUT_FILE),
            F.col("_metadata.row_index").alias(INPUT_ROW),
        )
    return df


class RawSources:
    """The four raw sources of one warehouse build and the list of area groups, read lazily from a folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @property
    def coffee_balance(self) -> DataFrame:
        return read_raw(self.spark, self.base, COFFEE_BALANCE)

    @property
    def code_crosswalk(self) -> DataFrame:
        return read_raw(self.spark, self.base, CODE_CROSSWALK)

    @property
    def population_wide(self) -> DataFrame:
        return read_raw(self.spark, self.base, POPULATION_WIDE)

    @property
    def country_registry(self) -> DataFrame:
        return read_raw(self.spark, self.base, COUNTRY_REGISTRY, with_input_order=True)

    @property
    def area_groups(self) -> DataFrame:
        return read_raw(self.spark, self.base, AREA_GROUPS)
