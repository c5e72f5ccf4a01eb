"""Keep the coffee fact current while deliveries stream in, some again and some out of order.

Every micro-batch adds its sums per version of a delivery to a table of changes.
The fact is then the first load plus the latest version of each delivery, so a
replaced version's figures vanish whole and the order of arrival doesn't matter.
Only the years that deliveries report are added up and saved again; the first
load's other years are saved once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators.core import FACT_COFFEE_COLUMNS, MEASURE_COLUMNS
from roastery.operators.delivery_states import VERSION, delivered_facts
from roastery.sources.sinks import SavedTables, append_changes
from roastery.sources.tables import BALANCE_DELIVERIES, SCHEMAS


def read_delivery_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Deliveries as a stream of Parquet files appended below ``path`` (a folder or a glob)."""
    return spark.readStream.schema(SCHEMAS[BALANCE_DELIVERIES]).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def fact_with_deliveries(first: DataFrame, changes: DataFrame) -> DataFrame:
    """The first load's fact and the latest version of every delivery, added up.

    A batch that was written twice, whole or in part, counts once. A version
    of which no row reached a country still replaces earlier ones.
    """
    once = changes.dropDuplicates(["batch", *VERSION, "country_id", "year"])
    latest = once.groupBy("delivery_id").agg(F.max("arrival_no").alias("arrival_no"))
    counting = once.join(latest, VERSION).where("country_id is not null").select(*FACT_COFFEE_COLUMNS)
    return first.select(*FACT_COFFEE_COLUMNS).unionByName(counting).groupBy("country_id", "year").agg(*(F.sum(c).alias(c) for c in MEASURE_COLUMNS))


def stream_deliveries(stream: DataFrame, first: DataFrame, staged_xwalk: DataFrame, dim: DataFrame, root: str) -> DataFrame:
    """Apply all deliveries that have arrived and return the fact table, whose delivered years are saved anew after each micro-batch.

    ``first`` is the fact of the first load. Progress, changes and the table
    are kept below ``root``; run again to apply what has arrived since.
    """
    spark, tables = first.sparkSession, SavedTables(first.sparkSession, f"{root}/tables")
    if tables.read("first_load", "delivered_years") is None:
        kept = first.select(*FACT_COFFEE_COLUMNS)
        tables.save({"first_load": kept, "delivered_years": kept.limit(0)})
    loaded = tables.read("first_load")["first_load"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select(*VERSION).distinct()
        append_changes(delivered_facts(batch, staged_xwalk, dim).unionByName(versions, allowMissingColumns=True), f"{root}/changes", batch_id)
        changes = spark.read.option("basePath", f"{root}/changes").parquet(f"{root}/changes")
        years = changes.where("year is not null").select("year").distinct()
        facts = fact_with_deliveries(loaded.join(F.broadcast(years), "year", "left_semi"), changes)
        # A row without a country marks a year as delivered, even when none of its figures is left.
        tables.save({"delivered_years": facts.unionByName(years, allowMissingColumns=True)})

    query = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{root}/checkpoint").foreachBatch(apply).start()
    query.awaitTermination()
    return read_fact(tables)


def read_fact(tables: SavedTables) -> DataFrame:
    """The fact as last saved: the years that deliveries report, and the first load's rows of all others."""
    saved = tables.read("first_load", "delivered_years")
    delivered = saved["delivered_years"]
    years = delivered.where("country_id is null").select("year")
    others = saved["first_load"].join(F.broadcast(years), "year", "left_anti")
    return others.unionByName(delivered.where("country_id is not null")).select(*FACT_COFFEE_COLUMNS)
