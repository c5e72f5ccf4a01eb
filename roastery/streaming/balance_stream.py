"""Structured Streaming jobs over an appended commodity balance.

The balance arrives as Parquet files appended to a folder. Each job reads
it with ``readStream`` and a declared schema, keeps its progress in a
checkpoint folder and can be stopped and started again at any point:

* :func:`stream_stage_coffee` appends staged rows and quarantined rows through
  the file sink, whose commit log makes each micro-batch land exactly once.
* :func:`stream_fact_coffee` and :func:`stream_revision_conflicts` keep a
  streaming aggregate (state for every key, no watermark, so rows for any
  year are accepted however late) and append the changed keys' new rows; the
  latest row of a key counts, so a repeated batch changes nothing.
* :func:`stream_unmatched_coffee_codes` de-duplicates unmatched
  (code, name) pairs in state and appends each new pair once.

Every job runs with ``trigger(availableNow=True)``: it processes what has
arrived and stops; running it again picks up from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import core, staging
from roastery.sources.sinks import append_changes
from roastery.sources.tables import COFFEE_BALANCE, SCHEMAS

FACT_KEYS = ["country_id", "year"]
CELL_KEYS = ["usda_code", "year", "attribute"]


def read_balance_stream(spark: SparkSession, folder: str, pattern: str = f"{COFFEE_BALANCE}*.parquet",
                        files_per_batch: int | None = None) -> DataFrame:
    """The balance as a stream of Parquet files appended to ``folder``, with the declared raw schema.

    ``pattern`` selects the balance's files, or folders of part files, among
    others in the folder; a new part is picked up by the next micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[COFFEE_BALANCE])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stage_coffee(stream: DataFrame, staged_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Stage streamed balance rows into ``staged_path`` and rejected rows into ``quarantine_path``.

    Two file-sink queries share the source; each has its own checkpoint, so
    either can be restarted without loss or duplication.
    """
    _run(
        staging.stage_coffee(stream).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/staged").option("path", staged_path)
        .outputMode("append")
    )
    _run(
        staging.coffee_rejected_rows(stream).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine").option("path", quarantine_path)
        .outputMode("append")
    )


def stream_fact_coffee(stream: DataFrame, staged_xwalk: DataFrame, dim: DataFrame, table_path: str,
                       checkpoint: str) -> None:
    """Keep the coffee fact at ``table_path`` current as balance rows stream in.

    Streamed rows are staged, resolved to countries through a static code
    map and summed per (country_id, year) in state. Each micro-batch emits
    the changed country-years with their new totals.
    """
    codes = core.code_to_country(staged_xwalk, dim)
    reached = staging.stage_coffee(stream).join(codes, "usda_code")
    totals = reached.groupBy(*FACT_KEYS).agg(
        *[F.sum(F.when(F.col("attribute") == a, F.col("value_kg"))).alias(c) for a, c in core.MEASURES]
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, table_path, batch_id)

    _run(
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    )


def stream_revision_conflicts(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep, per reported figure seen twice or more, its row count, distinct values and range.

    State holds every cell seen so far, so a revision is flagged however long
    after the first report it arrives. Distinct values are kept as a set per
    cell (a figure has a handful of revisions).
    """
    cells = staging.stage_coffee(stream).groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("value_kg")).cast("bigint").alias("n_values"),
        F.min("value_kg").alias("min_value_kg"),
        F.max("value_kg").alias("max_value_kg"),
    ).where(F.col("n_rows") >= 2)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, table_path, batch_id)

    _run(cells.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert))


def stream_unmatched_coffee_codes(stream: DataFrame, staged_xwalk: DataFrame, dim: DataFrame, out_path: str,
                                  checkpoint: str) -> None:
    """Append each new (code, source_name) of streamed rows that reach no country, once."""
    codes = core.code_to_country(staged_xwalk, dim).select("usda_code")
    pairs = (
        staging.stage_coffee(stream)
        .join(codes, "usda_code", "left_anti")
        .select(F.col("usda_code").alias("code"), F.col("usda_name").alias("source_name"))
        .dropDuplicates(["code", "source_name"])
    )
    _run(
        pairs.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", out_path)
    )
