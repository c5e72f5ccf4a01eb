"""Sinks: Parquet copies, catalog tables in layers, JDBC tables and warehouse snapshots.

Replacing a table writes a fresh version folder and only then points the
catalog table at it (in one ``ALTER TABLE ... SET LOCATION`` when the table
exists). A write that dies half-way therefore leaves an
unreferenced folder behind, never a partial or doubled table, and a rerun
simply writes a newer version. Tables read back from storage also cut the
lineage of long plans, so later steps start from files, not from the whole
upstream computation.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roastery.operators.core import check_primary_key, require_empty


def write_measured(df: DataFrame, path: str, **measures: Column) -> tuple[DataFrame, dict]:
    """Write ``df`` as Parquet to the new folder ``path``; return it as read back and what was measured meanwhile.

    ``rows`` is always counted; ``measures`` are further aggregates. Nothing is read again for them.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *(c.alias(name) for name, c in measures.items())).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get


class SavedTables:
    """Named tables under one folder that are replaced by saving them again.

    Tables saved together take effect together, when one file that lists them
    with their row counts appears in ``finished``. Whatever a stopped run left
    behind, that file's leftovers included, is never read. Older versions stay.
    """

    LOG = "version string, table_name string, row_count long"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def save(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write new versions of ``tables`` and return their row counts."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        counts = {name: write_measured(df, f"{self.root}/{name}/{version}")[1]["rows"] for name, df in tables.items()}
        log = self.spark.createDataFrame([(version, name, n) for name, n in counts.items()], self.LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/finished")
        return counts

    def read(self, *names: str) -> dict[str, DataFrame] | None:
        """The latest versions of the named tables; None if one was never finished or has lost or gained rows."""
        newest = F.max(F.struct("version", "row_count")).alias("newest")
        try:
            log = self.spark.read.schema(self.LOG).parquet(f"{self.root}/finished")
            latest = log.where(F.col("table_name").isin(*names)).groupBy("table_name").agg(newest).collect()
            found = {r.table_name: self.spark.read.parquet(f"{self.root}/{r.table_name}/{r.newest.version}") for r in latest}
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None
        whole = len(found) == len(names) and all(found[r.table_name].count() == r.newest.row_count for r in latest)
        return {name: found[name] for name in names} if whole else None


def append_changes(changes: DataFrame, table_path: str, batch_id: int) -> None:
    """Add the current rows of changed keys to a table of changes, as batch ``batch_id``.

    Nothing is rewritten or deleted. A batch that is written again after a
    stop, whole or in part, adds rows equal to those it has, which
    :func:`read_newest` reads as one.
    """
    changes.write.mode("append").parquet(f"{table_path.rstrip('/')}/batch={batch_id:012d}")


def read_newest(spark: SparkSession, table_path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The row of the latest batch for every key of a table written by :func:`append_changes`."""
    rest = [c for c in columns if c not in keys]
    newest = F.max(F.struct(F.col("batch").cast("bigint").alias("batch"), *rest)).alias("_newest")
    rows = spark.read.option("basePath", table_path).parquet(table_path).groupBy(*keys).agg(newest)
    return rows.select(*(F.col(c) if c in keys else F.col(f"_newest.{c}") for c in columns))


def _same_columns(a, b) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


class Warehouse:
    """Layered catalog tables (``staging``, ``core``, ``analytics``) stored under one root path.

    ``prefix`` is prepended to the layer names, so a second warehouse (for
    example a restored snapshot) can live beside the first in one catalog.
    """

    LAYERS = ("staging", "core", "analytics")

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._created: set[str] = set()
        #: What was measured while each table was last written here: its ``rows`` and more.
        self.measured: dict[tuple[str, str], dict] = {}

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's namespace when it does not exist yet."""
        if layer in self._created:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}`")
        self._created.add(layer)

    def table_name(self, layer: str, name: str) -> str:
        return f"`{self.namespace(layer)}`.`{name}`"

    def replace(self, df: DataFrame, layer: str, name: str, key: list[str] | None = None, **measures: Column) -> DataFrame:
        """Write ``df`` as a new version of ``layer.name`` and point the catalog table at it.

        With ``key``, the new version is checked for NULL or repeated keys
        before the table is pointed at it; a violation raises
        :class:`KeyViolation` and the table keeps its previous version. The
        check reads the written files, so the upstream plan runs only once.
        ``measures`` are aggregates taken while writing, kept in ``measured``.
        Returns the table as read back from the new version.
        """
        self.ensure_layer(layer)
        path = f"{self.root}/{layer}/{name}/v-{uuid.uuid4().hex}"
        schema = df.schema
        written, self.measured[layer, name] = write_measured(df, path, **measures)
        if key:
            require_empty(check_primary_key(written, key), f"{layer}.{name}")
        qualified = self.table_name(layer, name)
        plain = f"{self.namespace(layer)}.{name}"
        if self.spark.catalog.tableExists(plain) and _same_columns(self.spark.table(plain).schema, schema):
            # One catalog operation: readers see the old version or the new one, never no table.
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(plain)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            self.spark.catalog.createTable(plain, path=path, source="parquet", schema=schema)
        return written

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, name))

    def current_version(self, layer: str, name: str) -> DataFrame:
        """The table as it is now; keeps reading this version when the table is replaced."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(layer, name)}")
        location = described.where("col_name = 'Location'").first()["data_type"]
        return self.spark.read.schema(self.read(layer, name).schema).parquet(location)

    def tables(self) -> list[tuple[str, str]]:
        """(layer, table) of every table currently registered in this warehouse's layers."""
        out = []
        for layer in self.LAYERS:
            ns = self.namespace(layer)
            if not self.spark.catalog.databaseExists(ns):
                continue
            for t in self.spark.catalog.listTables(ns):
                out.append((layer, t.name))
        return out


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              batch_size: int = 10_000) -> None:
    """Replace a database table with ``df``, inserting in batches of ``batch_size`` rows.

    Executors write their partitions in parallel; the driver only issues the
    DDL. ``properties`` carries user, password and driver class.
    """
    (
        df.write.mode("overwrite")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a whole database table, optionally split on a numeric column into parallel reads."""
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
