"""Warehouse jobs: stage the sources, load staging, rebuild core and analytics, snapshots.

The build writes 13 tables in dependency order. Every table is written as a
new version and read back before the next step uses it, so each step starts
from files (short lineage, nothing recomputed) and a stopped build never
leaves a partial table: a rerun writes fresh versions and re-points every
table. Primary keys are checked on the freshly written version, before the
catalog table is pointed at it, and the crosswalk key before the coffee fact
is built.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import analytics, core, quality, staging
from roastery.session import cut_lineage
from roastery.sources.sinks import SavedTables, Warehouse, jdbc_scan, jdbc_sink
from roastery.sources.tables import RawSources

_LOG = logging.getLogger(__name__)

# Staged copies: table name in the staging layer -> Parquet folder name.
STAGED_SETS = (
    ("coffee", "stage_coffee"),
    ("population", "stage_population"),
    ("country_codes", "stage_country_codes"),
    ("coffee_crosswalk", "stage_crosswalk"),
)

# Report rows counting warehouse tables, in report order: check name -> (layer, table).
REPORT_COUNTS = (
    ("staging.coffee rows", ("staging", "coffee")),
    ("staging.population rows", ("staging", "population")),
    ("staging.country_codes rows", ("staging", "country_codes")),
    ("staging.coffee_crosswalk rows", ("staging", "coffee_crosswalk")),
    ("core.dim_country rows", ("core", "dim_country")),
    ("core.fact_coffee rows", ("core", "fact_coffee")),
    ("core.fact_population rows", ("core", "fact_population")),
    ("analytics.consumption_per_capita rows", ("analytics", "consumption_per_capita")),
    ("analytics.market_score rows", ("analytics", "market_score")),
)

# Every warehouse table, in build order.
WAREHOUSE_TABLES = (
    ("staging", "coffee"),
    ("staging", "population"),
    ("staging", "country_codes"),
    ("staging", "coffee_crosswalk"),
    ("core", "dim_country"),
    ("core", "fact_coffee"),
    ("core", "fact_population"),
    ("analytics", "consumption_per_capita"),
    ("analytics", "global_trend"),
    ("analytics", "market_growth"),
    ("analytics", "market_score"),
    ("analytics", "unmatched_codes"),
    ("analytics", "validation_report"),
)


class NoScoredMarkets(RuntimeError):
    """Raised after scoring when no market was scored."""


def stage_all(raw: RawSources) -> dict[str, DataFrame]:
    """The four staged DataFrames, keyed by their stage_* name."""
    return {
        "stage_coffee": staging.stage_coffee(raw.coffee_balance),
        "stage_population": staging.stage_population(raw.population_wide),
        "stage_country_codes": staging.stage_country_codes(raw.country_registry),
        "stage_crosswalk": staging.stage_crosswalk(raw.code_crosswalk),
    }


def table_counts(spark: SparkSession, named: list[tuple[str, DataFrame]], name_col: str = "table_name") -> DataFrame:
    """(name, row_count) rows, one per table, from one-row count aggregates stacked together."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count") for n, df in named
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")


def stage_sources(raw: RawSources, staged_root: str) -> tuple[DataFrame, DataFrame]:
    """Clean the four sources, save their staged copies under ``staged_root``, report unmatched codes.

    Returns ``(counts, unmatched_by_reason)``: one row per staged table with
    its row count, and the audit of unmatched codes by reason. The four copies
    replace earlier ones together. No catalog or database is touched.
    """
    copies = SavedTables(raw.spark, staged_root)
    counts = copies.save(stage_all(raw))
    staged = copies.read(*counts)
    reasons = quality.unmatched_by_reason(staged["stage_coffee"], staged["stage_population"], staged["stage_crosswalk"],
                                          core.dim_country(staged["stage_country_codes"]))
    copies.save({"unmatched_by_reason": reasons})
    reasons = copies.read("unmatched_by_reason")["unmatched_by_reason"]
    log_unmatched(reasons)
    return _counts(raw.spark, {f"staging.{name}": counts[src] for name, src in STAGED_SETS}), reasons


def log_unmatched(reasons: DataFrame) -> None:
    """Log every unmatched code with its reason, read from the saved audit one partition at a time."""
    for row in reasons.select("reason", "code").orderBy("reason", "code").toLocalIterator():
        _LOG.warning("unmatched (%s): %s", row["reason"], row["code"])


def load_staging(raw: RawSources, staged_root: str, wh: Warehouse) -> DataFrame:
    """Load the staged copies into the staging layer, rebuilding all four only when the set is incomplete.

    There is no freshness check: a complete saved set is reused as it is.
    Returns (table_name, row_count) of the four staging tables as read.
    """
    copies, names = SavedTables(raw.spark, staged_root), [src for _, src in STAGED_SETS]
    staged = copies.read(*names)
    if staged is None:
        stage_sources(raw, staged_root)
        staged = copies.read(*names)
    for name, src in STAGED_SETS:
        wh.replace(staged[src], "staging", name)
    return _counts(raw.spark, {f"staging.{name}": wh.measured["staging", name]["rows"] for name, _ in STAGED_SETS})


@dataclass
class BuildResult:
    tables: dict[tuple[str, str], DataFrame]
    report: DataFrame


def rebuild_core_and_analytics(wh: Warehouse, steps: int | None = None,
                               staged: dict[str, DataFrame] | None = None) -> BuildResult:
    """Rebuild core and analytics from the staging tables, in dependency order.

    Each table is replaced and read back before later steps use it. The
    crosswalk key is checked before the coffee fact, and each core table's key
    on its written version before the table is replaced; the build stops
    after scoring when no market is scored. ``steps`` stops after that many
    written tables (as a stopped run would).
    """
    s = staged or {
        "stage_coffee": wh.read("staging", "coffee"),
        "stage_population": wh.read("staging", "population"),
        "stage_country_codes": wh.read("staging", "country_codes"),
        "stage_crosswalk": wh.read("staging", "coffee_crosswalk"),
    }
    out: dict[tuple[str, str], DataFrame] = {}
    budget = [steps if steps is not None else 1 << 30]

    def write(df: DataFrame, layer: str, name: str, key: list[str] | None = None, **measures: Column) -> DataFrame | None:
        if budget[0] <= 0:
            return None
        budget[0] -= 1
        out[(layer, name)] = wh.replace(df, layer, name, key=key, **measures)
        return out[(layer, name)]

    dim = write(core.dim_country(s["stage_country_codes"]), "core", "dim_country", key=["country_id"])
    if dim is None:
        return BuildResult(out, None)

    core.require_empty(core.crosswalk_code_violations(s["stage_crosswalk"]), "staging.coffee_crosswalk")
    by_code = cut_lineage(core.coffee_by_code(s["stage_coffee"]))  # the only pass over the staged balance
    fact = core.fold_to_countries(by_code, s["stage_crosswalk"], dim).select(*core.FACT_COFFEE_COLUMNS)
    fc = write(fact, "core", "fact_coffee", key=["country_id", "year"])
    if fc is None:
        return BuildResult(out, None)

    fp = write(core.fact_population(s["stage_population"], dim), "core", "fact_population",
               key=["country_id", "year"])
    if fp is None:
        return BuildResult(out, None)

    panel = write(analytics.consumption_per_capita(fc, fp, dim), "analytics", "consumption_per_capita",
                  latest=F.max(F.when(F.col("is_latest_year"), F.col("year"))))
    if panel is None:
        return BuildResult(out, None)
    if write(analytics.global_trend(panel), "analytics", "global_trend") is None:
        return BuildResult(out, None)
    growth = write(analytics.market_growth(panel), "analytics", "market_growth")
    if growth is None:
        return BuildResult(out, None)
    score = write(analytics.market_score(panel, growth), "analytics", "market_score")
    if score is None:
        return BuildResult(out, None)
    if not wh.measured["analytics", "market_score"]["rows"]:
        raise NoScoredMarkets("no market was scored")
    unmatched = write(
        quality.unmatched_codes(by_code, s["stage_population"], s["stage_crosswalk"], dim), "analytics", "unmatched_codes",
        **{source: F.count_if(F.col("source") == source) for source in quality.UNMATCHED_SOURCES},
    )
    if unmatched is None:
        return BuildResult(out, None)

    measured = wh.measured
    values = {check: measured[table]["rows"] if table in measured else wh.read(*table).count() for check, table in REPORT_COUNTS}
    values["latest data year"] = measured["analytics", "consumption_per_capita"]["latest"]
    values |= {f"unmatched {source} codes": measured["analytics", "unmatched_codes"][source] for source in quality.UNMATCHED_SOURCES}
    rows = [(check, None if value is None else str(value)) for check, value in values.items()]
    report = write(wh.spark.createDataFrame(rows, "check_name string, value string"), "analytics", "validation_report")
    return BuildResult(out, report)


def build_warehouse(raw: RawSources, wh: Warehouse, steps: int | None = None) -> BuildResult:
    """Full refresh from the raw sources to all 13 tables; returns the tables and the validation report.

    ``steps`` stops after that many written tables, as a stopped run would.
    """
    staged = stage_all(raw)
    written: dict[str, DataFrame] = {}
    budget = steps if steps is not None else 1 << 30
    for layer_name, src in STAGED_SETS:
        if budget <= 0:
            return BuildResult({}, None)
        written[src] = wh.replace(staged[src], "staging", layer_name)
        budget -= 1
    return rebuild_core_and_analytics(wh, None if steps is None else budget, staged=written)


# Tables whose changes a refresh reports, with their keys.
REPORTED_CHANGES = (
    ("core", "dim_country", ["country_id"]),
    ("core", "fact_coffee", ["country_id", "year"]),
    ("core", "fact_population", ["country_id", "year"]),
    ("analytics", "consumption_per_capita", ["country_id", "year"]),
    ("analytics", "global_trend", ["year"]),
    ("analytics", "market_growth", ["country_id"]),
    ("analytics", "market_score", ["country_id"]),
)


def _differs(column: str, kind: str, tolerance: float) -> Column:
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    if kind != "double":
        return ~old.eqNullSafe(new)
    apart = F.abs(old - new) > F.greatest(F.abs(old), F.abs(new)) * tolerance
    return ~old.eqNullSafe(new) & F.coalesce(apart, F.lit(True))


def table_changes(old: DataFrame, new: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """One row counting the keys inserted, deleted, updated and unchanged between two versions of a table.

    NULL equals NULL; doubles are equal within ``tolerance`` of the larger, since sums depend on the order of rows.
    """
    rest = [(c, kind) for c, kind in new.dtypes if c not in keys]
    old, new = (df.select(*keys, F.struct(*(c for c, _ in rest)).alias(side)) for df, side in ((old, "old"), (new, "new")))
    changed = reduce(or_, (_differs(c, kind, tolerance) for c, kind in rest))
    state = (
        F.when(F.col("old").isNull(), F.lit("inserted")).when(F.col("new").isNull(), F.lit("deleted"))
        .when(changed, F.lit("updated")).otherwise(F.lit("unchanged"))
    )
    states = old.join(new, keys, "full_outer").select(state.alias("state"))
    return states.agg(*(F.count_if(F.col("state") == s).alias(f"n_{s}") for s in ("inserted", "deleted", "updated", "unchanged")))


def refresh_warehouse(raw: RawSources, wh: Warehouse) -> DataFrame:
    """Bring an existing warehouse up to date with a new full delivery and count what changed in each table.

    Revisions reach back to any year and a new population year moves the
    latest year, so all 13 tables are rebuilt; delivering the same data again
    reports no changes.
    """
    before = {name: wh.current_version(layer, name) for layer, name, _ in REPORTED_CHANGES}
    after = build_warehouse(raw, wh).tables
    changes = (
        table_changes(before[name], after[(layer, name)], keys).select(F.lit(name).alias("table_name"), "*")
        for layer, name, keys in REPORTED_CHANGES
    )
    return reduce(DataFrame.unionByName, changes)


def snapshot_export(wh: Warehouse, target: str) -> DataFrame:
    """Save every warehouse table as ``layer.table`` under ``target``, replacing an older snapshot; return names and row counts."""
    tables = {f"{layer}.{name}": wh.read(layer, name) for layer, name in WAREHOUSE_TABLES}
    return _counts(wh.spark, SavedTables(wh.spark, target).save(tables))


def snapshot_restore(spark: SparkSession, source: str, wh: Warehouse) -> DataFrame:
    """Recreate all 13 tables in ``wh`` from the latest snapshot under ``source``; return names and row counts.

    ``wh`` may belong to another application with a catalog of its own.
    """
    saved = SavedTables(spark, source).read(*(f"{layer}.{name}" for layer, name in WAREHOUSE_TABLES))
    if saved is None:
        raise ValueError(f"{source} has no complete snapshot")
    for layer, name in WAREHOUSE_TABLES:
        wh.replace(saved[f"{layer}.{name}"], layer, name)
    return _counts(spark, {f"{layer}.{name}": wh.measured[layer, name]["rows"] for layer, name in WAREHOUSE_TABLES})


# Tables the dashboard reads, published to the serving database.
PUBLISHED_TABLES = (
    ("analytics", "consumption_per_capita"),
    ("analytics", "global_trend"),
    ("analytics", "market_score"),
    ("analytics", "validation_report"),
)


def publish_to_database(wh: Warehouse, url: str, properties: dict[str, str] | None = None,
                        batch_size: int = 10_000) -> DataFrame:
    """Replace the dashboard's four tables in a relational database and report the rows read back.

    Each table is written over JDBC in batches of ``batch_size`` rows (one
    connection per partition, in parallel) under its own name, then read
    back; the result is (table_name, row_count) per table.
    """
    spark = wh.spark
    published = []
    for layer, name in PUBLISHED_TABLES:
        jdbc_sink(wh.read(layer, name), url, name, properties, batch_size)
        published.append((name, jdbc_scan(spark, url, name, properties)))
    return table_counts(spark, published)
