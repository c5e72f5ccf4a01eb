"""Named warehouse queries: each is a function of (spark, source folder) returning a DataFrame.

The source folder holds the four raw tables as Parquet. Queries whose job
is to replace a table (a staged copy, a core or analytics table) write it
to a new folder under the session's shared folder (see
:func:`roastery.session.run_folder`) and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import (
    analytics, core, delivery_states, evidence, growth_checks, quality, regions, reporting, second_source, segments, sites, staging, suggestions,
)
from roastery.plans import warehouse as wh_jobs
from roastery.plans.tables import TableGraph
from roastery.session import cut_lineage, run_folder, source_folder, store_rows
from roastery.sources.sinks import SavedTables, Warehouse, append_changes, read_newest
from roastery.sources.tables import BALANCE_DELIVERIES, CAFES, MEMBER_CONSUMPTION, TOWNS, RawSources, read_raw
from roastery.streaming import balance_stream


def _graph(spark: SparkSession, sf_dir: str) -> TableGraph:
    return TableGraph(RawSources(spark, sf_dir))


def _warehouse(spark: SparkSession, label: str, prefix: str = "") -> Warehouse:
    return Warehouse(spark, run_folder(spark, label), prefix=prefix)


def _replace(spark: SparkSession, df: DataFrame, layer: str, name: str, key: list[str] | None = None) -> DataFrame:
    return _warehouse(spark, name).replace(df, layer, name, key=key)


def _save(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Replace a source's staged copy in the set that :func:`load_staging` reads."""
    copies = SavedTables(spark, source_folder(spark, "staged", sf_dir))
    copies.save({name: getattr(_graph(spark, sf_dir), name)})
    return copies.read(name)[name]


# staging
def stage_coffee(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged coffee rows, saved as Parquet."""
    return _save(spark, sf_dir, "stage_coffee")


def stage_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalised crosswalk, saved as Parquet."""
    return _save(spark, sf_dir, "stage_crosswalk")


def stage_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long population rows, saved as Parquet."""
    return _save(spark, sf_dir, "stage_population")


def stage_country_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry with one row per ISO3, saved as Parquet."""
    return _save(spark, sf_dir, "stage_country_codes")


def coffee_rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine of balance rows that staging drops or nulls, written as a table."""
    raw = RawSources(spark, sf_dir)
    return _replace(spark, staging.coffee_rejected_rows(raw.coffee_balance), "staging", "coffee_quarantine")


def population_rejected_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine of population cells without a readable number, written as a table."""
    raw = RawSources(spark, sf_dir)
    return _replace(spark, staging.population_rejected_cells(raw.population_wide), "staging", "population_quarantine")


def country_registry_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry rows staging discards, with the reason."""
    return staging.country_registry_rejects(RawSources(spark, sf_dir).country_registry)


def attribute_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts per raw attribute text and whether staging keeps it."""
    return staging.attribute_profile(RawSources(spark, sf_dir).coffee_balance)


def crosswalk_code_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crosswalk codes that are NULL, empty or repeated after normalising."""
    return _graph(spark, sf_dir).crosswalk_code_violations


# core
def dim_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Country dimension, replaced in the core layer after its key check."""
    return _replace(spark, _graph(spark, sf_dir).dim_country, "core", "dim_country", key=["country_id"])


def fact_coffee(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coffee fact, replaced in the core layer after the crosswalk and key checks."""
    g = _graph(spark, sf_dir)
    core.require_empty(g.crosswalk_code_violations, "staging.coffee_crosswalk")
    return _replace(spark, g.fact_coffee, "core", "fact_coffee", key=["country_id", "year"])


def fact_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Population fact, replaced in the core layer after its key check."""
    return _replace(spark, _graph(spark, sf_dir).fact_population, "core", "fact_population",
                    key=["country_id", "year"])


def core_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Key violations of the three core tables."""
    return _graph(spark, sf_dir).core_key_violations


def fact_coffee_latest_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coffee fact counting only the latest release of each figure."""
    g = _graph(spark, sf_dir)
    return core.fact_coffee_latest_release(g.stage_coffee_with_release, g.stage_crosswalk, g.dim_country)


def incremental_fact_coffee_merge(spark: SparkSession, sf_dir: str, split_year: int = 2015) -> DataFrame:
    """Build the coffee fact from releases before ``split_year``, then merge the later releases in.

    The staged store is partitioned by market year and batch, so the merge
    reads only the years that the increment touches. It recomputes the touched
    country-years and adds them to the fact's changes; merging again changes
    nothing. The final table equals a full build.
    """
    g, root = _graph(spark, sf_dir), run_folder(spark, "incremental")
    staged = g.stage_coffee_with_release.withColumn("batch", F.when(F.col("calendar_year") < split_year, 0).otherwise(1))
    staged.hint("rebalance", "year").write.partitionBy("year", "batch").parquet(f"{root}/staged_store")
    stored, fact_path = spark.read.schema(staged.schema).parquet(f"{root}/staged_store"), f"{root}/fact_coffee"
    append_changes(core.fact_coffee(stored.where("batch = 0"), g.stage_crosswalk, g.dim_country), fact_path, 0)
    append_changes(core.recompute_touched(stored, stored.where("batch = 1"), g.stage_crosswalk, g.dim_country), fact_path, 1)
    return read_newest(spark, fact_path, ["country_id", "year"], list(core.FACT_COFFEE_COLUMNS))


# analytics
def consumption_per_capita(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-capita panel, replaced in the analytics layer."""
    return _replace(spark, _graph(spark, sf_dir).consumption_per_capita, "analytics", "consumption_per_capita")


def global_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """World trend, replaced in the analytics layer."""
    return _replace(spark, _graph(spark, sf_dir).global_trend, "analytics", "global_trend")


def market_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest-year growth per market, replaced in the analytics layer."""
    return _replace(spark, _graph(spark, sf_dir).market_growth, "analytics", "market_growth")


def market_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Market score and rank, replaced in the analytics layer."""
    return _replace(spark, _graph(spark, sf_dir).market_score, "analytics", "market_score")


def latest_data_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest year with consumption in the panel."""
    return _graph(spark, sf_dir).latest_data_year


def market_growth_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Growth for every country and year."""
    return _graph(spark, sf_dir).market_growth_history


def market_score_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Market score and rank within every year."""
    g = _graph(spark, sf_dir)
    return analytics.market_score_history(g.consumption_per_capita, g.market_growth_history)


def market_score_weight_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Composite and rank under six size/growth weightings."""
    g = _graph(spark, sf_dir)
    return analytics.market_score_weight_grid(g.consumption_per_capita, g.market_growth)


def per_capita_quantiles_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, median, 90th percentile and maximum of per-capita demand per year."""
    return growth_checks.per_capita_quantiles(_graph(spark, sf_dir).consumption_per_capita)


def approx_per_capita_quantiles_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of per-capita demand per year."""
    return growth_checks.approx_per_capita_quantiles(_graph(spark, sf_dir).consumption_per_capita)


def market_growth_calendar_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest-year growth against exact calendar years, compared with row-based growth."""
    g = _graph(spark, sf_dir)
    return growth_checks.calendar_year_growth(g.consumption_per_capita, g.market_growth)


def consumption_trend_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Next-year consumption from a straight-line fit of the last ten years."""
    g = _graph(spark, sf_dir)
    return growth_checks.trend_forecast(g.consumption_per_capita, g.market_growth)


def rank_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank change of each market between the previous and the latest year."""
    g = _graph(spark, sf_dir)
    hist = analytics.market_score_history(g.consumption_per_capita, g.market_growth_history, last_years=2)
    return segments.rank_movers(hist)


def approx_market_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size and growth scores of the latest-year candidates from a quantile sketch."""
    g = _graph(spark, sf_dir)
    cand = analytics.market_candidates(g.consumption_per_capita).join(
        g.market_growth.select("country_id", "cagr_5y_pct"), "country_id", "left"
    )
    return segments.approx_scores(cand)


def market_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest-year markets grouped by maturity and momentum."""
    g = _graph(spark, sf_dir)
    return segments.market_segments(g.market_score)


# data quality
def unmatched_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes reaching no country, replaced in the analytics layer."""
    return _replace(spark, _graph(spark, sf_dir).unmatched_codes, "analytics", "unmatched_codes")


def unmatched_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unmatched codes by reason, with counts per reason."""
    g = _graph(spark, sf_dir)
    return quality.unmatched_by_reason(g.coffee_by_code, g.stage_population, g.stage_crosswalk, g.dim_country)


def approx_unmatched_code_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct unmatched codes per source from mergeable sketches."""
    g = _graph(spark, sf_dir)
    return segments.approx_distinct_codes(g.coffee_by_code, g.stage_population, g.stage_crosswalk, g.dim_country)


def crosswalk_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Countries several source codes fold into."""
    g = _graph(spark, sf_dir)
    return quality.crosswalk_folds(g.stage_crosswalk, g.dim_country)


def code_clash_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source codes equal to another country's ISO2."""
    g = _graph(spark, sf_dir)
    return quality.code_clash_audit(g.stage_crosswalk, g.dim_country)


def staged_kg_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged kg split into matched and unmatched kg per attribute."""
    g = TableGraph(RawSources(spark, sf_dir), store_shared=True)
    return quality.staged_kg_reconciliation(g.coffee_by_code, g.stage_crosswalk, g.dim_country, g.fact_coffee)


def coffee_without_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Country-years with consumption lost for lack of population."""
    g = _graph(spark, sf_dir)
    return quality.coffee_without_population(g.fact_coffee, g.fact_population)


def trend_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-year coverage of the world trend."""
    g = _graph(spark, sf_dir)
    return quality.trend_coverage(g.fact_coffee, g.fact_population)


def consumption_year_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing years inside each country's consumption series."""
    return quality.consumption_year_gaps(_graph(spark, sf_dir).consumption_per_capita)


def markets_missing_latest_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Countries that drop out of growth and scoring for lack of the latest year."""
    g = _graph(spark, sf_dir)
    return quality.markets_missing_latest_year(g.consumption_per_capita, g.dim_country)


def population_coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Countries whose population series has holes or stops early."""
    return quality.population_coverage_gaps(_graph(spark, sf_dir).fact_population)


def revision_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Figures reported more than once, with their spread."""
    return quality.revision_conflicts(_graph(spark, sf_dir).stage_coffee)


def release_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, cells and revised cells per release month."""
    return quality.release_activity(_graph(spark, sf_dir).stage_coffee_with_release)


def validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Twelve-row validation report, replaced in the analytics layer."""
    g = TableGraph(RawSources(spark, sf_dir), store_shared=True)
    counts = dict(
        zip(
            [c for c, _ in wh_jobs.REPORT_COUNTS],
            [(g.coffee_by_code, "staged_rows"), g.stage_population, g.stage_country_codes, g.stage_crosswalk,
             g.dim_country,
             g.fact_coffee, g.fact_population, g.consumption_per_capita, g.market_score],
        )
    )
    report = quality.validation_report(counts, g.consumption_per_capita, g.unmatched_codes)
    return _replace(spark, report, "analytics", "validation_report")


def scored_market_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of scored markets; fails when there are none."""
    counted = _graph(spark, sf_dir).market_score.agg(F.count(F.lit(1)).alias("scored_rows"))
    rows = counted.collect()
    if rows[0]["scored_rows"] == 0:
        raise wh_jobs.NoScoredMarkets("no market was scored")
    return spark.createDataFrame(rows, counted.schema)


# reporting
def headline_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dashboard headline row."""
    g = _graph(spark, sf_dir)
    return reporting.headline_kpis(g.consumption_per_capita, g.global_trend, g.market_score)


def consumption_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """World consumption series."""
    return reporting.consumption_by_year(_graph(spark, sf_dir).global_trend)


def yoy_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """World YoY series without gaps."""
    return reporting.yoy_by_year(_graph(spark, sf_dir).global_trend)


def latest_demand_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest-year demand per country for the map."""
    return reporting.latest_demand_map(_graph(spark, sf_dir).consumption_per_capita)


def market_ranking_top15(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fifteen best-ranked markets."""
    return reporting.market_ranking(_graph(spark, sf_dir).market_score, 15)


def recommended_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three markets to enter, from the raw tables through the whole warehouse logic."""
    return reporting.recommended_markets(_graph(spark, sf_dir).market_score, 3)


def fastest_growing_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten markets with the highest five-year growth."""
    return reporting.fastest_growing_markets(_graph(spark, sf_dir).market_growth, 10)


def most_mature_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten latest-year markets with the highest consumption per person."""
    return reporting.most_mature_markets(_graph(spark, sf_dir).consumption_per_capita, 10)


def country_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Country picker with the default flagged."""
    g = _graph(spark, sf_dir)
    return reporting.country_list(g.consumption_per_capita, g.market_score)


def country_drilldown(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """One country's history in long form (the picker's default when no name is given)."""
    g = _graph(spark, sf_dir)
    return reporting.country_drilldown(g.consumption_per_capita, name, g.market_score)


# warehouse jobs
def stage_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage and save the four sources; returns their row counts."""
    counts, _ = wh_jobs.stage_sources(RawSources(spark, sf_dir), source_folder(spark, "staged", sf_dir))
    return counts


def load_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load (or rebuild and load) the staged copies into the staging layer."""
    root = run_folder(spark, "warehouse")
    return wh_jobs.load_staging(RawSources(spark, sf_dir), source_folder(spark, "staged", sf_dir), Warehouse(spark, root))


def build_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full refresh of all 13 tables; returns the validation report."""
    return wh_jobs.build_warehouse(RawSources(spark, sf_dir), _warehouse(spark, "warehouse")).report


def rebuild_core_and_analytics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load staging, then rebuild core and analytics from the staging tables."""
    root = run_folder(spark, "warehouse")
    wh = Warehouse(spark, root)
    wh_jobs.load_staging(RawSources(spark, sf_dir), source_folder(spark, "staged", sf_dir), wh)
    return wh_jobs.rebuild_core_and_analytics(wh).report


def resume_build_after_stop(spark: SparkSession, sf_dir: str, stop_after: int = 7) -> DataFrame:
    """A build stopped after ``stop_after`` tables, then started again on the same warehouse."""
    raw = RawSources(spark, sf_dir)
    wh = _warehouse(spark, "warehouse")
    wh_jobs.build_warehouse(raw, wh, steps=stop_after)
    return wh_jobs.build_warehouse(raw, wh).report


def warehouse_snapshot_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the warehouse and export every table to a snapshot folder."""
    wh = _warehouse(spark, "warehouse")
    wh_jobs.build_warehouse(RawSources(spark, sf_dir), wh)
    return wh_jobs.snapshot_export(wh, source_folder(spark, "snapshot", sf_dir))


def warehouse_snapshot_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build, export, and restore the snapshot into a second set of layers."""
    wh = _warehouse(spark, "warehouse")
    wh_jobs.build_warehouse(RawSources(spark, sf_dir), wh)
    target = source_folder(spark, "snapshot", sf_dir)
    wh_jobs.snapshot_export(wh, target)
    restored = _warehouse(spark, "restored", prefix="restored_")
    return wh_jobs.snapshot_restore(spark, target, restored)


# streaming
def stream_stage_coffee(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the balance as a stream; returns the staged rows after all input is processed."""
    root = run_folder(spark, "stream-stage")
    stream = balance_stream.read_balance_stream(spark, sf_dir)
    balance_stream.stream_stage_coffee(stream, f"{root}/staged", f"{root}/quarantine", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/staged")


def stream_fact_coffee(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the coffee fact current from the streamed balance; returns the fact table."""
    root = run_folder(spark, "stream-fact")
    g = _graph(spark, sf_dir)
    stream = balance_stream.read_balance_stream(spark, sf_dir)
    balance_stream.stream_fact_coffee(stream, g.stage_crosswalk, g.dim_country, f"{root}/fact", f"{root}/checkpoint")
    return read_newest(spark, f"{root}/fact", balance_stream.FACT_KEYS, list(core.FACT_COFFEE_COLUMNS))


def stream_unmatched_coffee_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running list of unmatched (code, name) pairs from the streamed balance."""
    root = run_folder(spark, "stream-unmatched")
    g = _graph(spark, sf_dir)
    stream = balance_stream.read_balance_stream(spark, sf_dir)
    balance_stream.stream_unmatched_coffee_codes(
        stream, g.stage_crosswalk, g.dim_country, f"{root}/pairs", f"{root}/checkpoint"
    )
    return spark.read.parquet(f"{root}/pairs")


def stream_revision_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Figures reported more than once, kept current from the streamed balance."""
    root = run_folder(spark, "stream-conflicts")
    stream = balance_stream.read_balance_stream(spark, sf_dir)
    balance_stream.stream_revision_conflicts(stream, f"{root}/conflicts", f"{root}/checkpoint")
    return read_newest(
        spark, f"{root}/conflicts", balance_stream.CELL_KEYS,
        ["usda_code", "year", "attribute", "n_rows", "n_values", "min_value_kg", "max_value_kg"],
    )


def world_supply_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """World production, consumption, trade and surplus per year."""
    return segments.world_supply_balance(_graph(spark, sf_dir).fact_coffee)


def import_dependency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Self-sufficiency and net-import reliance of each scored market."""
    return segments.import_dependency(_graph(spark, sf_dir).market_score)


def regional_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consumption and kilograms per person of every region and income group, per year."""
    g, raw = _graph(spark, sf_dir), RawSources(spark, sf_dir)
    return regions.regional_demand(g.fact_coffee, g.stage_population, regions.group_members(raw.area_groups))


def recommendation_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each year's three recommended markets outgrew all scored markets over the next five years."""
    g = _graph(spark, sf_dir)
    scored = cut_lineage(analytics.market_score_history(g.consumption_per_capita, g.market_growth_history))
    return growth_checks.recommendation_backtest(scored, g.consumption_per_capita)


def crosswalk_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A country for each source code that the crosswalk does not resolve, found by name."""
    g, raw = _graph(spark, sf_dir), RawSources(spark, sf_dir)
    labels = staging.registry_labels(raw.country_registry)
    return suggestions.crosswalk_suggestions(g.stage_coffee, g.stage_crosswalk, g.dim_country, labels)


def crosswalk_suggestion_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank and consumption of every market with the present crosswalk and with all suggestions accepted."""
    g, raw = TableGraph(RawSources(spark, sf_dir), store_shared=True), RawSources(spark, sf_dir)
    suggested = suggestions.crosswalk_suggestions(g.coffee_by_code, g.stage_crosswalk, g.dim_country, staging.registry_labels(raw.country_registry))
    accepted = cut_lineage(suggestions.accepted_suggestions(suggested))
    after = g.replacing(stage_crosswalk=suggestions.corrected_crosswalk(g.stage_crosswalk, accepted), coffee_by_code=g.coffee_by_code,
                        dim_country=g.dim_country, fact_population=g.fact_population)
    return suggestions.suggestion_impact(g.market_score, after.market_score, accepted, g.dim_country)


def market_score_with_bloc_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Market score that includes countries which the balance reports only within a bloc."""
    g = _graph(spark, sf_dir)
    fact = cut_lineage(g.fact_coffee)
    members = cut_lineage(second_source.bloc_member_consumption(fact, g.dim_country, read_raw(spark, sf_dir, MEMBER_CONSUMPTION)))
    score = g.replacing(fact_coffee=second_source.with_bloc_members(fact, members)).market_score
    added = members.select("country_id").distinct().withColumn("added", F.lit(True))
    return score.join(added, "country_id", "left").select(
        "country_id", "country_name", "year", "domestic_consumption_kg", "per_capita_kg", "cagr_5y_pct", "size_score", "growth_score",
        "composite_score", "supply_position", "market_rank", F.coalesce("added", F.lit(False)).alias("from_second_source"))


def recommendation_evidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivered balance row behind the size and growth of the three recommended markets."""
    g, raw = _graph(spark, sf_dir), RawSources(spark, sf_dir)
    picked = reporting.recommended_markets(g.market_score, 3).select("country_id")
    years = evidence.growth_years(g.consumption_per_capita, g.market_growth).join(picked, "country_id", "left_semi")
    return evidence.consumption_evidence(raw.coffee_balance, g.stage_crosswalk, g.dim_country, cut_lineage(years))


def recommendations_by_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three recommended markets after each arrival of a balance delivery."""
    g, deliveries = _graph(spark, sf_dir), read_raw(spark, sf_dir, BALANCE_DELIVERIES)
    delivered = delivery_states.delivered_facts(deliveries, g.stage_crosswalk, g.dim_country)
    states = cut_lineage(delivery_states.version_states(deliveries))
    fact_c, fact_p = store_rows(g.fact_coffee, "fact-coffee"), store_rows(g.fact_population, "fact-population")
    return delivery_states.recommendations_by_delivery(fact_c, fact_p, g.dim_country, delivered, states)


def opening_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Towns of every scored market, ranked by residents per cafe once one more has opened."""
    return sites.opening_sites(_graph(spark, sf_dir).market_score, read_raw(spark, sf_dir, TOWNS), read_raw(spark, sf_dir, CAFES))
