"""Warehouse jobs, incremental merge, streaming restarts, CSV scans and plan shape."""

import json
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from roastery.operators import core, staging
from roastery.plans import queries
from roastery.plans import warehouse as jobs
from roastery.plans.tables import TableGraph
from roastery.session import run_folder
from roastery.sources.sinks import Warehouse, read_newest
from roastery.sources.tables import COFFEE_BALANCE, RawSources, read_raw
from roastery.streaming import balance_stream

from conftest import data_dir, rows_of


def _rows(df):
    return rows_of(df.collect())


def test_build_is_repeatable_and_resumes(spark):
    raw = RawSources(spark, data_dir("sf0.001"))
    first = Warehouse(spark, run_folder(spark, "wh-a"))
    report_a = _rows(jobs.build_warehouse(raw, first).report)
    tables_a = {t: _rows(first.read(*t)) for t in jobs.WAREHOUSE_TABLES}
    again = _rows(jobs.build_warehouse(raw, first).report)
    assert again == report_a
    assert {t: _rows(first.read(*t)) for t in jobs.WAREHOUSE_TABLES} == tables_a

    stopped = Warehouse(spark, run_folder(spark, "wh-b"))
    partial = jobs.build_warehouse(raw, stopped, steps=6)
    assert partial.report is None
    resumed = jobs.build_warehouse(raw, stopped)
    assert _rows(resumed.report) == report_a
    assert {t: _rows(stopped.read(*t)) for t in jobs.WAREHOUSE_TABLES} == tables_a
    assert len(report_a) == 12


def test_repeated_crosswalk_code_stops_the_build(spark, tmp_path):
    src = data_dir("sf0.001")
    folder = tmp_path / "raw"
    for name in ("coffee_balance", "population_wide", "country_registry"):
        read_raw(spark, src, name).write.parquet(str(folder / f"{name}.parquet"))
    xw = read_raw(spark, src, "code_crosswalk")
    # A second row with a padded, lower-case copy of an existing code: made up for the test.
    extra = xw.limit(1).withColumn("usda_code", F.concat(F.lit(" "), F.lower("usda_code")))
    xw.unionByName(extra).write.parquet(str(folder / "code_crosswalk.parquet"))
    raw = RawSources(spark, str(folder))
    assert TableGraph(raw).crosswalk_code_violations.count() == 1
    wh = Warehouse(spark, run_folder(spark, "wh-bad"))
    with pytest.raises(core.KeyViolation):
        jobs.build_warehouse(raw, wh)


def test_repeated_population_key_fails_before_the_table_is_replaced(spark):
    wh = Warehouse(spark, run_folder(spark, "wh-key"))
    good = spark.createDataFrame([("A", 2000, 1)], "country_id string, year long, population long")
    wh.replace(good, "core", "fact_population", key=["country_id", "year"])
    bad = spark.createDataFrame([("A", 2000, 1), ("A", 2000, 2)], "country_id string, year long, population long")
    with pytest.raises(core.KeyViolation):
        wh.replace(bad, "core", "fact_population", key=["country_id", "year"])
    assert _rows(wh.read("core", "fact_population")) == _rows(good)


def test_incremental_merge_equals_full_build(spark):
    folder = data_dir("sf0.001")
    assert _rows(queries.incremental_fact_coffee_merge(spark, folder)) == _rows(TableGraph(RawSources(spark, folder)).fact_coffee)


def test_merge_reads_only_the_years_it_touches(spark):
    g, store = TableGraph(RawSources(spark, data_dir("sf0.001"))), run_folder(spark, "by-year")
    g.stage_coffee.write.partitionBy("year").parquet(store)
    stored = spark.read.schema(g.stage_coffee.schema).parquet(store)
    again = core.recompute_touched(stored, stored.where("year in (2001, 2003)"), g.stage_crosswalk, g.dim_country)
    assert _rows(again) == _rows(g.fact_coffee.where("year in (2001, 2003)"))
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [year#" in plan and "IN (2001,2003)" in plan.replace(", ", ",") + plan


def test_streams_survive_restarts_over_many_files(spark):
    src = data_dir("sf0.001")
    inbox = tempfile.mkdtemp(prefix="roastery-inbox-")
    raw = read_raw(spark, src, COFFEE_BALANCE).repartition(4, "country_code", "market_year")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    root = run_folder(spark, "stream-test")
    g = TableGraph(RawSources(spark, src))
    for i, part in enumerate(parts):
        tmp = os.path.join(tempfile.mkdtemp(prefix="roastery-part-"), "p")
        part.write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                os.link(os.path.join(tmp, name), os.path.join(inbox, f"coffee_balance-{i}-{name}"))
        stream = balance_stream.read_balance_stream(spark, inbox, files_per_batch=2)
        balance_stream.stream_stage_coffee(stream, f"{root}/staged", f"{root}/quarantine", f"{root}/ck-stage")
        balance_stream.stream_fact_coffee(stream, g.stage_crosswalk, g.dim_country, f"{root}/fact", f"{root}/ck-fact")
        balance_stream.stream_revision_conflicts(stream, f"{root}/conflicts", f"{root}/ck-conf")
    # A run with no new input changes nothing.
    stream = balance_stream.read_balance_stream(spark, inbox)
    balance_stream.stream_fact_coffee(stream, g.stage_crosswalk, g.dim_country, f"{root}/fact", f"{root}/ck-fact")

    assert _rows(spark.read.parquet(f"{root}/staged")) == _rows(g.stage_coffee)
    assert _rows(spark.read.parquet(f"{root}/quarantine")) == _rows(
        staging.coffee_rejected_rows(read_raw(spark, src, COFFEE_BALANCE)))
    fact = read_newest(spark, f"{root}/fact", balance_stream.FACT_KEYS, list(core.FACT_COFFEE_COLUMNS))
    assert _rows(fact) == _rows(g.fact_coffee)
    cols = ["usda_code", "year", "attribute", "n_rows", "n_values", "min_value_kg", "max_value_kg"]
    conflicts = read_newest(spark, f"{root}/conflicts", balance_stream.CELL_KEYS, cols)
    from roastery.operators.quality import revision_conflicts

    assert _rows(conflicts) == _rows(revision_conflicts(g.stage_coffee))


def test_plans_stay_in_the_jvm_and_push_filters(spark):
    g = TableGraph(RawSources(spark, data_dir("sf0.001")))
    plan = g.market_score._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = g.stage_coffee._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(attribute_description" in scan
    assert "ReadSchema: struct<country_code:string,country_name:string,market_year:string," in scan


def test_approx_estimates_stay_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {r.source: r.n for r in queries.unmatched_codes(spark, folder).groupBy("source").agg(
        F.count_distinct("code").alias("n")).collect()}
    approx = {r.source: r.approx_distinct_codes for r in queries.approx_unmatched_code_count(spark, folder).collect()}
    for source, n in exact.items():
        assert abs(approx[source] - n) <= max(0.05 * n, 0) or (n < 100 and approx[source] == n)
    score = {r.country_id: r for r in queries.market_score(spark, folder).collect()}
    for r in queries.approx_market_score(spark, folder).collect():
        assert abs(r.size_score - score[r.country_id].size_score) <= 0.01
        assert abs(r.growth_score - score[r.country_id].growth_score) <= 0.01
    assert set(score) == {r.country_id for r in queries.approx_market_score(spark, folder).collect()}


def test_balance_is_combined_map_side_before_any_join(spark):
    g = TableGraph(RawSources(spark, data_dir("sf0.001")))
    plan = core.coffee_by_code(g.stage_coffee)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan
    assert "Exchange hashpartitioning(usda_code" in plan
    assert "Join" not in plan
    parse_filters = [line for line in plan.splitlines() if " Filter " in line or line.strip().startswith("Filter")]
    assert all("RLIKE" not in line for line in parse_filters)


def test_approx_quantiles_land_near_their_target_ranks(spark):
    folder = data_dir("sf0.01")
    panel = queries.consumption_per_capita(spark, folder)
    values: dict[int, list[float]] = {}
    for r in panel.where(F.col("per_capita_kg").isNotNull()).select("year", "per_capita_kg").collect():
        values.setdefault(r.year, []).append(r.per_capita_kg)
    got = {r.year: r for r in queries.approx_per_capita_quantiles_by_year(spark, folder).collect()}
    assert set(got) == set(values)
    for year, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[year]
        assert row.n_countries == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, row.approx_median_kg), (0.9, row.approx_p90_kg)):
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions, (year, q, v)
            assert min(abs(p - q * n) for p in positions) <= slack + 1


def test_segments_follow_terciles_and_growth_bands(spark):
    folder = data_dir("sf0.01")
    score = queries.market_score(spark, folder).collect()
    seg = {r.country_id: r for r in queries.market_segments(spark, folder).collect()}
    assert set(seg) == {r.country_id for r in score}
    pcs = sorted(r.per_capita_kg for r in score if r.per_capita_kg is not None)
    for r in score:
        s = seg[r.country_id]
        if r.per_capita_kg is None:
            assert s.maturity == "unknown"
        else:
            below = sum(1 for x in pcs if x < r.per_capita_kg)
            pct = below / (len(pcs) - 1) if len(pcs) > 1 else 0.0
            expected = "emerging" if pct < 1 / 3 else "developing" if pct < 2 / 3 else "mature"
            assert s.maturity == expected
        g = r.cagr_5y_pct
        expected_m = "unknown" if g is None else "declining" if g < 0 else "steady" if g < 3 else "growing"
        assert s.momentum == expected_m and s.segment == f"{s.maturity} / {s.momentum}"


def test_positions_follow_a_distributed_sort(spark):
    from roastery.operators.reporting import positions_in_order

    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).cast("string").alias("k")).repartition(7)
    got = sorted((r.position, r.k) for r in positions_in_order(df, [F.col("k")]).collect())
    assert [p for p, _ in got] == list(range(1, 5001))
    assert [k for _, k in got] == sorted(k for _, k in got)


def test_replacing_a_table_repoints_it(spark):
    wh = Warehouse(spark, run_folder(spark, "wh-repoint"))
    first = spark.createDataFrame([("A", 1)], "k string, v long")
    second = spark.createDataFrame([("B", 2), ("C", 3)], "k string, v long")
    wider = spark.createDataFrame([("D", 4, 1.5)], "k string, v long, w double")
    wh.replace(first, "analytics", "probe")
    old_version = wh.read("analytics", "probe")
    wh.replace(second, "analytics", "probe")
    assert _rows(wh.read("analytics", "probe")) == _rows(second)
    assert _rows(old_version) == _rows(first)
    wh.replace(wider, "analytics", "probe")
    assert wh.read("analytics", "probe").columns == ["k", "v", "w"]
    assert _rows(wh.read("analytics", "probe")) == _rows(wider)


RESTORE = """
import json, sys
from pyspark.sql import SparkSession
from roastery.plans.warehouse import WAREHOUSE_TABLES, snapshot_restore
from roastery.sources.sinks import Warehouse
source, home = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", home + "/catalog").getOrCreate())
wh = Warehouse(spark, home + "/tables")
assert not wh.tables()
counts = {r.table_name: r.row_count for r in snapshot_restore(spark, source, wh).collect()}
found = {f"{l}.{n}": [wh.read(l, n).schema.json(), wh.read(l, n).selectExpr("count(*)", "sum(cast(xxhash64(*) as decimal(38)))").first()[1]] for l, n in WAREHOUSE_TABLES}
print("RESTORED", json.dumps([counts, {k: [s, str(h)] for k, (s, h) in found.items()}]))
"""


def test_snapshot_is_restored_in_another_application(spark):
    wh = Warehouse(spark, run_folder(spark, "wh-snapshot"), prefix="snapshot_")
    jobs.build_warehouse(RawSources(spark, data_dir("sf0.001")), wh)
    target = run_folder(spark, "snapshot")
    jobs.snapshot_export(wh, target)
    counts = {r.table_name: r.row_count for r in jobs.snapshot_export(wh, target).collect()}
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", RESTORE, target, tempfile.mkdtemp(prefix="roastery-restored-")],
                         capture_output=True, text=True, env=env, timeout=600)
    assert run.returncode == 0, run.stderr[-3000:]
    restored, tables = json.loads(next(x for x in run.stdout.splitlines() if x.startswith("RESTORED")).removeprefix("RESTORED"))
    assert restored == counts and len(counts) == 13
    for layer, name in jobs.WAREHOUSE_TABLES:
        table = wh.read(layer, name)
        assert tables[f"{layer}.{name}"] == [table.schema.json(), str(table.selectExpr("sum(cast(xxhash64(*) as decimal(38)))").first()[0])]
