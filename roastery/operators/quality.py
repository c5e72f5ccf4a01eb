"""Data-quality audits: codes that reach no country, coverage gaps and reconciliations.

All audits are anti/semi joins and aggregates over the staged and core
tables; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.operators.core import MEASURES, code_to_country

UNMATCHED_SOURCES = ("coffee", "population")


def unmatched_coffee(staged: DataFrame, staged_xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct (code, source_name) of staged coffee rows that reach no country.

    A row is unmatched when its code has no crosswalk row, when the
    crosswalk ISO3 is NULL, or when that ISO3 is not a dimension country. The
    distinct pairs are taken first (a partial aggregate), so the joins see
    one row per pair rather than every balance row.
    """
    pairs = staged.select(F.col("usda_code").alias("code"), F.col("usda_name").alias("source_name")).distinct()
    xw = staged_xwalk.select(F.col("usda_code").alias("code"), "iso3")
    dim_iso = dim.select(F.col("iso3").alias("dim_iso3"), F.lit(True).alias("_in_dim"))
    paired = pairs.join(xw, "code", "left").join(dim_iso, F.col("iso3") == F.col("dim_iso3"), "left")
    return paired.where(F.col("_in_dim").isNull()).select("code", "source_name").distinct()


def unmatched_population(staged_pop: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct (code, source_name) of staged population rows whose ISO3 is not a dimension country."""
    pairs = staged_pop.select(F.col("iso3").alias("code"), F.col("country_name_src").alias("source_name")).distinct()
    return pairs.join(dim.select(F.col("iso3").alias("code")), "code", "left_anti")


def unmatched_codes(staged: DataFrame, staged_pop: DataFrame, staged_xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """Source codes of coffee and population rows that reach no country, stacked without merging."""
    c = unmatched_coffee(staged, staged_xwalk, dim).select(F.lit("coffee").alias("source"), "code", "source_name")
    p = unmatched_population(staged_pop, dim).select(F.lit("population").alias("source"), "code", "source_name")
    return c.unionByName(p)


def unmatched_by_reason(staged: DataFrame, staged_pop: DataFrame, staged_xwalk: DataFrame,
                        dim: DataFrame) -> DataFrame:
    """Unmatched codes grouped by why they fail, with the number of codes per reason.

    Reasons: 'no iso3' (no crosswalk row, or a NULL ISO3), 'iso3 not in
    dimension' (the mapped ISO3, not the source code, is missing from the
    dimension) and 'population code not in dimension'. Assumes unique
    crosswalk codes, which the build checks first.
    """
    codes = staged.select("usda_code").distinct()
    xw = staged_xwalk.select("usda_code", "iso3")
    mapped = codes.join(xw, "usda_code", "left")
    no_iso3 = mapped.where(F.col("iso3").isNull()).select(F.lit("no iso3").alias("reason"), F.col("usda_code").alias("code"))
    dim_iso = dim.select("iso3")
    not_in_dim = (
        mapped.where(F.col("iso3").isNotNull())
        .select("iso3")
        .distinct()
        .join(dim_iso, "iso3", "left_anti")
        .select(F.lit("iso3 not in dimension").alias("reason"), F.col("iso3").alias("code"))
    )
    pop = (
        staged_pop.select("iso3").distinct().join(dim_iso, "iso3", "left_anti")
        .select(F.lit("population code not in dimension").alias("reason"), F.col("iso3").alias("code"))
    )
    stacked = no_iso3.unionByName(not_in_dim).unionByName(pop).distinct()
    counts = stacked.groupBy("reason").agg(F.count(F.lit(1)).alias("reason_count"))
    return stacked.join(F.broadcast(counts), "reason")


def validation_report(counts: dict[str, DataFrame], panel: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Twelve (check_name, value) rows: nine table counts, the latest year, two unmatched counts.

    ``counts`` maps a check name (such as 'staging.coffee rows') to the table
    it counts, in report order, or to a ``(table, column)`` pair whose column
    already holds row counts to add up (a pre-aggregated table). Each count is
    a one-row aggregate; the rows are stacked with ``unionByName``.
    """
    def counted(df_or_pair) -> DataFrame:
        if isinstance(df_or_pair, tuple):
            df, col = df_or_pair
            return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").cast("string").alias("value"))
        return df_or_pair.agg(F.count(F.lit(1)).cast("string").alias("value"))

    parts = [counted(df).select(F.lit(name).alias("check_name"), "value") for name, df in counts.items()]
    parts.append(
        panel.where(F.col("is_latest_year")).agg(F.max("year").cast("string").alias("value")).select(
            F.lit("latest data year").alias("check_name"), "value"
        )
    )
    for source in UNMATCHED_SOURCES:
        parts.append(
            unmatched.where(F.col("source") == source).agg(F.count(F.lit(1)).cast("string").alias("value")).select(
                F.lit(f"unmatched {source} codes").alias("check_name"), "value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crosswalk_folds(staged_xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """Countries that two or more distinct source codes fold into, with the sorted codes."""
    mapped = staged_xwalk.join(dim.select("iso3"), "iso3").select(F.col("iso3").alias("country_id"), "usda_code")
    grouped = mapped.distinct().groupBy("country_id").agg(
        F.count(F.lit(1)).alias("n_codes"), F.sort_array(F.collect_list("usda_code")).alias("codes")
    )
    return grouped.where(F.col("n_codes") >= 2)


def code_clash_audit(staged_xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """Source codes equal to another country's ISO2, where an ISO2 join would attach the wrong country."""
    d = dim.select(F.col("iso2").alias("usda_code"), F.col("country_id").alias("clash_country_id"), F.col("iso3").alias("dim_iso3"))
    pairs = staged_xwalk.select("usda_code", F.col("iso3").alias("mapped_iso3")).join(d, "usda_code")
    return pairs.where(
        F.col("mapped_iso3").isNull() | (F.col("mapped_iso3") != F.col("dim_iso3"))
    ).select("usda_code", "mapped_iso3", "clash_country_id")


def staged_kg_reconciliation(by_code: DataFrame, staged_xwalk: DataFrame, dim: DataFrame,
                             fact_c: DataFrame) -> DataFrame:
    """Per kept attribute: staged kg, kg reaching the fact and kg lost to unmatched codes.

    ``by_code`` is the balance summed per source code (and year), with one
    kilogram column per attribute (:func:`roastery.operators.core.coffee_by_code`),
    so the balance is read once for all three totals. With unique crosswalk
    codes ``staged_kg = matched_kg + unmatched_kg``.
    """
    spark = by_code.sparkSession
    attrs = spark.createDataFrame([(a,) for a, _ in MEASURES], "attribute string")
    reached = code_to_country(staged_xwalk, dim).select("usda_code").distinct().withColumn("_reached", F.lit(True))
    flagged = by_code.join(reached, "usda_code", "left")
    unmatched = F.col("_reached").isNull()
    totals = flagged.agg(
        *[F.sum(c).alias(f"s{i}") for i, (_, c) in enumerate(MEASURES)],
        *[F.sum(F.when(unmatched, F.col(c))).alias(f"u{i}") for i, (_, c) in enumerate(MEASURES)],
    )
    matched_row = fact_c.agg(*[F.sum(c).alias(f"m{i}") for i, (_, c) in enumerate(MEASURES)])
    per_attr = totals.crossJoin(F.broadcast(matched_row)).select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(a).alias("attribute"), F.col(f"s{i}").alias("staged_kg"),
                    F.col(f"m{i}").alias("matched_kg"), F.col(f"u{i}").alias("unmatched_kg"),
                )
                for i, (a, _) in enumerate(MEASURES)
            ])
        ).alias("r")
    ).select("r.*")
    return attrs.join(F.broadcast(per_attr), "attribute", "left").select(
        "attribute",
        F.coalesce("staged_kg", F.lit(0.0)).alias("staged_kg"),
        F.coalesce("matched_kg", F.lit(0.0)).alias("matched_kg"),
        F.coalesce("unmatched_kg", F.lit(0.0)).alias("unmatched_kg"),
    )


def coffee_without_population(fact_c: DataFrame, fact_p: DataFrame) -> DataFrame:
    """Country-years with consumption that the panel loses because population is missing."""
    return (
        fact_c.where(F.col("domestic_consumption_kg").isNotNull())
        .join(fact_p.select("country_id", "year"), ["country_id", "year"], "left_anti")
        .select("country_id", "year", "domestic_consumption_kg")
    )


def trend_coverage(fact_c: DataFrame, fact_p: DataFrame) -> DataFrame:
    """Per year: countries with consumption, those kept in the panel and consumption lost."""
    with_c = fact_c.where(F.col("domestic_consumption_kg").isNotNull()).select(
        "country_id", "year", "domestic_consumption_kg"
    )
    flagged = with_c.join(
        fact_p.select("country_id", "year").distinct().withColumn("_pop", F.lit(True)), ["country_id", "year"], "left"
    )
    return flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("countries_with_consumption"),
        F.count("_pop").alias("countries_in_panel"),
        F.coalesce(F.sum(F.when(F.col("_pop").isNull(), F.col("domestic_consumption_kg"))), F.lit(0.0)).alias(
            "lost_consumption_kg"
        ),
    )


def consumption_year_gaps(panel: DataFrame) -> DataFrame:
    """Years missing inside each country's consumption series (between its first and last year).

    Each row looks at the next year of its own country's series (a window
    partitioned by country) and emits the years strictly between them.
    """
    series = panel.where(F.col("domestic_consumption_kg").isNotNull()).select("country_id", "year").distinct()
    nxt = F.lead("year").over(Window.partitionBy("country_id").orderBy("year"))
    spans = series.select("country_id", "year", nxt.alias("next_year")).where(F.col("next_year") > F.col("year") + 1)
    gaps = spans.select("country_id", F.explode(F.sequence(F.col("year") + 1, F.col("next_year") - 1)).alias("gap"))
    return gaps.select("country_id", F.col("gap").cast("bigint").alias("year"))


def markets_missing_latest_year(panel: DataFrame, dim: DataFrame) -> DataFrame:
    """Countries with consumption history but no row at the latest year, with their last year."""
    series = panel.where(F.col("domestic_consumption_kg").isNotNull())
    latest = series.agg(F.max("year").alias("_latest"))
    last = series.groupBy("country_id").agg(F.max("year").alias("last_year"))
    return (
        last.crossJoin(F.broadcast(latest))
        .where(F.col("last_year") < F.col("_latest"))
        .join(dim.select("country_id", "country_name"), "country_id", "left")
        .select("country_id", "country_name", F.col("last_year").cast("bigint").alias("last_year"))
    )


def population_coverage_gaps(fact_p: DataFrame) -> DataFrame:
    """Countries whose population series has holes or stops before the latest population year."""
    overall = fact_p.agg(F.max("year").alias("_y"))
    per = fact_p.groupBy("country_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.count_distinct("year").alias("_distinct_years"),
    )
    out = per.crossJoin(F.broadcast(overall)).withColumn(
        "missing_years", (F.col("_y") - F.col("first_year") + 1 - F.col("_distinct_years")).cast("bigint")
    )
    return out.where(F.col("missing_years") > 0).select(
        "country_id", F.col("first_year").cast("bigint"), F.col("last_year").cast("bigint"),
        "n_years", "missing_years",
    )


def revision_conflicts(staged: DataFrame) -> DataFrame:
    """Reported figures (code, year, attribute) that arrive two or more times, with their spread."""
    cells = staged.groupBy("usda_code", "year", "attribute").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("value_kg").alias("n_values"),
        F.min("value_kg").alias("min_value_kg"),
        F.max("value_kg").alias("max_value_kg"),
    )
    return cells.where(F.col("n_rows") >= 2)


def release_activity(staged_with_release: DataFrame) -> DataFrame:
    """Per release (calendar_year, month): rows, distinct cells, revised cells and the largest lag.

    A cell is revised in a release when an earlier release also reported
    it: its rows are summed per release first, then compared with the cell's
    earliest release.
    """
    rel = F.struct("calendar_year", "month")
    cell = ["usda_code", "year", "attribute"]
    per_cell_release = staged_with_release.groupBy(*cell, "calendar_year", "month").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("calendar_year") - F.col("year")).alias("_lag")
    )
    marked = per_cell_release.withColumn("_revised", rel > F.min(rel).over(Window.partitionBy(*cell)))
    return marked.groupBy("calendar_year", "month").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("_revised"), F.lit(1))).alias("n_revised_cells"),
        F.max("_lag").cast("bigint").alias("max_lag_years"),
    )
