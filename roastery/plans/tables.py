"""The warehouse's tables as one lazy graph over the raw sources.

:class:`TableGraph` builds each table's DataFrame once, from the raw sources
or from other tables, and hands the same DataFrame object to every consumer.
Sharing the objects lets Spark reuse identical shuffle stages inside one
plan. The joined panel rows are stored with a reliable checkpoint when first
used; the balance summed per (code, name, year), the only pass over the
largest input, and the long population are stored too for jobs that read them
several times.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from roastery.operators import analytics, core, quality, staging
from roastery.session import cut_lineage
from roastery.sources.tables import RawSources


class TableGraph:
    """Lazy DataFrames of all warehouse tables, derived from the four raw sources.

    The staged inputs may be overridden (for example with staging tables read
    back from storage) by passing them to the constructor.
    """

    def __init__(self, raw: RawSources | None = None, *, staged_coffee: DataFrame | None = None,
                 staged_crosswalk: DataFrame | None = None, staged_population: DataFrame | None = None,
                 staged_country_codes: DataFrame | None = None, store_shared: bool = False):
        self.raw = raw
        self.store_shared = store_shared
        self._overrides = {
            "stage_coffee": staged_coffee,
            "stage_crosswalk": staged_crosswalk,
            "stage_population": staged_population,
            "stage_country_codes": staged_country_codes,
        }

    def replacing(self, **tables: DataFrame) -> TableGraph:
        """A graph over the same sources in which the given tables take the place of those it would derive."""
        other = TableGraph(self.raw, store_shared=self.store_shared)
        other._overrides = self._overrides
        vars(other).update(tables)
        return other

    def _staged(self, name: str, build) -> DataFrame:
        given = self._overrides.get(name)
        if given is not None:
            return given
        if self.raw is None:
            raise ValueError(f"{name} needs either raw sources or a staged table")
        return build()

    # staging
    @cached_property
    def stage_coffee(self) -> DataFrame:
        return self._staged("stage_coffee", lambda: staging.stage_coffee(self.raw.coffee_balance))

    @cached_property
    def stage_coffee_with_release(self) -> DataFrame:
        return staging.stage_coffee(self.raw.coffee_balance, keep_release=True)

    @cached_property
    def stage_crosswalk(self) -> DataFrame:
        return self._staged("stage_crosswalk", lambda: staging.stage_crosswalk(self.raw.code_crosswalk))

    @cached_property
    def stage_population(self) -> DataFrame:
        rows = self._staged("stage_population", lambda: staging.stage_population(self.raw.population_wide))
        return cut_lineage(rows) if self.store_shared else rows

    @cached_property
    def stage_country_codes(self) -> DataFrame:
        return self._staged("stage_country_codes", lambda: staging.stage_country_codes(self.raw.country_registry))

    # core
    @cached_property
    def dim_country(self) -> DataFrame:
        return core.dim_country(self.stage_country_codes)

    @cached_property
    def coffee_by_code(self) -> DataFrame:
        """The balance's single pass: staged rows summed per code, name and year.

        Stored with a checkpoint when ``store_shared`` is set, for jobs
        that read it several times (the validation report); otherwise the
        panel's own checkpoint materialises it once.
        """
        by_code = core.coffee_by_code(self.stage_coffee)
        return cut_lineage(by_code) if self.store_shared else by_code

    @cached_property
    def fact_coffee(self) -> DataFrame:
        return core.fold_to_countries(self.coffee_by_code, self.stage_crosswalk, self.dim_country).select(
            *core.FACT_COFFEE_COLUMNS
        )

    @cached_property
    def fact_population(self) -> DataFrame:
        return core.fact_population(self.stage_population, self.dim_country)

    @cached_property
    def crosswalk_code_violations(self) -> DataFrame:
        return core.crosswalk_code_violations(self.stage_crosswalk)

    @cached_property
    def core_key_violations(self) -> DataFrame:
        return core.core_key_violations(self.dim_country, self.fact_coffee, self.fact_population)

    # analytics
    @cached_property
    def consumption_per_capita(self) -> DataFrame:
        rows = cut_lineage(analytics.panel_rows(self.fact_coffee, self.fact_population, self.dim_country))
        return analytics.flag_latest_year(rows)

    @cached_property
    def latest_data_year(self) -> DataFrame:
        return analytics.latest_year(self.consumption_per_capita)

    @cached_property
    def global_trend(self) -> DataFrame:
        return analytics.global_trend(self.consumption_per_capita)

    @cached_property
    def market_growth(self) -> DataFrame:
        return analytics.market_growth(self.consumption_per_capita)

    @cached_property
    def market_growth_history(self) -> DataFrame:
        return analytics.market_growth_history(self.consumption_per_capita)

    @cached_property
    def market_score(self) -> DataFrame:
        return analytics.market_score(self.consumption_per_capita, self.market_growth)

    @cached_property
    def unmatched_codes(self) -> DataFrame:
        return quality.unmatched_codes(
            self.coffee_by_code, self.stage_population, self.stage_crosswalk, self.dim_country
        )
