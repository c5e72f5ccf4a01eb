"""roastery: a Spark-native coffee-market warehouse.

The package cleans four raw sources (a long commodity balance, a code
crosswalk, a wide population sheet and a country-code registry), reconciles
their codes, builds a layered warehouse (staging, core, analytics) and derives
per-capita demand, growth, a market ranking, data-quality audits and the
dashboard's reporting queries.

Every operator is a function from DataFrames to a DataFrame, expressed with
built-in Spark SQL expressions so that Catalyst can prune, push down and plan
the work; I/O lives at the edges in :mod:`roastery.sources`.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
