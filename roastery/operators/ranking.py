"""Ranks over many rows without a single-partition window.

``Window.orderBy(x)`` with no ``partitionBy`` moves every row into one task.
That is fine for a few hundred markets but not for millions. The exact ranks
here are computed instead from value counts:

1. count rows per distinct value (a partial aggregate, so a value shared by a
   third of all rows is still one row after the map side);
2. put each value into a bucket that depends on the value alone and never falls
   as values rise (equal steps of its logarithm), so nothing is sampled or
   collected first and the number of buckets has no ceiling;
3. add up the counts of all lower buckets (a window over one row per bucket)
   and the counts below each value inside its bucket (a window partitioned by
   bucket, so many tasks share the work);
4. join the per-value rank back to the rows on (group, value).

The result equals ``rank``/``percent_rank``/``dense_rank`` over the plain
window exactly, ties included: a tie shares the lowest rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "_rank_key"
_N = "_rank_n"
_BUCKET = "_rank_bucket"
_METRIC = "_rank_metric"


class RankSpec:
    """One rank column: its name, the value it ranks and how.

    ``descending`` ranks the greatest value first; ``dense`` gives gap-free
    ranks (``dense_rank``); ``percent`` gives ``(rank - 1) / (n - 1)``, 0 for
    a single row (``percent_rank``). The value must be numeric and non-NULL.
    ``lowest`` names a value below all others that many rows may share (a
    stand-in for missing figures): their ``percent`` rank is 0 whatever the
    other rows are, so they are spread over tasks instead of meeting in one.
    """

    def __init__(self, out: str, value: Column | str, descending: bool = False, dense: bool = False,
                 percent: bool = False, lowest: float | None = None):
        self.out = out
        self.value = F.col(value) if isinstance(value, str) else value
        self.descending = descending
        self.dense = dense
        self.percent = percent
        self.lowest = lowest

    def key(self) -> Column:
        return (-self.value if self.descending else self.value).cast("double")


def value_bucket(key: Column, steps: int) -> Column:
    """A whole number that never falls as ``key`` rises: ``steps`` buckets for each e-fold of the size of ``key`` plus one."""
    return F.floor(F.signum(key) * F.log1p(F.abs(key)) * F.lit(float(steps)))


def value_ranks(df: DataFrame, specs: Sequence[RankSpec], by: Sequence[str] = (), steps: int = 4096) -> DataFrame:
    """Rank of every distinct (group, metric, value): ``1 +`` rows (or values) strictly before it.

    All ``specs`` are ranked in one pass: their values are stacked as
    (metric, value) pairs, so one count serves every metric. ``steps`` sets
    how finely values are dealt to tasks (see :func:`value_bucket`); it never
    changes a rank. Returns ``by..., _metric, _rank_key, rank, value_rows,
    group_rows``.
    """
    by = list(by)
    stacked = df.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(i).alias("m"), sp.key().alias("k")) for i, sp in enumerate(specs)])).alias(
            "_s"
        ),
    ).select(*by, F.col("_s.m").alias(_METRIC), F.col("_s.k").alias(_KEY))
    groups = [*by, _METRIC]
    counts = stacked.groupBy(*groups, _KEY).agg(F.count(F.lit(1)).alias("value_rows"))
    dense_ids = [i for i, sp in enumerate(specs) if sp.dense]
    n_col = F.col("value_rows")
    if dense_ids:
        n_col = F.when(F.col(_METRIC).isin(*dense_ids), F.lit(1).cast("bigint")).otherwise(n_col)
    counts = counts.withColumn(_N, n_col)

    bucketed = counts.withColumn(_BUCKET, value_bucket(F.col(_KEY), steps))
    per_bucket = bucketed.groupBy(*groups, _BUCKET).agg(F.sum(_N).alias("_bucket_n"), F.sum("value_rows").alias("_rows"))
    offsets = per_bucket.select(
        *groups,
        _BUCKET,
        F.coalesce(
            F.sum("_bucket_n").over(
                Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*groups)).alias("group_rows"),
    )
    inside = bucketed.select(
        *groups,
        _KEY,
        _BUCKET,
        "value_rows",
        F.coalesce(
            F.sum(_N).over(
                Window.partitionBy(*groups, _BUCKET).orderBy(_KEY).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    return inside.join(offsets, [*groups, _BUCKET]).select(
        *groups, _KEY, (F.col("_offset") + F.col("_before") + F.lit(1)).cast("bigint").alias("rank"),
        "value_rows", "group_rows",
    )


def with_ranks(df: DataFrame, specs: Sequence[RankSpec], by: Sequence[str] = (), steps: int = 4096) -> DataFrame:
    """Add one exact rank column per spec, computed in a single pass (see :func:`value_ranks`)."""
    by = list(by)
    ranks = value_ranks(df, specs, by, steps)
    out = df
    for i, sp in enumerate(specs):
        key_col = f"_rank_key_{i}"
        r = ranks.where(F.col(_METRIC) == i).select(
            *by, F.col(_KEY).alias(key_col), F.col("rank").alias("_r"), F.col("group_rows").alias("_n")
        )
        key = sp.key()
        if sp.lowest is not None:
            # Keys below the lowest value match no rank, which leaves the result at 0.
            key = F.when(key == sp.lowest, F.lit(sp.lowest - 1) - F.monotonically_increasing_id() % 4096).otherwise(key)
        out = out.withColumn(key_col, key).join(r, [*by, key_col], "left")
        if sp.percent:
            n = F.col("_n")
            result = F.when(n > 1, (F.col("_r") - F.lit(1)).cast("double") / (n - F.lit(1)).cast("double")).otherwise(
                F.lit(0.0)
            )
        else:
            result = F.col("_r")
        out = out.withColumn(sp.out, result).drop(key_col, "_r", "_n")
    return out


def with_rank(df: DataFrame, value: Column | str, out: str, by: Sequence[str] = (), descending: bool = False,
              dense: bool = False, percent: bool = False, steps: int = 4096) -> DataFrame:
    """Add one exact rank column ``out`` (see :class:`RankSpec`)."""
    return with_ranks(df, [RankSpec(out, value, descending, dense, percent)], by, steps)


def with_approx_percent_ranks(df: DataFrame, values: dict[str, Column], resolution: int = 500, k: int = 2000) -> DataFrame:
    """Approximate ``percent_rank`` of several non-NULL values, each in a column of its name.

    One aggregate builds a mergeable KLL sketch of every value, which gives
    ``resolution`` quantiles. A row's share of smaller values is the share of
    quantiles below it, scaled by ``n / (n - 1)``: off by less than 0.3 % (the
    sketch with ``k`` at 2000) and one step of the quantiles, at any number of
    rows. Only one row is broadcast; the rows themselves stay in place. ``df``
    is read twice, so pass stored rows.
    """
    values = {out: v.cast("double") for out, v in values.items()}
    steps = F.array(*(F.lit(i / resolution) for i in range(1, resolution + 1)))
    sketches = df.agg(F.count(F.lit(1)).alias("_n"), *(F.kll_sketch_agg_double(v, k).alias(out) for out, v in values.items()))
    quantiles = sketches.where("_n > 0").select("_n", *(F.kll_sketch_get_quantile_double(out, steps).alias(f"_q_{out}") for out in values))
    n = F.col("_n").cast("double")

    def rank(out: str, v: Column) -> Column:
        below = F.size(F.filter(f"_q_{out}", lambda q: q < v)) / F.lit(float(resolution))
        return F.when(n > 1, F.least(F.lit(1.0), below * n / (n - 1))).otherwise(F.lit(0.0))

    return df.crossJoin(F.broadcast(quantiles)).select(*df.columns, *(rank(out, v).alias(out) for out, v in values.items()))
