"""Unit conversion, ratios, growth rates and the market score expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Balance figures are in thousands of 60 kg bags.
BAG_KG = 60.0
THOUSAND = 1000.0
MILLION = 1_000_000.0

# Sentinel for a missing five-year growth rate: it ranks below every real rate.
MISSING_GROWTH = -999.0

# Weights of the composite market score: market size first, momentum second.
SIZE_WEIGHT = 0.60
GROWTH_WEIGHT = 0.40


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bags_to_kg(thousand_bags: Column | str) -> Column:
    """Thousands of 60 kg bags to kilograms: ``value * 1000 * 60``, in that order."""
    return _col(thousand_bags) * F.lit(THOUSAND) * F.lit(BAG_KG)


def kg_to_million_bags(kg: Column | str) -> Column:
    """Kilograms to millions of 60 kg bags: ``kg / 60 / 1e6``, in that order."""
    return _col(kg) / F.lit(BAG_KG) / F.lit(MILLION)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when ``den > 0`` and ``num`` is not NULL, else NULL."""
    num, den = _col(num), _col(den)
    return F.when((den > 0) & num.isNotNull(), num / den)


def pct_change(cur: Column | str, prev: Column | str) -> Column:
    """``100 * (cur - prev) / prev``; NULL when ``prev`` is NULL or 0."""
    cur, prev = _col(cur), _col(prev)
    return F.when(prev != 0, F.lit(100.0) * (cur - prev) / prev)


def cagr(cur: Column | str, base: Column | str, years: int) -> Column:
    """Compound annual growth in percent: ``100 * ((cur / base) ^ (1 / years) - 1)``.

    NULL when ``base`` is NULL or 0, or when the ratio is negative (a real
    root does not exist); a zero end value gives -100.
    """
    cur, base = _col(cur), _col(base)
    ratio = cur / base
    return F.when((base != 0) & (ratio >= 0), F.lit(100.0) * (F.pow(ratio, F.lit(1.0 / years)) - F.lit(1.0)))


def weighted_score(size_score: Column | str, growth_score: Column | str,
                   size_weight: float | Column = SIZE_WEIGHT,
                   growth_weight: float | Column = GROWTH_WEIGHT) -> Column:
    """Unrounded composite ``size_weight * size + growth_weight * growth`` in doubles.

    Ranks are taken on this value, never on the rounded one, so equal shown
    scores may rank differently.
    """
    sw = size_weight if isinstance(size_weight, Column) else F.lit(float(size_weight))
    gw = growth_weight if isinstance(growth_weight, Column) else F.lit(float(growth_weight))
    return sw * _col(size_score) + gw * _col(growth_score)


def round_half_away(x: Column | str, digits: int = 4, carry_digits: int = 15) -> Column:
    """Take a double to ``carry_digits`` decimals, round half away from zero, back to double.

    Going through an exact decimal first makes ``0.00015`` round to ``0.0002``
    instead of following the binary value of the double. A value too large for
    the decimal gives NULL.
    """
    exact = _col(x).try_cast(f"decimal(38,{carry_digits})")
    return F.round(exact, digits).cast("double")


def supply_position(production: Column | str, imports: Column | str) -> Column:
    """'Net producer' when production >= imports (NULL imports count as 0), else 'Net importer'.

    A NULL production gives 'Net importer'; exports are ignored.
    """
    production, imports = _col(production), _col(imports)
    return F.when(production >= F.coalesce(imports, F.lit(0.0)), F.lit("Net producer")).otherwise(
        F.lit("Net importer")
    )
