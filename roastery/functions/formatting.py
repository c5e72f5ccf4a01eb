"""Text formatting for reports and dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_metric(x: Column | str, digits: int = 1, signed: bool = False, suffix: str = "") -> Column:
    """Grouped fixed-precision text such as ``1,234.5 M bags`` or ``+3.2%``.

    The number is rounded half away from zero first; ``signed`` adds a
    leading ``+`` to zero and positive values. A NULL number gives NULL.
    """
    # Round and format the exact decimal: it has no negative zero, so a small
    # negative value that rounds to zero shows as +0.0.
    r = F.round(_col(x).try_cast("decimal(38,15)"), digits)
    text = F.format_number(r, digits)
    if signed:
        text = F.when(r >= 0, F.concat(F.lit("+"), text)).otherwise(text)
    return F.when(r.isNotNull(), F.concat(text, F.lit(suffix)))


def label_value(label: str, value: Column | str) -> tuple[Column, Column]:
    """A constant label beside a value rendered as plain decimal text."""
    return F.lit(label), _col(value).cast("string")


def map_labels(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Dictionary recode; values without a mapping give NULL."""
    c = _col(c)
    out = None
    for k, v in mapping.items():
        out = F.when(c == F.lit(k), F.lit(v)) if out is None else out.when(c == F.lit(k), F.lit(v))
    return out if out is not None else F.lit(None).cast("string")
