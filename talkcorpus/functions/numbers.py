"""Exact rounding for reports and safe numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def ratio_half_up(num, den, digits: int, scale: int = 1) -> Column:
    """``scale*num/den`` rounded half up to ``digits`` decimals, computed on
    integers so that ties are decided exactly; 0.0 when ``den`` is 0."""
    num, den = col_of(num).cast("long"), col_of(den).cast("long")
    unit = 10 ** digits
    q = F.call_function("div", num * (2 * scale * unit) + den, F.when(den > 0, den * 2))
    return F.when(den > 0, (q / F.lit(unit)).cast("double")).otherwise(F.lit(0.0))


def exact_seconds(c) -> Column:
    """A time in seconds as an exact decimal (its shortest decimal form)."""
    return col_of(c).try_cast("decimal(30,9)")


def round_half_up(dec, digits: int) -> Column:
    """Decimal rounding half up, returned as double."""
    return F.round(dec, digits).cast("double")


def nan_to_null(c) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def perplexity(c) -> Column:
    """``exp(min(loss, 100))``; NaN stays NaN (``least`` would rank NaN high)."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(F.exp(F.least(c, F.lit(100.0))))
