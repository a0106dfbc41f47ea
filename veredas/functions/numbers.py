"""Numbers typed as text: decimal commas, integers written as decimals, and junk.

Spark's own string-to-double cast accepts Java literals such as ``1d`` and ``0x1p3``; a regex
guard restricts parsing to plain decimal literals first. ``inf``/``infinity`` (any case, optional
sign) are the only non-finite values accepted; ``nan`` is null, never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from veredas.functions.text import as_sql, expr, lit_sql, trim_whitespace_sql

DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_LITERAL = r"^[+-]?(?i:inf|infinity)$"


def coerce_numbers_sql(e: str, decimal_comma: bool = True) -> str:
    s = trim_whitespace_sql(f"coalesce({e}, '')")
    if decimal_comma:
        s = f"replace({s}, ',', '.')"
    return (
        f"CASE WHEN {s} RLIKE {lit_sql(DECIMAL_LITERAL)} THEN try_cast({s} AS DOUBLE) "
        f"WHEN {s} RLIKE {lit_sql(INFINITY_LITERAL)} THEN "
        f"CASE WHEN startswith({s}, '-') THEN double('-Infinity') ELSE double('Infinity') END END"
    )


def coerce_integers_sql(e: str) -> str:
    return f"try_cast(rint({coerce_numbers_sql(e)}) AS BIGINT)"


def inside_range_sql(e: str, low: float | None, high: float | None) -> str:
    conds = []
    if low is not None:
        conds.append(f"{e} >= {float(low)!r}")
    if high is not None:
        conds.append(f"{e} <= {float(high)!r}")
    return "(" + (" AND ".join(conds) or "true") + ")"


def nullify_outside_sql(e: str, low: float | None, high: float | None) -> str:
    return f"CASE WHEN {inside_range_sql(e, low, high)} THEN {e} END"


def is_outlier_sql(e: str, low: float | None, high: float | None) -> str:
    return f"coalesce(NOT {inside_range_sql(e, low, high)}, false)"


def coerce_numbers(column: str, decimal_comma: bool = True) -> Column:
    """Trimmed text to double. With ``decimal_comma`` every ',' is read as '.'."""
    return expr(coerce_numbers_sql(as_sql(column), decimal_comma))


def coerce_integers(column: str) -> Column:
    """``coerce_numbers`` rounded half to even; infinities and overflow give null."""
    return expr(coerce_integers_sql(as_sql(column)))


def inside_range(c: Column, low: float | None, high: float | None) -> Column:
    """True when ``c`` lies in the inclusive range (an open side is unbounded); null stays null."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & (c >= F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return F.when(c.isNotNull(), cond)


def round_half_even(c: Column, digits: int) -> Column:
    """Half-to-even rounding of a double as ``rint(x·10^d)/10^d`` (the binary value decides)."""
    scale = float(10**digits)
    return F.rint(c.cast("double") * scale) / scale


def round_half_away(c: Column, digits: int) -> Column:
    """Half-away-from-zero rounding of a double as ``round(x·10^d)/10^d``."""
    scale = float(10**digits)
    return F.round(c.cast("double") * scale, 0) / scale
