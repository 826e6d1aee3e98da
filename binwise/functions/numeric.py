"""Small numeric Column helpers shared by every module."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def clip(c, lo, hi) -> Column:
    """Bound ``c`` to ``[lo, hi]``; either bound may be ``None``."""
    out = col_(c)
    if lo is not None:
        out = F.greatest(out, lit_(lo))
    if hi is not None:
        out = F.least(out, lit_(hi))
    return out


#: Decimal used to strip binary noise before rounding (9 places stay exact).
_ROUND_DECIMAL = "decimal(38,9)"


def round_half_up(c, places: int) -> Column:
    """Half-up rounding of the decimal value a double stands for.

    A double such as 12.924999999999999 stands for 12.925; rounding its binary
    value directly would give 12.92.  Casting to a 9-place decimal first
    removes that noise, then the decimal is rounded half up (away from zero).
    Only values near a half need that; all others are rounded as doubles, which
    gives the same result much faster.
    """
    exact = F.round(col_(c).cast(_ROUND_DECIMAL), places).cast("double")
    scale = 10.0 ** places
    scaled = col_(c).cast("double") * scale
    # The 9-place decimal differs from the double by less than this after scaling.
    noise = scale * 1e-9 + 1e-6
    plain = (F.abs(scaled) < 1e9) & (F.abs(scaled - F.floor(scaled) - 0.5) > noise)
    return F.when(plain, F.floor(scaled + 0.5) / F.lit(scale)).otherwise(exact)


def safe_div(num, den) -> Column:
    """``num / den``, null when ``den`` is zero or null (ANSI-safe)."""
    return F.try_divide(col_(num), col_(den))
