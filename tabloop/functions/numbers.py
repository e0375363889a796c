"""Rounding, truncation and binning."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted

KEY_DECIMALS = 6
NOISE_FRACTION = 0.000005
BIN_EDGE_TOLERANCE = 1e-9


def to_exact_fraction(share: float | Fraction) -> Fraction:
    """Convert ``share`` to the intended rational value, e.g. 0.2 to exactly 1/5 rather than the nearest double."""
    return Fraction(share).limit_denominator(1_000_000_000)


def _scale_count(count: Column, share: float | Fraction) -> Column:
    share = to_exact_fraction(share)
    return count.cast("decimal(16,0)") * share.numerator / share.denominator


def portion_rounded(count: Column, share: float | Fraction) -> Column:
    """Return ``share * count`` rounded half to even, without floating-point error."""
    return F.bround(_scale_count(count, share)).cast("long")


def portion_ceiled(count: Column, share: float | Fraction) -> Column:
    """Return ``share * count`` rounded up, without floating-point error."""
    return F.ceil(_scale_count(count, share)).cast("long")


def truncated(value: Column) -> Column:
    """Truncate towards zero, returning null if the value is non-finite or overflows a 64-bit integer."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("long"))


def denoise_sql(name: str) -> str:
    """Return SQL that removes floating-point serialization noise from a numeric column.

    Values above 1 in magnitude with a negligible fractional part are truncated; others are rounded to six
    decimal places. Decimal rounding is slow, so it is skipped for values that already have at most six.
    """
    x = f"double({quoted(name)})"
    scale = f"1e{KEY_DECIMALS}"
    return (
        f"case when abs({x}) > 1 and abs({x} % 1) < {NOISE_FRACTION:e} then {x} - {x} % 1 "
        f"when rint({x} * {scale}) / {scale} = {x} then {x} "
        f"else bround({x}, {KEY_DECIMALS}) end"
    )


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the 0-based bin index. Bins include their lower edge; the last also includes its upper edge."""
    position = n_bins * (value - low) / (high - low) + BIN_EDGE_TOLERANCE
    return F.least(F.floor(position), F.lit(n_bins - 1)).cast("int")
