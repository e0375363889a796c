"""Represent similarity thresholds as fractions, so rounding never drops a pair exactly at the threshold."""

from fractions import Fraction


def threshold_to_ratio(threshold: float) -> tuple[int, int]:
    """Convert a threshold in (0, 1] to its numerator and denominator."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
