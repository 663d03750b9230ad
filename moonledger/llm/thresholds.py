"""Similarity thresholds as exact fractions, so rounding errors never drop a pair that is exactly at the threshold."""

from __future__ import annotations

from fractions import Fraction


def exact_threshold(threshold: float) -> Fraction:
    """Convert a decimal threshold such as 0.85 to an exact fraction."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def required_overlap(size_expr: str, threshold: Fraction) -> str:
    """Build a SQL expression for ``ceil(size_expr * threshold)`` using integer arithmetic."""
    return f"int((({size_expr}) * {threshold.numerator}L + {threshold.denominator - 1}) DIV {threshold.denominator})"
