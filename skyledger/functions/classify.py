"""Delay classes and revenue tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay class labels, in increasing order of delay.
ON_TIME = "On-Time"
MINOR = "Minor Delay"
MODERATE = "Moderate Delay"
SEVERE = "Severe Delay"
DELAY_CLASSES = (ON_TIME, MINOR, MODERATE, SEVERE)

# Upper bounds (inclusive) in minutes of the minor and moderate classes.
MINOR_MAX_MIN = 30
MODERATE_MAX_MIN = 120


def delay_category_lenient(delay: Column) -> Column:
    """<= 0 On-Time, <= 30 Minor, <= 120 Moderate, else Severe (early counts as on time)."""
    return (
        F.when(delay <= 0, ON_TIME)
        .when(delay <= MINOR_MAX_MIN, MINOR)
        .when(delay <= MODERATE_MAX_MIN, MODERATE)
        .otherwise(SEVERE)
    )


def delay_category_strict(delay: Column) -> Column:
    """Only exactly 0 is On-Time; negatives and fractions up to 30 are Minor."""
    return (
        F.when(delay == 0, ON_TIME)
        .when(delay <= MINOR_MAX_MIN, MINOR)
        .when(delay <= MODERATE_MAX_MIN, MODERATE)
        .otherwise(SEVERE)
    )


def revenue_tier(revenue: Column, mean: Column, factor: float = 1.5) -> Column:
    """HIGH at or above ``factor`` x mean, MEDIUM at or above the mean, else LOW (NULL too)."""
    return (
        F.when(revenue >= mean * F.lit(factor), "HIGH")
        .when(revenue >= mean, "MEDIUM")
        .otherwise("LOW")
    )
