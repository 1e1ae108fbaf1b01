"""Shared zone rules as column expressions: score, flag, grade, map tier and colour band.

Batch and streaming jobs use the same expressions, so a recount and a
continuous upkeep cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring rule: every report in a zone costs 10 points from 100, floored at 0;
# a zone is high risk below 40.
FULL_SCORE = 100.0
POINTS_PER_REPORT = 10.0
HIGH_RISK_BELOW = 40.0

# Letter grades by lower bound of the stored score: A from 80, B from 60, C from 40, else D.
GRADE_BOUNDS = (("A", 80.0), ("B", 60.0), ("C", 40.0))

# Map tier (with marker radius in metres) and colour band of the score pages.
TIER_RADIUS = {"high": 600, "medium": 500, "safe": 450}
MEDIUM_TIER_BELOW = 60.0
RED_BAND_BELOW = 40.0
AMBER_BAND_BELOW = 70.0


def score_from_count(n: Column) -> Column:
    """max(0, 100 - 10n) as a double; a missing count is zero reports."""
    n = F.coalesce(n, F.lit(0)).cast("double")
    return F.greatest(F.lit(0.0), F.lit(FULL_SCORE) - F.lit(POINTS_PER_REPORT) * n)


def high_risk_from_score(score: Column) -> Column:
    return F.when(score < F.lit(HIGH_RISK_BELOW), F.lit(1)).otherwise(F.lit(0)).cast("int")


def grade(score: Column) -> Column:
    """Letter grade of a score; a NULL score grades D."""
    expr = F.when(score >= F.lit(GRADE_BOUNDS[0][1]), F.lit(GRADE_BOUNDS[0][0]))
    for letter, bound in GRADE_BOUNDS[1:]:
        expr = expr.when(score >= F.lit(bound), F.lit(letter))
    return expr.otherwise(F.lit("D"))


def is_flagged(flag: Column) -> Column:
    """The stored flag is set (a NULL flag is not)."""
    return F.coalesce(flag == F.lit(1), F.lit(False))


def tier(score: Column, flag: Column) -> Column:
    s = F.coalesce(score, F.lit(0.0))
    return (
        F.when(is_flagged(flag), F.lit("high"))
        .when(s < F.lit(MEDIUM_TIER_BELOW), F.lit("medium"))
        .otherwise(F.lit("safe"))
    )


def tier_radius(tier_col: Column) -> Column:
    expr = None
    for name, radius in TIER_RADIUS.items():
        expr = (F.when if expr is None else expr.when)(tier_col == F.lit(name), F.lit(radius))
    return expr.cast("int")


def band(score: Column, flag: Column) -> Column:
    s = F.coalesce(score, F.lit(0.0))
    return (
        F.when(is_flagged(flag) | (s < F.lit(RED_BAND_BELOW)), F.lit("red"))
        .when(s < F.lit(AMBER_BAND_BELOW), F.lit("amber"))
        .otherwise(F.lit("green"))
    )


def badge(flag: Column) -> Column:
    return F.when(is_flagged(flag), F.lit("HIGH RISK")).otherwise(F.lit("SAFE"))


def placeable(lat: Column, lng: Column) -> Column:
    """The map can place a zone whose coordinates are both present and non-zero."""
    return (
        lat.isNotNull() & lng.isNotNull() & (lat != F.lit(0.0)) & (lng != F.lit(0.0))
    )
