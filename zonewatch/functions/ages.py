"""Relative ages of reports as the feed and search pages write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit lengths in seconds for the long form, largest first.
LONG_UNITS = (("years", 31536000), ("months", 2592000), ("days", 86400), ("hours", 3600), ("minutes", 60))


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def long_age(created_at: Column, as_of: Column) -> Column:
    """'N units ago' for the first unit whose ratio is strictly above 1, else 'N seconds ago'."""
    s = seconds_between(created_at, as_of)
    expr = None
    for unit, length in LONG_UNITS:
        ratio = s / F.lit(float(length))
        text = F.concat(F.floor(ratio).cast("string"), F.lit(f" {unit} ago"))
        expr = (F.when if expr is None else expr.when)(ratio > F.lit(1.0), text)
    return F.when(
        created_at.isNotNull(),
        expr.otherwise(F.concat(F.floor(s).cast("string"), F.lit(" seconds ago"))),
    )


def short_age(created_at: Column, as_of: Column) -> Column:
    """'just now', 'Nm ago', 'Nh ago' or 'Nd ago' from whole seconds."""
    s = F.floor(seconds_between(created_at, as_of))
    return (
        F.when(created_at.isNull(), F.lit(None).cast("string"))
        .when(s < 60, F.lit("just now"))
        .when(s < 3600, F.concat(F.floor(s / 60).cast("string"), F.lit("m ago")))
        .when(s < 86400, F.concat(F.floor(s / 3600).cast("string"), F.lit("h ago")))
        .otherwise(F.concat(F.floor(s / 86400).cast("string"), F.lit("d ago")))
    )
