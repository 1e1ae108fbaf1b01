"""Data-quality checks of the stored tables: declared rules, orphans, colliding e-mails, privacy audit.

Each check is one pass that emits only breaches: rules become an array of
possibly-NULL rule names per row, compacted and exploded, so clean rows
produce nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.functions import text
from zonewatch.functions.joins import distinct_few, join_few, salted_join
from zonewatch.session import materialize
from zonewatch.sources.tables import KEYS, distinct_reports

# Columns that may not be NULL, per table.
REQUIRED = {
    "users": ["user_id", "full_name", "email", "phone", "role", "created_at"],
    "zones": ["zone_id", "area_name", "latitude", "longitude"],
    "incidents": ["report_id", "category", "description"],
    "contacts": ["contact_id", "user_id", "name", "phone", "relation"],
    "alerts": ["alert_id", "zone_id", "message", "severity"],
    "routes": ["route_id", "start_zone", "end_zone", "safety_rate"],
}

# Longest values in UTF-8 bytes, per table and column.
MAX_BYTES = {
    "zones": {"area_name": 100},
    "users": {"full_name": 100, "email": 150, "phone": 20, "role": 20},
    "incidents": {"category": 50, "description": 1000, "status": 20},
    "contacts": {"name": 100, "phone": 20, "relation": 50},
    "alerts": {"message": 500, "severity": 20},
    "routes": {},
}

# Allowed values, per table and column; NULL passes.
ALLOWED = {
    "zones": {"is_high_risk": (0, 1)},
    "users": {"role": text.ROLES},
    "incidents": {"is_anon": (0, 1), "category": text.CATEGORIES, "status": text.STATUSES},
    "contacts": {},
    "alerts": {"severity": text.SEVERITIES},
    "routes": {},
}

# Foreign keys: (child table, column, parent table, parent key).
REFERENCES = [
    ("incidents", "user_id", "users", "user_id"),
    ("incidents", "zone_id", "zones", "zone_id"),
    ("contacts", "user_id", "users", "user_id"),
    ("alerts", "zone_id", "zones", "zone_id"),
    ("alerts", "report_id", "incidents", "report_id"),
    ("routes", "start_zone", "zones", "zone_id"),
    ("routes", "end_zone", "zones", "zone_id"),
]


def _row_rules(table: str) -> list[Column]:
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED[table]]
    rules += [
        F.when(F.octet_length(F.col(c)) > F.lit(limit), F.lit(f"too_long:{c}"))
        for c, limit in MAX_BYTES[table].items()
    ]
    rules += [
        F.when(~F.col(c).isin(*values), F.lit(f"check:{c}")) for c, values in ALLOWED[table].items()
    ]
    return rules


def table_breaches(df: DataFrame, table: str) -> DataFrame:
    """(table_name, key, rule) for each breach of one table's declared rules."""
    key = KEYS[table]
    key_text = F.col(key).cast("string")
    per_row = df.select(
        F.lit(table).alias("table_name"),
        key_text.alias("key"),
        F.explode(F.array_compact(F.array(*_row_rules(table)))).alias("rule"),
    )
    duplicates = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.lit(table).alias("table_name"), key_text.alias("key"), F.lit("primary_key").alias("rule"))
    )
    out = per_row.unionByName(duplicates)
    if table == "users":
        shared = (
            df.where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select("email")
        )
        clash = df.join(shared, "email", "left_semi").select(
            F.lit(table).alias("table_name"), key_text.alias("key"), F.lit("unique_email").alias("rule")
        )
        out = out.unionByName(clash)
    return out


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every breach of not-null, length, allowed-value, primary-key and unique e-mail rules."""
    out = None
    for table in REQUIRED:
        part = table_breaches(tables[table], table)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _without_parent(children: DataFrame, child: str, column: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL ``column`` names no parent. A parent of a large share of the rows is split across tasks."""
    keys = parents.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return salted_join(children.where(F.col(column).isNotNull()), keys, column, F.col(KEYS[child]), "left_anti")


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, for all seven references."""
    out = None
    for child, column, parent, parent_key in REFERENCES:
        orphans = _without_parent(tables[child], child, column, tables[parent], parent_key).select(
            F.lit(child).alias("child_table"),
            F.col(KEYS[child]).alias("child_key"),
            F.lit(column).alias("fk_column"),
            F.col(column).alias("fk_value"),
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out.distinct()


def judge_rows(rows: DataFrame, table: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """The table's distinct rows with ``reason``: why a database with the declared rules refuses a row, else NULL.

    The first that applies: constraint (a NULL, length or allowed-value rule),
    duplicate (the e-mail of a sound user with a lower user_id), or reference
    (a parent that isn't among the ``accepted`` rows of its table).
    """
    key = KEYS[table]
    broken = F.size(F.array_compact(F.array(*_row_rules(table)))) > 0
    judged = rows.withColumn("reason", F.when(broken, F.lit("constraint")))
    sound = judged.where("reason is null")
    refused = None
    if table == "users":
        first = sound.groupBy("email").agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        refused = sound.join(first, "email").where(F.col(key) > F.col("_first")).select(key, F.lit("duplicate").alias("_reason"))
    for child, column, parent, parent_key in REFERENCES:
        if child == table:
            lost = _without_parent(sound.select(key, column), child, column, accepted[parent], parent_key)
            lost = lost.select(key, F.lit("reference").alias("_reason"))
            refused = lost if refused is None else refused.unionByName(lost)
    judged = distinct_few(judged, key)
    if refused is None:
        return judged
    # Keys alone are checked; the rows themselves stay where they are unless they are refused or repeated.
    refused = materialize(refused.distinct(), f"refused {table}")
    return join_few(judged, refused, key).withColumn("reason", F.coalesce("reason", "_reason")).drop("_reason")


def normalized_email(email: Column) -> Column:
    return F.lower(text.trim_space(email))


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Users whose trimmed, lower-cased e-mail is shared with another user, with the group size."""
    keyed = users.select("user_id", "email", normalized_email(F.col("email")).alias("normalized_email"))
    groups = (
        keyed.where(F.col("normalized_email").isNotNull())
        .groupBy("normalized_email")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return keyed.join(groups, "normalized_email").select("user_id", "email", "normalized_email", "group_size")


def anon_reports_with_user(incidents: DataFrame) -> DataFrame:
    """Anonymous reports that still store who filed them."""
    return distinct_reports(
        incidents.select("report_id", "user_id", "is_anon").where(
            (F.col("is_anon") == F.lit(1)) & F.col("user_id").isNotNull()
        )
    ).select("report_id", "user_id")
