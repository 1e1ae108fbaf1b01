"""Merging of accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.functions.joins import left_join_where, salted_join
from zonewatch.operators.quality import normalized_email
from zonewatch.sources.tables import distinct_reports


def merge_duplicate_accounts(users: DataFrame, incidents: DataFrame, contacts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Merge accounts whose trimmed, lower-cased e-mails are equal into the one with the lowest user_id.

    Returns (result, next_users, next_incidents, next_contacts). The result has
    a row for each removed account: its user_id, the one kept, their e-mail,
    and how many reports and contacts moved. Empty e-mails match nothing.
    """
    keyed = users.select("user_id", normalized_email(F.col("email")).alias("_email")).where("_email != ''")
    groups = keyed.groupBy("_email").agg(F.min("user_id").alias("kept_user_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    members = salted_join(keyed, groups, "_email", F.col("user_id")).select("user_id", "kept_user_id", F.col("_email").alias("_new_email"))
    removed = members.where("user_id != kept_user_id")

    def moved(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The rows under their kept owner, and how many each removed account had."""
        known = F.col("user_id").isNotNull()
        owners = removed.select(F.col("user_id").alias("_old"), F.col("kept_user_id").alias("_kept"))
        joined = left_join_where(rows, owners, "user_id", "_old", known, F.col(key), rows.select("user_id"))
        counts = rows.where(known).select(key, "user_id").dropDuplicates([key]).groupBy("user_id").agg(F.count(F.lit(1)).alias(f"_{key}"))
        return joined.withColumn("user_id", F.coalesce("_kept", "user_id")).select(rows.columns), counts

    next_incidents, reports = moved(distinct_reports(incidents), "report_id")
    next_contacts, owned = moved(contacts, "contact_id")
    named = users.join(members, "user_id", "left")
    next_users = named.where(F.col("kept_user_id").isNull() | (F.col("kept_user_id") == F.col("user_id"))).withColumn(
        "email", F.coalesce("_new_email", "email")
    ).select(users.columns)
    result = removed.join(reports, "user_id", "left").join(owned, "user_id", "left").select(
        "user_id", "kept_user_id", F.col("_new_email").alias("email"),
        F.coalesce("_report_id", F.lit(0)).cast("bigint").alias("reports_moved"),
        F.coalesce("_contact_id", F.lit(0)).cast("bigint").alias("contacts_moved"),
    )
    return result, next_users, next_incidents, next_contacts
