"""User-facing listings: contacts, profile cards, the administrator's user list, sign-in lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.functions import text
from zonewatch.sources import requests as rq


def user_contacts(contacts: DataFrame, users: DataFrame) -> DataFrame:
    """Every contact whose owner exists, by owner then contact_id."""
    return (
        contacts.select("user_id", "contact_id", "name", "phone", "relation")
        .join(users.select("user_id"), "user_id", "left_semi")
        .orderBy("user_id", "contact_id")
    )


def user_profiles(users: DataFrame) -> DataFrame:
    """Profile cards: phone or 'N/A', role label and the upper-cased first code point of the name."""
    phone = F.when(F.col("phone").isNull() | (F.col("phone") == F.lit("")), F.lit("N/A")).otherwise(F.col("phone"))
    return users.select(
        "user_id",
        "full_name",
        "email",
        phone.alias("phone"),
        "role",
        text.first_underscore_to_space(F.col("role")).alias("role_label"),
        F.upper(F.substring(F.col("full_name"), 1, 1)).alias("initial"),
    )


def list_users(users: DataFrame) -> DataFrame:
    """The administrator's user list without phone numbers, newest accounts first."""
    return users.select("user_id", "full_name", "email", "role", "created_at").orderBy(
        F.col("created_at").desc_nulls_first(), F.col("user_id").asc()
    )


def login_lookups(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Match each logged sign-in attempt to the account its trimmed, lower-cased e-mail names.

    Several accounts with the same stored e-mail resolve to the lowest
    user_id. Passwords are never read.
    """
    attempts = rq.with_raw_fields(
        rq.submissions(api_requests, "POST", "/api/auth/login").where(F.col("status") == F.lit("ok")), ["email"]
    )
    raw = rq.raw("email")
    email = F.when(rq.is_string(raw), F.lower(text.trim_space(rq.value_text(raw))))
    tried = attempts.select("request_id", email.alias("email"))
    accounts = (
        users.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min_by(F.struct("user_id", "full_name", "role"), F.col("user_id")).alias("_u"))
    )
    return tried.join(accounts, "email", "left").select(
        "request_id", "email", F.col("_u.user_id").alias("user_id"), F.col("_u.full_name").alias("full_name"),
        F.col("_u.role").alias("role"),
    )
