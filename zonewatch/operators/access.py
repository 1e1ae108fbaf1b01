"""Audit of the request log against the API's access rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatch.functions.joins import salted_join
from zonewatch.sources.requests import path_only
from zonewatch.sources.tables import distinct_requests

# Method and path of requests for administrators only, and of those for any signed-in caller.
ADMIN_ONLY = (
    r"\A(?:\S* /api/admin(?:/.*)?|GET /api/(?:analytics/(?:summary|by-category|by-zone|trend)|dashboard/admin)"
    r"|POST /api/(?:alerts|safety/calculate/[^/]+|routes/calculate))\z"
)
SIGNED_IN = (
    r"\A(?:GET /api/(?:dashboard/user|incidents/my)|POST /api/incidents(?:/[^/]+/upvote)?"
    r"|(?:GET|POST) /api/emergency/contacts|DELETE /api/emergency/contacts/[^/]+)\z"
)


def refused_requests(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests that the rules refuse: request_id, user_id, the caller's stored role and the reason.

    The reason is unauthenticated where nobody was signed in, else forbidden
    where the caller is no administrator. A path's query string, letter case
    and one trailing slash don't matter.
    """
    asked = F.concat_ws(" ", "method", F.regexp_replace(F.lower(path_only(F.col("path"))), r"/\z", ""))
    for_admins = asked.rlike(ADMIN_ONLY)
    restricted = api_requests.where(for_admins | (asked.rlike(SIGNED_IN) & F.col("user_id").isNull()))
    judged = salted_join(
        distinct_requests(restricted).select("request_id", "user_id"), users.select("user_id", "role"), "user_id", F.col("request_id"),
        "left", restricted.select("user_id"),
    )
    refused = judged.where(F.col("user_id").isNull() | ~F.col("role").eqNullSafe(F.lit("ADMIN")))
    reason = F.when(F.col("user_id").isNull(), F.lit("unauthenticated")).otherwise(F.lit("forbidden"))
    return refused.select("request_id", "user_id", "role", reason.alias("reason"))
