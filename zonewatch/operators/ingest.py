"""Validate logged write submissions and append the accepted ones with new keys.

Each submission is decided exactly once: accepted with a new key, or
rejected with its first failing reason. Reasons are checked in a fixed order
(unauthenticated, malformed, missing_field, invalid_value, too_long,
not_found, duplicate); rejected rows carry NULL in every column after the
reason. New keys continue from the largest existing key in request_id order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.functions import text
from zonewatch.functions.joins import left_join_known, salted_join
from zonewatch.functions.ordering import assign_ids
from zonewatch.session import materialize
from zonewatch.sources import requests as rq

#: Values of the hash by which alerts tell which reports they refer to.
REPORT_HASHES = 1 << 16
ACCEPTED = "accepted"
REJECTED = "rejected"

INCIDENT_OUT = [
    "report_id", "user_id", "zone_id", "category", "description", "is_anon", "upvotes", "status", "created_at",
]
ALERT_OUT = ["alert_id", "zone_id", "report_id", "message", "severity", "broadcast"]
CONTACT_OUT = ["contact_id", "user_id", "name", "phone", "relation"]
USER_OUT = ["user_id", "full_name", "email", "phone", "role", "created_at"]


def number_decisions(decided: DataFrame, new_key: str, base: DataFrame, columns: list[str], types: dict[str, str]) -> DataFrame:
    """Number accepted rows, blank rejected ones, and return the decision table.

    The decided rows are written once to the shared folder first: numbering
    reads them more than once, and each read would otherwise parse every
    body again.
    """
    decided = materialize(decided, "decided")
    accepted = assign_ids(decided.where(F.col("reason").isNull()), [F.col("request_id").asc()], base, new_key)
    head = ["request_id", "outcome", "reason"]
    acc = accepted.select(
        "request_id", F.lit(ACCEPTED).alias("outcome"), F.lit(None).cast("string").alias("reason"),
        *[F.col(c).cast(types[c]).alias(c) for c in columns],
    )
    rej = decided.where(F.col("reason").isNotNull()).select(
        "request_id", F.lit(REJECTED).alias("outcome"), "reason",
        *[F.lit(None).cast(types[c]).alias(c) for c in columns],
    )
    return acc.unionByName(rej).select(*head, *columns)


def _exists_marker(df: DataFrame, key: str, alias: str, marker: str) -> DataFrame:
    return df.select(F.col(key).alias(alias)).distinct().withColumn(marker, F.lit(True))


def is_anonymous(json_text: Column) -> Column:
    """Anonymous only for the number 1, true, or the string "1"."""
    return rq.json_number_equals(json_text, 1.0) | json_text.isin("true", '"1"')


def ingest_incidents(api_requests: DataFrame, zones: DataFrame, incidents: DataFrame) -> DataFrame:
    """Decide every logged incident submission; accepted rows get report ids after the largest existing."""
    decided = validate_incident_submissions(
        rq.submissions(api_requests, "POST", "/api/incidents"), zones, incidents
    )
    base = incidents.agg(F.max("report_id"))
    return number_decisions(decided, "report_id", base, INCIDENT_OUT, INCIDENT_TYPES)


INCIDENT_TYPES = {
    "report_id": "bigint", "user_id": "bigint", "zone_id": "bigint", "category": "string",
    "description": "string", "is_anon": "int", "upvotes": "bigint", "status": "string",
    "created_at": "timestamp_ntz",
}


def validate_incident_submissions(subs: DataFrame, zones: DataFrame, incidents: DataFrame) -> DataFrame:
    """Reasons and typed values for incident submissions (as returned by ``rq.submissions``), also of a stream.

    Submissions for zones that are busy in the stored ``incidents`` are split across tasks.
    """
    staged = rq.with_raw_fields(subs, ["zone_id", "category", "description", "is_anon"])
    parsed = staged.select(
        "request_id",
        "received_at",
        "status",
        F.col("user_id").alias("_caller"),
        (rq.is_falsy(rq.raw("zone_id")) | rq.is_falsy(rq.raw("category")) | rq.is_falsy(rq.raw("description"))).alias(
            "_missing"
        ),
        text.leading_int(rq.value_text(rq.raw("zone_id"))).alias("zone_id"),
        rq.value_text(rq.raw("category")).alias("category"),
        rq.value_text(rq.raw("description")).alias("description"),
        F.coalesce(is_anonymous(rq.raw("is_anon")), F.lit(False)).alias("_anon"),
    )
    known = _exists_marker(zones, "zone_id", "zone_id", "_zone_known")
    joined = salted_join(parsed, known, "zone_id", F.col("request_id"), "left", probe=incidents.select("zone_id"))
    reason = (
        F.when(F.col("status") != F.lit("ok"), F.lit("malformed"))
        .when(F.col("_caller").isNull(), F.lit("unauthenticated"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(~F.coalesce(F.col("category").isin(*text.CATEGORIES), F.lit(False)), F.lit("invalid_value"))
        .when(F.col("zone_id").isNull(), F.lit("invalid_value"))
        .when(F.octet_length(F.col("description")) > F.lit(1000), F.lit("too_long"))
        .when(F.col("_zone_known").isNull(), F.lit("not_found"))
    )
    return joined.select(
        "request_id",
        reason.alias("reason"),
        F.when(F.col("_anon"), F.lit(None).cast("bigint")).otherwise(F.col("_caller")).alias("user_id"),
        "zone_id",
        "category",
        "description",
        F.when(F.col("_anon"), F.lit(1)).otherwise(F.lit(0)).alias("is_anon"),
        F.lit(0).cast("bigint").alias("upvotes"),
        F.lit("PENDING").alias("status"),
        F.col("received_at").alias("created_at"),
    )


def ingest_alerts(api_requests: DataFrame, zones: DataFrame, incidents: DataFrame, alerts: DataFrame) -> DataFrame:
    """Decide every logged alert submission; accepted rows get alert ids after the largest existing."""
    subs = rq.with_raw_fields(
        rq.submissions(api_requests, "POST", "/api/alerts"), ["zone_id", "message", "severity", "report_id"]
    )
    given = subs.withColumn("_report_given", ~rq.is_falsy(rq.raw("report_id")))
    parsed = given.select(
        "request_id",
        "received_at",
        "status",
        (rq.is_falsy(rq.raw("zone_id")) | rq.is_falsy(rq.raw("message")) | rq.is_falsy(rq.raw("severity"))).alias(
            "_missing"
        ),
        text.leading_int(rq.value_text(rq.raw("zone_id"))).alias("zone_id"),
        "_report_given",
        F.when(F.col("_report_given"), text.leading_int(rq.value_text(rq.raw("report_id")))).alias("report_id"),
        rq.value_text(rq.raw("message")).alias("message"),
        rq.value_text(rq.raw("severity")).alias("severity"),
    )
    zones_known = _exists_marker(zones, "zone_id", "zone_id", "_zone_known")
    # Read twice below; bodies are parsed once.
    parsed = materialize(parsed, "alert submissions")
    # Only reports that share a hash with one asked for are shuffled. The hashes are few enough to be broadcast at any size.
    hashed = F.pmod(F.xxhash64("report_id"), F.lit(REPORT_HASHES)).alias("_hash")
    asked = F.broadcast(parsed.where(F.col("report_id").isNotNull()).select(hashed).distinct())
    candidates = incidents.select("report_id", hashed).join(asked, "_hash", "left_semi")
    reports_known = _exists_marker(candidates, "report_id", "report_id", "_report_known")
    joined = left_join_known(parsed.join(zones_known, "zone_id", "left"), reports_known, "report_id", F.col("request_id"))
    reason = (
        F.when(F.col("status") != F.lit("ok"), F.lit("malformed"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(~F.coalesce(F.col("severity").isin(*text.SEVERITIES), F.lit(False)), F.lit("invalid_value"))
        .when(F.col("zone_id").isNull(), F.lit("invalid_value"))
        .when(F.col("_report_given") & F.col("report_id").isNull(), F.lit("invalid_value"))
        .when(F.octet_length(F.col("message")) > F.lit(500), F.lit("too_long"))
        .when(F.col("_zone_known").isNull(), F.lit("not_found"))
        .when(F.col("_report_given") & F.col("_report_known").isNull(), F.lit("not_found"))
    )
    decided = joined.select(
        "request_id", reason.alias("reason"), "zone_id", "report_id", "message", "severity",
        F.col("received_at").alias("broadcast"),
    )
    types = {
        "alert_id": "bigint", "zone_id": "bigint", "report_id": "bigint", "message": "string",
        "severity": "string", "broadcast": "timestamp_ntz",
    }
    return number_decisions(decided, "alert_id", alerts.agg(F.max("alert_id")), ALERT_OUT, types)


def ingest_contacts(api_requests: DataFrame, users: DataFrame, contacts: DataFrame) -> DataFrame:
    """Decide every logged emergency-contact submission; values are stored as sent."""
    subs = rq.with_raw_fields(
        rq.submissions(api_requests, "POST", "/api/emergency/contacts"), ["name", "phone", "relation"]
    )
    parsed = subs.select(
        "request_id",
        "status",
        "user_id",
        (rq.is_falsy(rq.raw("name")) | rq.is_falsy(rq.raw("phone")) | rq.is_falsy(rq.raw("relation"))).alias("_missing"),
        rq.value_text(rq.raw("name")).alias("name"),
        rq.value_text(rq.raw("phone")).alias("phone"),
        rq.value_text(rq.raw("relation")).alias("relation"),
    )
    owners = _exists_marker(users, "user_id", "user_id", "_owner_known")
    joined = parsed.join(owners, "user_id", "left")
    too_long = (
        (F.octet_length("name") > 100) | (F.octet_length("phone") > 20) | (F.octet_length("relation") > 50)
    )
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("unauthenticated"))
        .when(F.col("status") != F.lit("ok"), F.lit("malformed"))
        .when(F.col("_missing"), F.lit("missing_field"))
        .when(~F.coalesce(F.col("relation").isin(*text.RELATIONS), F.lit(False)), F.lit("invalid_value"))
        .when(F.coalesce(too_long, F.lit(False)), F.lit("too_long"))
        .when(F.col("_owner_known").isNull(), F.lit("not_found"))
    )
    decided = joined.select("request_id", reason.alias("reason"), "user_id", "name", "phone", "relation")
    types = {"contact_id": "bigint", "user_id": "bigint", "name": "string", "phone": "string", "relation": "string"}
    return number_decisions(decided, "contact_id", contacts.agg(F.max("contact_id")), CONTACT_OUT, types)


# Sign-ups ------------------------------------------------------------------------

EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"
PHONE_PATTERN = r"^[0-9 +\-()]{7,20}\z"
MAX_NAME_CHARS = 100


def _form_text(raw: Column) -> Column:
    """A sign-up field as text; absent counts as empty, other values as their JSON text."""
    return F.coalesce(rq.value_text(raw), F.lit(""))


def validate_registrations(api_requests: DataFrame) -> DataFrame:
    """Check and normalise logged sign-up forms, keeping the first error per field."""
    subs = rq.submissions(api_requests, "POST", "/api/auth/register").where(F.col("status") == F.lit("ok"))
    staged = rq.with_raw_fields(subs, ["full_name", "email", "phone", "role"]).select(
        "request_id",
        "received_at",
        text.trim_space(_form_text(rq.raw("full_name"))).alias("full_name"),
        text.trim_space(_form_text(rq.raw("email"))).alias("_email"),
        text.trim_space(_form_text(rq.raw("phone"))).alias("phone"),
        _form_text(rq.raw("role")).alias("role"),
    )
    name, email, phone, role = F.col("full_name"), F.col("_email"), F.col("phone"), F.col("role")
    errors = F.map_filter(
        F.create_map(
            F.lit("full_name"),
            F.when(name == "", F.lit("required")).when(F.char_length(name) > MAX_NAME_CHARS, F.lit("too_long")),
            F.lit("email"),
            F.when(email == "", F.lit("required")).when(~email.rlike(EMAIL_PATTERN), F.lit("invalid")),
            F.lit("phone"),
            F.when(phone == "", F.lit("required")).when(~phone.rlike(PHONE_PATTERN), F.lit("invalid")),
            F.lit("role"),
            F.when(role == "", F.lit("required")).when(~role.isin(*text.ROLES), F.lit("invalid")),
        ),
        lambda k, v: v.isNotNull(),
    )
    checked = staged.withColumn("errors", errors)
    return checked.select(
        "request_id",
        "full_name",
        F.lower(email).alias("email"),
        "phone",
        "role",
        "errors",
        (F.size("errors") == 0).alias("valid"),
        "received_at",
    )


def register_users(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Create accounts from valid sign-ups; an e-mail already stored or taken earlier in the batch is a duplicate."""
    forms = validate_registrations(api_requests)
    # The earliest valid request of each e-mail that is still free, joined
    # back on request_id. Stored e-mails meet one row per e-mail, so a popular
    # one does not skew a join. Validity is folded into the aggregate rather
    # than filtered first, so the parsed form is not re-derived inside a
    # pushed-down filter.
    first = (
        forms.groupBy("email")
        .agg(F.min(F.when(F.col("valid"), F.col("request_id"))).alias("request_id"))
        .where(F.col("request_id").isNotNull())
    )
    free = first.join(users.select("email"), "email", "left_anti").select("request_id", F.lit(True).alias("_free"))
    decided = (
        forms.join(free, "request_id", "left")
        .withColumn("reason", F.when(~F.col("valid"), F.lit("invalid")).when(F.col("_free").isNull(), F.lit("duplicate")))
        .withColumnRenamed("received_at", "created_at")
    )
    types = {
        "user_id": "bigint", "full_name": "string", "email": "string", "phone": "string", "role": "string",
        "created_at": "timestamp_ntz",
    }
    return number_decisions(decided, "user_id", users.agg(F.max("user_id")), USER_OUT, types)


def accepted_rows(decisions: DataFrame, columns: list[str]) -> DataFrame:
    """The rows to append to the stored table."""
    return decisions.where(F.col("outcome") == F.lit(ACCEPTED)).select(*columns)


def rejected_rows(decisions: DataFrame) -> DataFrame:
    """The quarantine: rejected requests with their reason."""
    return decisions.where(F.col("outcome") == F.lit(REJECTED)).select("request_id", "reason")
