"""The nightly cycle: ingest one day's submissions and changes, rescore zones, refresh feeds and dashboards.

The steps run in a fixed order, and each reads the versions the step before
produced:

1. Ingest: decide the day's incident, alert, contact, sign-up and trip
   submissions. Decisions are written, and accepted rows are written as new
   files beside the stored table, so an append never copies the table.
2. Changes: votes, role changes, contact deletions and account erasure are
   small change tables. Each stored table they touch is rewritten once,
   with all its changes applied in one pass: incidents (votes, then
   erasure), users (roles, then erasure) and contacts (deletions, then
   erasure).
3. Zones: rescore the zones the day's reports touched, then the zones named
   in the day's recalculation requests, and write zones once.
4. Feeds and dashboards: the public feed, alert feed, user and
   administrator dashboards and the report summary, from the final
   versions.

Everything lands under ``out``. The next versions of all six tables are in
``out/tables``, from which the next night starts. The result has one row per
written output: step number, step, output name and row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.operators import analytics, changes, feeds, ingest, routes, scores
from zonewatch.session import scratch_location
from zonewatch.sources.requests import rescoring_requests
from zonewatch.sources.tables import SCHEMAS, Tables, table_path


def latest_day(api_requests: DataFrame) -> dt.date:
    """The last calendar day present in the request log."""
    return api_requests.agg(F.max(F.to_date("received_at"))).collect()[0][0]


class _Outputs:
    """Writes the cycle's outputs and remembers them for the report."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out
        self.written: list[tuple[int, str, str, str]] = []

    def save(self, step: int, name: str, output: str, df: DataFrame) -> DataFrame:
        return self._write(step, name, output, df, f"{self.out}/{step}_{name}/{output}")

    def save_table(self, step: int, name: str, table: str, df: DataFrame) -> DataFrame:
        """Write a table's next version."""
        return self._write(step, name, table, df, table_path(f"{self.out}/tables", table))

    def _write(self, step: int, name: str, output: str, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(path)
        self.written.append((step, name, output, path))
        return self.spark.read.parquet(path)

    def report(self) -> DataFrame:
        parts = [
            self.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(step).alias("step"), F.lit(name).alias("name"), F.lit(output).alias("output"), "rows"
            )
            for step, name, output, path in self.written
        ]
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result


def _with_appended(spark: SparkSession, root: str, table: str, added_path: str) -> DataFrame:
    """A table version made of the stored file plus the files of newly appended rows."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(root, table), added_path)


def daily_batch_cycle(
    spark: SparkSession, root: str, day: dt.date | None = None, out: str | None = None, log_root: str | None = None
) -> DataFrame:
    """Run one night for ``day``, by default the last one in the request log.

    ``log_root`` is the folder with the request log, by default ``root``.
    """
    t = Tables(spark, root)
    out = out or scratch_location(spark, "daily_batch_cycle")
    requests = Tables(spark, log_root or root).api_requests
    day = day or latest_day(requests)
    log = requests.where(F.to_date("received_at") == F.lit(day))
    o = _Outputs(spark, out)

    # 1. Ingest. Alerts may name reports accepted moments before.
    decisions = o.save(1, "ingest", "incident_decisions", ingest.ingest_incidents(log, t.zones, t.incidents))
    o.save(1, "ingest", "incidents_added", ingest.accepted_rows(decisions, ingest.INCIDENT_OUT))
    incidents = _with_appended(spark, root, "incidents", f"{out}/1_ingest/incidents_added")
    new_reports = ingest.accepted_rows(decisions, ingest.INCIDENT_OUT)

    decisions = o.save(1, "ingest", "alert_decisions", ingest.ingest_alerts(log, t.zones, incidents, t.alerts))
    o.save(1, "ingest", "alerts_added", ingest.accepted_rows(decisions, ingest.ALERT_OUT))
    alerts = _with_appended(spark, root, "alerts", f"{out}/1_ingest/alerts_added")

    decisions = o.save(1, "ingest", "contact_decisions", ingest.ingest_contacts(log, t.users, t.contacts))
    o.save(1, "ingest", "contacts_added", ingest.accepted_rows(decisions, ingest.CONTACT_OUT))
    contacts = _with_appended(spark, root, "contacts", f"{out}/1_ingest/contacts_added")

    decisions = o.save(1, "ingest", "user_decisions", ingest.register_users(log, t.users))
    o.save(1, "ingest", "users_added", ingest.accepted_rows(decisions, ingest.USER_OUT))
    users = _with_appended(spark, root, "users", f"{out}/1_ingest/users_added")

    decisions = o.save(1, "ingest", "route_decisions", routes.calculate_routes(log, t.zones, t.routes))
    o.save(1, "ingest", "routes_added", ingest.accepted_rows(decisions, routes.ROUTE_COLUMNS))
    o.save_table(1, "ingest", "alerts", alerts)
    o.save_table(1, "ingest", "routes", _with_appended(spark, root, "routes", f"{out}/1_ingest/routes_added"))

    # 2. Changes: one rewrite per touched table.
    _, voted, _ = changes.apply_upvotes(incidents, log)
    _, with_roles, _ = changes.apply_role_changes(users, log)
    kept_contacts = changes.delete_contacts(contacts, log)
    _, next_users, next_contacts, next_incidents = changes.erase_users(with_roles, kept_contacts, voted, log)
    incidents = o.save_table(2, "changes", "incidents", next_incidents)
    users = o.save_table(2, "changes", "users", next_users)
    o.save_table(2, "changes", "contacts", next_contacts)

    # 3. Zones.
    touched = scores.refresh_touched_scores(t.zones, incidents, new_reports)
    requested = rescoring_requests(log).where(F.col("zone_id").isNotNull())
    _, next_zones = scores.recalculate_zone_scores(scores.apply_zone_values(t.zones, touched), incidents, requested)
    zones = o.save_table(3, "zones", "zones", next_zones)

    # 4. Feeds and dashboards.
    o.save(4, "feeds", "incident_feed", feeds.incident_feed(incidents, zones, users))
    o.save(4, "feeds", "alert_feed", feeds.alert_feed(alerts, zones))
    o.save(4, "feeds", "user_dashboard", analytics.user_dashboard(users, incidents))
    o.save(4, "feeds", "admin_dashboard", analytics.admin_dashboard(users, incidents))
    o.save(4, "feeds", "incident_summary", analytics.incident_summary(incidents))
    return o.report()
