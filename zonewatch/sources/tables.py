"""Typed scans of the stored tables and of the web API's logs.

Every table is read with a declared schema: nothing is inferred, and a file
whose columns cannot be read as the declared types fails the read. The user
table never carries a password column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column names and types of the six stored tables, the two logs and
# the starter-zone list. Timestamps carry no time zone and are read as UTC.
SCHEMAS: dict[str, str] = {
    "zones": (
        "zone_id BIGINT, area_name STRING, latitude DOUBLE, longitude DOUBLE, "
        "safety_score DOUBLE, is_high_risk INT"
    ),
    "users": (
        "user_id BIGINT, full_name STRING, email STRING, phone STRING, role STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "incidents": (
        "report_id BIGINT, user_id BIGINT, zone_id BIGINT, category STRING, description STRING, "
        "is_anon INT, upvotes BIGINT, status STRING, created_at TIMESTAMP_NTZ"
    ),
    "contacts": "contact_id BIGINT, user_id BIGINT, name STRING, phone STRING, relation STRING",
    "alerts": (
        "alert_id BIGINT, zone_id BIGINT, report_id BIGINT, message STRING, severity STRING, "
        "broadcast TIMESTAMP_NTZ"
    ),
    "routes": (
        "route_id BIGINT, start_zone BIGINT, end_zone BIGINT, safety_rate DOUBLE, "
        "last_calc TIMESTAMP_NTZ"
    ),
    "api_requests": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, ip STRING, user_id BIGINT, method STRING, "
        "path STRING, content_type STRING, body STRING"
    ),
    "trip_requests": "request_id BIGINT, requested_at TIMESTAMP_NTZ, start_zone BIGINT, end_zone BIGINT",
    "zone_seed": (
        "seed_order INT, area_name STRING, latitude DOUBLE, longitude DOUBLE, "
        "safety_score DOUBLE, is_high_risk INT"
    ),
}

STORED_TABLES = ("zones", "users", "incidents", "contacts", "alerts", "routes")

# The first column of each table is its key.
KEYS: dict[str, str] = {name: ddl.split(" ", 1)[0] for name, ddl in SCHEMAS.items()}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table stored as ``<root>/<name>.<fmt>`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(root, name, fmt))


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    dbtable: str | None = None,
    partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table from a relational database in parallel, split on its key.

    The key's range is read first; then ``partitions`` range queries on the
    key run in parallel. Columns are cast to the declared types, and a
    password column, if the table has one, is never selected.
    """
    props = dict(properties or {})
    source = dbtable or name
    key = KEYS[name]
    columns = [c.split(" ", 1)[0] for c in SCHEMAS[name].split(", ")]
    query = f"(SELECT {', '.join(columns)} FROM {source}) t"
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) lo, MAX({key}) hi FROM {source}) b", properties=props).collect()[0]
    if bounds["lo"] is None:
        return spark.createDataFrame([], SCHEMAS[name])
    raw = spark.read.jdbc(
        url, query, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions, properties=props,
    )
    typed = [F.col(c).cast(t).alias(c) for c, t in (c.split(" ", 1) for c in SCHEMAS[name].split(", "))]
    return raw.select(*typed)


class Tables:
    """Lazy, typed access to the tables of one folder: ``Tables(spark, root).incidents``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.fmt)


def distinct_reports(incidents: DataFrame) -> DataFrame:
    """One row per report_id.

    A report delivered twice arrives as an exact copy, so keeping any row per
    key is exact. Column pruning reaches through the deduplication, so a
    caller that needs two columns shuffles only those two.
    """
    return incidents.dropDuplicates(["report_id"])


def distinct_requests(api_requests: DataFrame) -> DataFrame:
    """One row per request_id of the request log (logged copies collapse)."""
    return api_requests.dropDuplicates(["request_id"])


def load_tables(spark: SparkSession, source_root: str, target_root: str, fmt: str = "parquet") -> DataFrame:
    """Load the six stored tables with declared schemas, drop exact repeated rows, write them typed.

    Returns one row per table: rows read, rows written and distinct keys of
    the written table. Rows that share a key but differ elsewhere are all
    kept; only exact copies collapse.
    """
    reports = []
    for name in STORED_TABLES:
        present = spark.read.format(fmt).load(table_path(source_root, name, fmt)).columns
        declared = [c.split(" ", 1)[0] for c in SCHEMAS[name].split(", ")]
        if missing := [c for c in declared if c not in present]:
            raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
        raw = read_table(spark, source_root, name, fmt)
        raw.dropDuplicates().write.mode("errorifexists").parquet(table_path(target_root, name))
        written = read_table(spark, target_root, name)
        read_count = raw.agg(F.count(F.lit(1)).alias("input_rows"))
        write_count = written.agg(
            F.count(F.lit(1)).alias("output_rows"),
            F.count_distinct(F.col(KEYS[name])).alias("distinct_keys"),
        )
        reports.append(
            read_count.crossJoin(write_count).select(
                F.lit(name).alias("table_name"), "input_rows", "output_rows", "distinct_keys"
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
