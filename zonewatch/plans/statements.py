"""DuckDB statements of what the jobs return, over views named after the tables.

Each statement lives in ``zonewatch/operators/sql/<job>.sql`` beside the
operators and states the job's full result (row order aside). Streaming
jobs that must end equal to a batch job share that job's statement.
"""

from __future__ import annotations

from importlib import resources

# Streaming jobs whose final result equals a batch job's.
STREAM_EQUALS = {
    "stream_alert_feed": "alert_feed",
    "stream_request_quota": "request_quota",
    "stream_ingest_incidents": "ingest_incidents",
}


def statement(name: str) -> str:
    return resources.files("zonewatch.operators").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def statement_names() -> list[str]:
    folder = resources.files("zonewatch.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def duckdb_statements() -> dict[str, str]:
    out = {name: statement(name) for name in statement_names()}
    for stream, batch in STREAM_EQUALS.items():
        if batch in out:
            out[stream] = out[batch]
    return out
