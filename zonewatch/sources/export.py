"""Writing results as JSON documents: one object per line, nulls kept as null."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_documents(df: DataFrame, location: str) -> None:
    """Write each row as one JSON object per line.

    Keys are the column names; structs stay nested; NULL values are written
    as ``null`` instead of leaving the key out.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(location)


def write_json_column(df: DataFrame, column: str, location: str) -> None:
    """Write a column that already holds one JSON document per row, one per line."""
    df.select(column).write.mode("errorifexists").text(location)
