"""Streaming reads of stored tables and the common run-to-completion helper."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonewatch.sources.tables import SCHEMAS


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    files: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the files of one table in ``folder`` as a stream, with the table's declared schema.

    ``files`` is a glob of files, or of folders of files, in ``folder``, by
    default ``<name>*.parquet``; new ones are picked up as they arrive.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{folder.rstrip('/')}/{files or f'{name}*.parquet'}")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started in this block keep their state in RocksDB, on disk, and checkpoint only what changed.

    The default store holds all state in memory, which keys without end
    (every report or request id seen) would fill.
    """
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
