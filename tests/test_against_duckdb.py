"""Every job with a DuckDB statement returns the statement's rows (order aside).

Run on the smallest scale and on the copy of the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark

from zonewatch.plans import jobs, statements, streams

STATEMENTS = statements.duckdb_statements()


def _job(name: str):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = rows_of_spark(_job(name)(spark, root))
    want = rows_of_duck(duck(root), STATEMENTS[name])
    assert got == want, diff(got, want)
