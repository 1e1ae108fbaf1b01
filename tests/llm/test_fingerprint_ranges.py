"""Documents are compared with their successors in any number of ranges, and the plan stays small."""

from __future__ import annotations

import time

from zonewatch.llm.fingerprints import compare_with_next


def test_results_do_not_depend_on_the_number_of_ranges(spark):
    rows = [(7 * i if i else None, f"made up text number {i} " * (i % 5)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = sorted(map(str, compare_with_next(docs, 1).collect()))
    assert len(one) == 300
    for parts in (2, 13, 299):
        assert sorted(map(str, compare_with_next(docs, parts).collect())) == one


def test_very_many_ranges_are_planned_in_seconds(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "cast(id as string) as text")
    started = time.perf_counter()
    compare_with_next(docs, 2000)._jdf.queryExecution().executedPlan()
    assert time.perf_counter() - started < 30
