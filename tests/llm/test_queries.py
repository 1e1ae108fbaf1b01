"""The jobs' digests against plain Python over the smallest tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from zonewatch.llm import queries, secret_scan


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_kept_words(spark, folder, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words = re.findall("[^\x20\x09-\x0d]+", texts[i])
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        want[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert {r[0]: tuple(r)[1:4] for r in queries.repeated_passages(spark, folder).collect()} == want


def test_places_of_secrets(spark, data_dir):
    folder = f"{data_dir}/sf0.01"  # the smaller tables hold no secrets
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    patterns = {
        "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
    }
    found = 0
    for r in queries.document_secrets(spark, folder).collect():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least)) in enumerate(patterns.items())
            for m in re.finditer(pattern, texts[r["doc_id"]], re.A) if len(m[group]) >= least
        ]
        counts = tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) == (*counts, sha(",".join(s[2] for s in sorted(spans))))
        assert {s[2] for s in spans} <= set(r["spans"].split(","))
        found += len(spans)
    assert found


def test_every_third_label_is_held_out(spark, folder, texts):
    rows = queries.document_quality(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)


def test_a_second_secret_scan_reads_only_what_is_new(spark, data_dir, scratch):
    ledger, folder = f"{scratch}/ledger", f"{data_dir}/odd"
    want = queries.document_secrets(spark, folder)
    for _ in range(2):
        found = queries.document_secrets(spark, folder, ledger)
        assert found.exceptAll(want).isEmpty() and found.count() == want.count()
        entries = spark.read.parquet(ledger)
        texts = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("count(distinct coalesce(text, ''))").first()[0]
        assert entries.count() == texts * len(secret_scan.RULES)
    # A text made up for the test.
    more = spark.createDataFrame([(1, "password = abcdefgh1"), (2, None)], "doc_id long, text string")
    assert [len(r["secrets"]) for r in secret_scan.find_new_secrets(more, ledger).orderBy("doc_id").collect()] == [1, 0]
    assert spark.read.parquet(ledger).count() - texts * len(secret_scan.RULES) in (4, 8)  # an empty text may be known
