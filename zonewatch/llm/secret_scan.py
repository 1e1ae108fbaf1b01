"""Secrets in documents, found by scanning each distinct text once for each version of a rule.

Texts are addressed by their SHA-256, as blobs. A ledger keeps what was found
in which blob under which version of which rule. A scan reads only the pairs of
blob and rule version that the ledger lacks, and the findings are joined back
to every document, or version of one, that holds the blob. When a rule
changes, only that rule runs again; when documents are added or copied, only
new texts are read.

Everything is a DataFrame expression. ``regexp_extract_all`` gives texts, not
places, so each match is taken with all text since the last one: their lengths
add up to the places.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret. A match counts if group ``group`` of ``pattern`` has ``least`` characters or more."""

    name: str
    version: int
    #: A cheap pattern that every text with a match has.
    hint: str
    pattern: str
    group: int
    least: int


ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
#: Values assigned to names of secrets, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", 1, r"(?i)(?:passw|secret|token|api_?key)[a-z]*[\"']?\x20*[:=]", ASSIGNED, 2, 8),
    Rule("access", 1, "AKIA[A-Z0-9]", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, "[0-9a-f]{32}", "[0-9a-f]+", 0, 32),
)
#: Also the first lines of private keys.
RULES = (*BASE_RULES, Rule("private_key", 1, "-----BEGIN", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1))


def spans(text: Column, rule: Rule) -> Column:
    """Places of a rule's matches: an array of structs (start, end) in code points, end exclusive."""
    # \G ties each match to the end of the last one, so a text's tail is searched once.
    around = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    steps, found = (F.regexp_extract_all(text, around, F.lit(k)) for k in (0, 2))
    fits = (lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least) if rule.group else (
        lambda m: F.length(m) >= rule.least
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state: Column, own: Column) -> Column:
        end = state["at"] + F.length(own["step"])
        span = F.struct((end - F.length(own["match"])).alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(fits(own["match"]), F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    pairs = F.zip_with(steps, found, lambda s, m: F.struct(s.alias("step"), m.alias("match")))
    return F.when(F.regexp_like(text, F.lit(rule.hint)), F.aggregate(pairs, start, step, lambda s: s["found"])).otherwise(start["found"])


def scan(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New rows of the ledger: blob, rule, version and spans for each pair that ``ledger`` lacks.

    NULL texts count as empty. A text without secrets also gets its rows, so it is not read again.
    """
    text = F.coalesce("text", F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    seen = F.array().cast("array<string>")
    if ledger is not None:
        pair = F.concat_ws("@", "rule", "version")
        blobs = blobs.join(ledger.groupBy("blob").agg(F.collect_set(pair).alias("seen")), "blob", "left")
        seen = F.coalesce("seen", seen)
    found = [
        F.when(
            ~F.array_contains(seen, f"{r.name}@{r.version}"),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), spans(F.col("text"), r).alias("spans")),
        )
        for r in rules
    ]
    return blobs.select("blob", F.explode(F.array_compact(F.array(*found))).alias("found")).select("blob", "found.*")


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of every row: doc_id and secrets, an array of structs (start, kind, end, rule) in order.

    ``ledger`` holds earlier results of ``scan``; older versions of the rules
    in it are ignored. ``kind`` is the rule's place in ``rules``. NULL and
    empty texts have no secrets. Repeated rows each get theirs.
    """
    entries = scan(docs, ledger, rules)
    if ledger is not None:
        entries = entries.unionByName(ledger.select(entries.columns))
    return _at_documents(docs, entries, rules)


def find_new_secrets(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of every row, as ``find_secrets`` gives them, with a ledger kept as a table at ``path``.

    Only pairs of text and rule version that the table lacks are scanned; they
    are appended to it. The table is made if it doesn't exist. One run at a
    time may append. A run that failed can be repeated: what it had not yet
    appended is scanned again.
    """
    spark, shape = docs.sparkSession, scan(docs, rules=rules).schema
    spark.createDataFrame([], shape).write.mode("ignore").parquet(path)
    scan(docs, spark.read.schema(shape).parquet(path), rules).write.mode("append").parquet(path)
    return _at_documents(docs, spark.read.schema(shape).parquet(path), rules)


def _at_documents(docs: DataFrame, entries: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Join the ledger's entries back to every row that holds their text."""
    kinds = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.name}@{r.version}", i)])
    kind = F.element_at(kinds, F.concat_ws("@", "rule", "version"))
    placed = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("kind"), s["end"].alias("end"), F.col("rule")))
    found = (
        entries.where(F.size("spans") > 0).withColumn("kind", kind).where("kind is not null")
        .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list(placed))).alias("secrets"))
    )
    paths = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    none = F.array().cast(found.schema["secrets"].dataType)
    return paths.join(found, "blob", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))
