"""Rates at which to use documents so that a corpus meets target weights for its domains.

A document need not belong to one domain. A classifier, trained on a labelled
table, gives the probability of each domain. A document's tokens count for all
domains by these probabilities. Projected-gradient least squares then finds a
nonnegative rate for each document so that the expected tokens of each domain
match the targets.

The gradient of a document's rate is a weighted sum of the domains' errors,
with the document's probabilities as weights. So the rates never have to be
stored between steps: they follow from one number for each domain.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatch.llm.storage import stored

FEATURES = 1 << 12
STEPS = 50


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """For every row its doc_id, n_tokens (words) and posterior, an array with the probability of each domain.

    ``labelled`` has text and domain; rows with another domain or without a
    text are not learned from. Domains without any labelled row get
    probability 0. If there are none at all, all domains are equally likely.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counts = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="features")
    known = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    own = {r.domain: i for i, r in enumerate(known.select("domain").distinct().orderBy("domain").collect())}
    rows = docs.select("doc_id", words.alias("words"))
    size = F.size("words").cast("long").alias("n_tokens")
    if not own:
        return rows.select("doc_id", size, F.array(*[F.lit(1.0 / len(domains)) for _ in domains]).alias("posterior"))
    number = F.element_at(F.create_map(*[F.lit(x) for d, i in own.items() for x in (d, float(i))]), F.col("domain"))
    model = NaiveBayes(labelCol="label").fit(counts.transform(known.select(number.alias("label"), words.alias("words"))).select("label", "features"))
    scored = model.transform(counts.transform(rows)).withColumn("found", vector_to_array("probability"))
    posterior = F.array(*[F.col("found")[own[d]] if d in own else F.lit(0.0) for d in domains])
    return scored.select("doc_id", size, posterior.alias("posterior"))


def fit_rates(posteriors: DataFrame, targets: dict[str, float], total: float | None = None, least: float = 0.0) -> DataFrame:
    """Add ``rate`` so that the expected tokens of each domain are its share of ``total`` tokens.

    ``targets`` has a weight for each domain in the order of ``posterior``.
    ``total`` is by default what the table has; no rate is below ``least``.
    With ``least`` 1 and no ``total``, the total is the smallest for which no
    document has to be left out. Domains without tokens stay without.
    """
    domains = range(len(targets))
    weight = np.array(list(targets.values()), float) / (sum(targets.values()) or 1)
    tokens, have = F.col("n_tokens"), None
    have = np.array([x or 0.0 for x in posteriors.agg(*[F.sum(tokens * F.col("posterior")[k]) for k in domains]).first()])
    if total is None:
        total = float(max((h / w for h, w in zip(have, weight) if w), default=0)) if least >= 1 else float(have.sum())
    pull = np.zeros(len(weight))
    cells = [(i, j) for i in domains for j in domains if i <= j]
    for _ in range(STEPS if total and have.sum() else 0):
        rate = _rate(pull, least)
        # A step is scaled by how strongly the domains' totals answer to it; rates at the bound don't answer.
        moving = F.when(rate > least, tokens).otherwise(0) if _ else tokens
        sums = posteriors.agg(
            *[F.sum(tokens * rate * F.col("posterior")[k]) for k in domains],
            *[F.sum(moving * F.col("posterior")[i] * F.col("posterior")[j]) for i, j in cells],
        ).first()
        error = weight * total - np.array(sums[: len(weight)], float)
        error[have == 0] = 0
        if np.abs(error).max() <= 1e-6 * total:
            break
        scale = np.zeros((len(weight), len(weight)))
        for (i, j), value in zip(cells, sums[len(weight) :]):
            scale[i, j] = scale[j, i] = value
        pull = pull + np.linalg.lstsq(scale + 1e-9 * total * np.eye(len(weight)), error, rcond=None)[0]
    return posteriors.withColumn("rate", _rate(pull, least))


def _rate(pull: np.ndarray, least: float) -> Column:
    moved = F.lit(1.0)
    for k, value in enumerate(pull.tolist()):
        moved = moved + F.lit(value) * F.col("posterior")[k]
    return F.greatest(F.lit(float(least)), moved)


def mix_sources(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0) -> DataFrame:
    """Rates for all rows of ``docs``: doc_id, n_tokens, posterior and rate.

    NULL and empty texts have no tokens, and the labelled table's prior as
    posterior. Repeated rows each get a rate. An empty table gives no rates.
    """
    return fit_rates(stored(domain_posteriors(docs, labelled, list(targets)), "posteriors"), targets, least=least)


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat or leave out each row so that, on average, it comes ``rate`` times; the choice depends on doc_id only."""
    part = F.pmod(F.xxhash64("doc_id", F.lit("rate")), F.lit(1 << 20)) / (1 << 20)
    copies = (F.floor("rate") + (part < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    times = rates.select("doc_id", copies.alias("_times")).dropDuplicates(["doc_id"])
    return (
        docs.join(times, "doc_id", "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_times", F.lit(1)))))
        .select(*docs.columns)
    )
