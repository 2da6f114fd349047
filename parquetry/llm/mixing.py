"""Sampling rates that bring a corpus to target shares of domains, where membership is soft.

A classifier learned from a labelled table gives each document a probability for every
domain. Rates per document, none negative, are then fitted so that the tokens expected of each
domain meet their targets: least squares by projected gradient steps. A step depends on a
document's own probabilities and on a few totals per domain, so each is one aggregate over
the corpus, and the rates are an expression over the sum of all steps so far.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parquetry.llm.tables import row_key, stored
from parquetry.llm.textmodel import class_shares, fit_text_model
from parquetry.llm.words import blocks
from parquetry.sources.tables import table

LOG = logging.getLogger("parquetry")

# Shares of tokens wanted of well-written, badly written and toxic documents.
TARGETS = {"clean": 0.93, "rough": 0.05, "toxic": 0.02}


def domain_shares(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id``, ``key``, ``n_tokens`` (words) and ``shares``, the probability of each domain."""
    model = fit_text_model(labelled.filter(F.col("label").isin(domains)), docs, marks=True)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for low, high in blocks(batch.column("text")):
                found = np.full((high - low, len(domains)), 1 / len(domains))
                if model:
                    found[:] = 0
                    found[:, [domains.index(c) for c in model.classes]] = class_shares(model, batch.column("text")[low:high], marks=True)
                shares = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(domains)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.slice(low, high - low).columns[:3], shares], ["doc_id", "key", "n_tokens", "shares"])

    words = F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+"))
    rows = docs.select("doc_id", row_key().alias("key"), F.coalesce(words, F.lit(0)).cast("long").alias("n_tokens"), "text")
    return rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, key long, n_tokens long, shares array<double>")


def _rate(pull: np.ndarray) -> Column:
    """A document's rate: 1, less the pull on its domains, never below 0."""
    return F.expr(f"greatest(0D, 1D - ({' + '.join(f'shares[{k}] * {float(p)!r}D' for k, p in enumerate(pull))}))")


def _expected_tokens(rows: DataFrame, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens expected of each domain under a pull, and how they answer to the pull on each; summed where the rows are."""
    n = len(pull)
    names = [f"x{k}" for k in range(n + n * n)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(names))
        for batch in batches:
            weight = batch.column(0).to_numpy().astype(float)
            shares = batch.column(1).flatten().to_numpy().reshape(-1, n)
            rate = np.maximum(0.0, 1.0 - shares @ pull)
            kept = shares * (weight * (rate > 0))[:, None]
            sums += np.concatenate([(rate * weight) @ shares, (shares.T @ kept).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in sums], names)

    parts = rows.select("n_tokens", "shares").mapInArrow(run, ", ".join(f"{c} double" for c in names))
    got = np.array([x or 0.0 for x in parts.agg(*(F.sum(c) for c in names)).first()])
    return got[:n], got[n:].reshape(n, n)


def fit_rates(rows: DataFrame, targets: list[float], steps: int = 100, close: float = 0.002) -> Column:
    """The ``rate`` expression under which the tokens expected of each domain have the target shares.

    The total is such that the domain with the largest target is taken once; scarcer ones are
    repeated as often as their targets need. Each step's gradient is scaled by how the totals answer
    to it, which keeps small domains from lagging behind, and halved while it makes the error larger.
    Targets that no rates can meet, as when no document is likely enough to be of a domain, are
    approached as far as steps still help, with a warning.
    """
    pull = np.zeros(len(targets))
    now, answer = _expected_tokens(rows, pull)
    wanted = np.array(targets) / sum(targets)
    main = int(wanted.argmax())
    goal = wanted * now[main] / wanted[main]
    scale = np.maximum(goal, 1.0)
    size = 1.0
    for _ in range(steps):
        if np.abs((now - goal) / scale).max() < close or size < 1e-3:
            break
        step = size * np.linalg.lstsq(answer / scale[:, None], (now - goal) / scale, rcond=1e-9)[0]
        then, answers = _expected_tokens(rows, pull + step)
        if np.linalg.norm((then - goal) / scale) < np.linalg.norm((now - goal) / scale):
            pull, now, answer = pull + step, then, answers
            size = min(1.0, 2 * size)
        else:
            size /= 2
    if np.abs((now - goal) / scale).max() >= close:
        LOG.warning("no rates found that meet the target shares %s; reached %s", wanted.round(4).tolist(), (now / max(now.sum(), 1.0)).round(4).tolist())
    return _rate(pull)


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Per row its ``n_tokens``, domain ``shares``, ``rate`` and ``copies``, the times it goes into the mix.

    ``labelled`` has ``doc_id`` and ``label``, a domain of ``targets``. ``copies`` is the rate
    rounded up or down by a hash of the row, right on average; identical rows round alike.
    Null and empty texts have no tokens. Without labels all domains are equally likely and all
    rates equal. An empty table gives an empty result.
    """
    rows = stored(domain_shares(docs, labelled, list(targets)), "domain-shares")
    rate = fit_rates(rows, list(targets.values()))
    chance = F.pmod(F.xxhash64("key", F.lit("copies")), F.lit(1_000_003)) / 1_000_003
    return rows.withColumn("rate", rate).select("doc_id", "key", "n_tokens", "shares", "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with their own columns."""
    copies = mixing_rates(docs, labelled, targets).groupBy("key").agg(F.max("copies").alias("copies"))
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    return keyed.join(copies.filter("copies > 0"), "key").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def writing_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` from quality and toxicity marks."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("label"))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document of the corpus goes into a mostly clean mix."""
    rates = mixing_rates(table(spark, folder, "documents"), writing_domains(table(spark, folder, "labels")))
    return rates.select("doc_id", "n_tokens", "rate", "copies", *(F.col("shares")[k].alias(f"p_{d}") for k, d in enumerate(TARGETS)))
