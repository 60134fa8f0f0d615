"""Rates at which to repeat or drop documents so that a corpus meets target shares of its domains.

A classifier fitted on labelled texts gives every document a chance for each
domain instead of a single one.  Projected gradient descent then fits one
nonnegative rate per document so that the expected tokens of every domain
match the targets, starting from a rate of one for all.  Its gradient is the
same mix of domains for every document, so an iteration sends only one sum
per domain (and pair of domains) to the driver and one step back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorfeed.llm.words import blocks, split_words
from vectorfeed.session import ship_package, work_dir

BUCKETS = 1 << 16
# Chances are softened to what so many words would tell; whole texts would all seem certain.
EVIDENCE_WORDS = 5


@dataclass
class DomainModel:
    """Domains, log prior, and log chance of each hashed word in each domain."""

    domains: list
    prior: np.ndarray
    words: np.ndarray


def fit_domains(rows: list) -> DomainModel:
    """Word frequencies of each domain from (domain, text) rows."""
    domains = sorted({label for label, _ in rows})
    label = np.array([domains.index(x) for x, _ in rows], int)
    counts = np.full((max(1, len(domains)), BUCKETS), 0.1)
    sample = pa.RecordBatch.from_arrays([pa.array(label), pa.array([text for _, text in rows], pa.string())], ["label", "text"])
    for block in blocks(sample):
        words = split_words(pc.utf8_lower(block.column("text")))
        cell = block.column("label").to_numpy()[words.doc] * BUCKETS + (words.hash % np.uint64(BUCKETS)).astype(np.int64)
        counts += np.bincount(cell, minlength=counts.size).reshape(counts.shape)
    prior = np.bincount(label, minlength=max(1, len(domains))) + 1.0
    return DomainModel(domains, np.log(prior / prior.sum()), np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32))


def domain_chances(model: DomainModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's chance for every domain, and its number of words; a text without words has the prior's."""
    words = split_words(pc.utf8_lower(texts))
    counts = words.counts()
    score = model.words[(words.hash % np.uint64(BUCKETS)).astype(np.int64)]
    total = np.stack([np.bincount(words.doc, column, len(texts)) for column in score.T], 1)
    total = model.prior + total * (np.minimum(counts, EVIDENCE_WORDS) / np.maximum(counts, 1))[:, None]
    chance = np.exp(total - total.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True), counts


def _dot(row: Column, step: np.ndarray) -> Column:
    out = F.lit(0.0)
    for at, value in enumerate(step):
        out = out + row[at] * float(value)
    return out


def fit_rates(docs: DataFrame, targets: np.ndarray, tolerance: float = 1e-4, iterations: int = 40) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradient steps that lead the rates of ``docs`` (``n_tokens``, ``chances``) to the target tokens.

    Each step is scaled by the second moments of the documents whose rate is
    above zero.  Returns the steps and the tokens per domain they lead to.
    Where the targets are out of reach (a domain without documents), the
    descent ends at the nearest mix that it finds.
    """
    k, steps, best = len(targets), [], None
    for _ in range(iterations):
        rate = rate_after(F.col("chances"), steps)
        sums = [F.sum(F.col("n_tokens") * rate * F.col("chances")[i]) for i in range(k)]
        live = F.when(rate > 0, F.col("n_tokens")).otherwise(0)
        moments = [F.sum(live * F.col("chances")[i] * F.col("chances")[j]) for i in range(k) for j in range(i, k)]
        row = [x or 0.0 for x in docs.agg(*[c.alias(f"c{i}") for i, c in enumerate(sums + moments)]).first()]
        reached, second = np.array(row[:k]), np.zeros((k, k))
        second[np.triu_indices(k)] = row[k:]
        second += np.triu(second, 1).T
        missing = targets - reached
        error = np.abs(missing).sum() / max(targets.sum(), 1.0)
        if best is None or error < best[0]:
            best = (error, len(steps), reached)
        if error <= tolerance or len(steps) - best[1] >= 5:
            break
        steps.append(np.linalg.lstsq(second + np.eye(k) * 1e-9 * max(np.trace(second), 1e-9), missing, rcond=None)[0])
    return steps[: best[1]], best[2]


def rate_after(chances: Column, steps: list[np.ndarray]) -> Column:
    """The rate of a document with these chances after the steps, each projected to zero or more."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*[F.lit(float(v)) for v in step]) for step in steps])
    k = len(steps[0])
    return F.aggregate(moves, F.lit(1.0), lambda rate, m: F.greatest(F.lit(0.0), rate + sum((chances[i] * m[i] for i in range(k)), F.lit(0.0))))


def mix_to_targets(
    docs: DataFrame, model: DomainModel, shares: dict | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_tokens``, ``chances`` (by domain), ``rate`` and ``copies``.

    ``shares`` gives each domain's part of the tokens (the same for all by
    default; domains not named get none); the corpus keeps its total size.
    ``copies`` rounds the rate up or down by a hash of key and text, so that
    the mean stays.  Texts that are null or without words have no tokens and
    the rate of their prior chances.  Columns of those four names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rest = docs.drop("n_tokens", "chances", "rate", "copies")
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("chances", T.ArrayType(T.DoubleType()))]
    schema = T.StructType([*rest.schema.fields, *added])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text):
                chance, counts = domain_chances(model, block.column(text))
                offsets = np.arange(len(counts) + 1, dtype=np.int32) * chance.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(chance.ravel()))
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(counts.astype(np.int64)), lists], schema.names)

    described = rest.mapInArrow(describe, schema)
    path = work_dir(spark, "mixing")
    described.select("n_tokens", "chances").write.parquet(path)
    known = spark.read.parquet(path)
    total = known.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    wanted = np.array([(shares or dict.fromkeys(model.domains, 1.0)).get(d, 0.0) for d in model.domains] or [1.0], float)
    steps, _ = fit_rates(known, wanted / max(wanted.sum(), 1e-12) * total)
    rated = described.withColumn("rate", rate_after(F.col("chances"), steps))
    chance = F.pmod(F.xxhash64(F.col(key), F.col(text), F.lit(17)), F.lit(1 << 20)) / float(1 << 20)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
