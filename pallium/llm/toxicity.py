"""Toxicity scores from a linear classifier over character n-grams.

A document's features are the n-grams it holds, each scaled by the log ratio of
how often toxic and clean documents hold it (the naive Bayes log-count ratio).
Logistic regression on the scaled features gives the weights. N-grams that a
likelihood ratio test can't tell from evenly spread ones carry no weight, so long
documents don't gather noise; rare insults pass it if clean documents lack them. Presence, not frequency, counts: one insult in a long text tells as
much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pallium.llm.ngrams import code_points, ngram_buckets

SIZES = range(3, 7)
BITS = 20
#: Labelled documents of each class that are learned from, at most; chosen by a hash of their ids.
MAX_ROWS_PER_CLASS = 6000
#: Standard errors that an n-gram's spread over the classes must lie from an even one.
SIGNIFICANT = 3.5


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram bucket; a score is the sigmoid of their sum over the buckets a text holds."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias
        held = [b[self.weights[b] != 0] for b in ngram_buckets(code_points((text or "").lower()), SIZES, BITS)]
        if held:
            total += float(self.weights[np.unique(np.concatenate(held))].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _held(text: str | None) -> np.ndarray:
    found = ngram_buckets(code_points((text or "").lower()), SIZES, BITS)
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint32)


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic", max_rows_per_class: int = MAX_ROWS_PER_CLASS) -> ToxicityModel:
    """A model from ``labels`` (doc_id, label 0 or 1) of documents in ``docs``.

    Null labels are ignored; a document labelled twice is toxic if either label
    says so. Without documents of both classes every score is the share of toxic ones.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(
        F.max(label).cast("int").alias("label"))
    totals = dict(known.groupBy("label").count().collect())
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(max_rows_per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    # At most 2 * max_rows_per_class ids: small enough to send everywhere. Their texts are spread anew,
    # in a fixed order, so that equal runs learn equal weights.
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").repartition(
        16, "id").sortWithinPartitions("id", "text").select("text", "label").persist()
    n = {0: 0, 1: 0} | dict(rows.groupBy("label").count().collect())
    if not all(n.values()):
        rows.unpersist()
        share = float(np.clip(n[1] / max(1, sum(n.values())), 1e-6, 1 - 1e-6))
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    buckets, ratio = _telling_ngrams(rows, n)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BITS, -1, np.int32)
        place[buckets] = np.arange(len(buckets))
        for batch in batches:
            held = [p[p >= 0] for p in (place[_held(body)] for body in batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32())), batch.column(1)], ["held", "label"])

    found = rows.mapInArrow(features, "held array<int>, label int").toArrow()
    rows.unpersist()
    held = found.column("held").combine_chunks()
    scaled, bias = _logistic(held.offsets.to_numpy(), held.values.to_numpy(),
                             found.column("label").to_numpy().astype(np.float64), ratio)
    weights = np.zeros(1 << BITS, np.float32)
    weights[buckets] = scaled * ratio
    # The classes were cut to a bound apart; the bias gets their true odds back.
    return ToxicityModel(weights, float(bias + np.log(totals[1] / totals[0]) - np.log(n[1] / n[0])))


def _telling_ngrams(rows: DataFrame, n: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets, ascending, and log-count ratios of the n-grams that get a weight; ``n`` counts rows by label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_with = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            for body, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                docs_with[toxic, _held(body)] += 1
        met = np.flatnonzero(docs_with.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), *map(pa.array, docs_with[:, met])],
                                         ["bucket", "clean", "toxic"])

    def surprise(held: Column, expected: Column) -> Column:
        return F.when(held > 0, held * F.log(held / expected)).otherwise(0.0)

    clean, toxic, both = F.col("clean"), F.col("toxic"), F.col("clean") + F.col("toxic")
    rows_in_all = n[0] + n[1]
    # Twice the log-likelihood ratio of the table (held or not, toxic or clean) is a squared standard error.
    strength = 2 * sum((surprise(held, both * (size / rows_in_all))
                        + surprise(size - held, (rows_in_all - both) * (size / rows_in_all))
                        for held, size in ((clean, n[0]), (toxic, n[1]))), F.lit(0.0))
    found = (rows.mapInArrow(count, "bucket int, clean int, toxic int")
             .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(strength >= SIGNIFICANT**2)
             .select("bucket", F.log((toxic + 0.5) / (n[1] + 1) / ((clean + 0.5) / (n[0] + 1))).alias("ratio"))
             .toArrow().sort_by("bucket"))
    return found.column("bucket").to_numpy(), found.column("ratio").to_numpy()


def _logistic(offsets: np.ndarray, columns: np.ndarray, target: np.ndarray, ratio: np.ndarray,
              penalty: float = 1e-3, steps: int = 150, block: int = 1000) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression on features worth ``ratio``, by Adam over all rows.

    Row i holds the features ``columns[offsets[i]:offsets[i + 1]]``. Each step goes
    through the rows in blocks, which bounds its memory.
    """
    w = np.zeros(len(ratio) + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        worth, slope = w[:-1] * ratio, np.zeros_like(w)
        for first in range(0, len(target), block):
            ends, wanted = offsets[first:first + block + 1], target[first:first + block]
            held = columns[ends[0]:ends[-1]]
            rows = np.repeat(np.arange(len(wanted)), np.diff(ends))
            score = np.bincount(rows, worth[held], len(wanted)) + w[-1]
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - wanted) / len(target)
            slope[:-1] += np.bincount(held, error[rows], len(ratio))
            slope[-1] += error.sum()
        slope[:-1] = slope[:-1] * ratio + penalty * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``score``; null and empty texts get the bias alone.

    A column that already has this name is replaced. Only texts go to Python, and only scores return.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield some.map(shared.value.score).astype(float)

    return docs.select(*[f"`{c}`" for c in docs.columns if c != score], rate(F.col(f"`{text}`")).alias(score))


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``limit``, with the same columns."""
    name = "toxicity score of this row"
    return scored(docs, model, text, name).where(F.col(name) < limit).drop(name)
