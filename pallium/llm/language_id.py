"""Languages of a document as a mixture, estimated from character n-grams.

Each language is a distribution over n-grams, counted in texts of known language.
A document is a mixture of languages: expectation-maximisation finds the
proportions under which its n-grams are likeliest. A language only stays in the
mixture if it raises the log-likelihood by more than a penalty that grows with
the logarithm of the document's length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pallium.llm.ngrams import code_points, ngram_buckets

SIZES = range(3, 4)
BITS = 15
UNKNOWN = "und"
#: Log-likelihood that a further language must add, in units of log(number of n-grams).
PENALTY = 3.0
STEPS = 12

_BLANK = np.uint32(32)
_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters[codes]


def letter_ngrams(text: str | None) -> np.ndarray:
    """Buckets of the n-grams of letters and word bounds; empty if the text has no letter."""
    codes = code_points((text or "").lower())
    letter = _is_letter(codes)
    if not letter.any():
        return np.empty(0, np.uint32)
    # One blank for each run of other characters.
    keep = letter | np.append(True, letter[:-1])
    codes = np.where(letter, codes, _BLANK)[keep]
    codes = np.concatenate(([_BLANK], codes, [_BLANK]))
    return np.concatenate(ngram_buckets(codes, SIZES, BITS))


@dataclass(frozen=True)
class LanguageModel:
    """``chance[i, b]``: how likely an n-gram of ``languages[i]`` falls in bucket b."""

    languages: list[str]
    chance: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """Proportions of the languages in ``text``; empty if it has no letter or none is known."""
        grams = letter_ngrams(text)
        if not len(grams) or not self.languages:
            return {}
        buckets, counts = np.unique(grams, return_counts=True)
        chance = self.chance[:, buckets]
        share, _ = _proportions(chance, counts)
        order = np.argsort(-share, kind="stable")
        single = np.log(chance) @ counts
        # The likeliest single language, then further ones by their share in the full mixture.
        order = np.concatenate(([np.argmax(single)], order[order != np.argmax(single)]))
        chosen, best, price = np.ones(1), single.max(), PENALTY * np.log(max(2, len(grams)))
        for size in range(2, len(order) + 1):
            share, fit = _proportions(chance[order[:size]], counts)
            if fit - best <= price:
                break
            chosen, best = share, fit
        return {self.languages[i]: float(s) for i, s in zip(order, chosen, strict=False)}

    def language(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share and that share; ``und`` and 0 if there is none."""
        found = self.mixture(text)
        return max(found.items(), key=lambda x: (x[1], x[0])) if found else (UNKNOWN, 0.0)


def _proportions(chance: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    share, total = np.full(len(chance), 1 / len(chance)), counts.sum()
    for _ in range(STEPS):
        share = share * (chance @ (counts / (share @ chance))) / total
    return share, float(np.log(share @ chance) @ counts)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the n-grams of every row of ``docs`` whose language isn't null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BITS, np.int64))
        for batch in batches:
            for body, name in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[name] += np.bincount(letter_ngrams(body), minlength=1 << BITS)
        for name, found in seen.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at),
                                              pa.array(found[at])], ["lang", "bucket", "n"])

    known = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    # At most 2 ** BITS rows per language.
    found = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    names = found.column("lang").to_numpy(zero_copy_only=False)
    languages = sorted(set(names))
    counts = np.full((len(languages), 1 << BITS), 0.1)
    if languages:
        counts[np.searchsorted(languages, names), found.column("bucket").to_numpy()] += found.column("n").to_numpy()
    return LanguageModel(languages, counts / counts.sum(1, keepdims=True))


def identified(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred and score, the language's share of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.language(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()),
                 pa.array([min(1.0, s) for _, s in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
