"""Finding secrets in documents, with a random forest that removes false positives.

Long unbroken runs of key characters are candidates, and so is whatever is assigned
to a name such as password, secret, token or key. The forest judges each by
its length, how its characters follow each other, how much of it dictionary words
cover, the path it was found under and the words around it. It learns from
findings that people, or an exact format check, have labelled.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 or more characters of the alphabets that keys are written in.
RUN = re.compile(rb"[A-Za-z0-9+/_-]{16,}")
#: A value of 6 or more characters that a key-like name is given: all up to the closing quote
#: on its line, or up to a blank, without the punctuation that ends a clause.
ASSIGNED = re.compile(rb"""(?i:passw(?:or)?d|passphrase|pwd|secret|token|key)[\w-]{0,40}["']?\s{0,8}(?:=>|:=|[:=])\s{0,8}"""
                      rb"""(?:"([^"\r\n]{6,})"|'([^'\r\n]{6,})'|["']?([^\s"']\S{4,}[^\s.,;:)\]}>"']))""")
#: Words in the dictionary: the most frequent ones of the scanned corpus.
DICTIONARY_WORDS = 5000
#: Labelled findings that the forest learns from, at most; chosen by a hash.
MAX_FINDINGS = 50_000
NEIGHBOURS, PATH_PARTS = 32, 8
#: Bytes read on each side of a candidate for its neighbouring words.
AROUND = 48

_KIND = np.zeros(256, np.int8)
_KIND[ord("a"):ord("z") + 1], _KIND[ord("A"):ord("Z") + 1], _KIND[ord("0"):ord("9") + 1] = 1, 2, 3
_WORD = re.compile(rb"[^\s\"'=:;,.()]+")


def dictionary(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three letters or more."""
    words = docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 3)
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def features(value: bytes, before: bytes, after: bytes, path: str, words: frozenset[bytes]) -> list[float]:
    kinds = _KIND[np.frombuffer(value, np.uint8)]
    steps = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16) / (len(kinds) - 1)
    lower, at, covered = value.lower(), 0, 0
    while at < len(lower):
        fit = next((n for n in range(min(12, len(lower) - at), 2, -1) if lower[at:at + n] in words), 0)
        covered += fit
        at += fit or 1
    near = np.zeros(NEIGHBOURS)
    for side, found in ((b"<", _WORD.findall(before)[-2:]), (b">", _WORD.findall(after)[:2])):
        for word in found:
            near[zlib.crc32(side + word.lower()) % NEIGHBOURS] += 1
    parts = np.zeros(PATH_PARTS)
    for part in re.split(r"[/.]", path):
        parts[zlib.crc32(part.encode()) % PATH_PARTS] += 1
    distinct = len(set(value)) / len(value)
    return [float(len(value)), distinct, covered / len(value), *steps.tolist(), *near.tolist(), *parts.tolist()]


def places(body: bytes) -> list[tuple[int, int]]:
    """Start and end of every candidate in order; a run inside an assigned value is part of that value."""
    assigned = [m.span(m.lastindex) for m in ASSIGNED.finditer(body)]
    found, at = list(assigned), 0
    for m in RUN.finditer(body):
        while at < len(assigned) and assigned[at][1] <= m.start():
            at += 1
        if at == len(assigned) or m.end() <= assigned[at][0]:
            found.append(m.span())
    return sorted(found)


def candidates(docs: DataFrame, words: list[str], doc_id: str = "doc_id", text: str = "text",
               path: str = "source") -> DataFrame:
    """(doc_id, start, value, before, features) of every candidate; ``start`` counts bytes.

    Null texts have none; a null path is an empty one.
    """
    known = docs.sparkSession.sparkContext.broadcast(frozenset(w.encode() for w in words))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, values, befores, found = [], [], [], [], []
            for i, (body, place) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                for start, end in places(body or b""):
                    value, before = body[start:end], body[max(0, start - AROUND):start]
                    rows.append(i)
                    starts.append(start)
                    values.append(value.decode("utf-8", "replace"))
                    befores.append(before.decode("utf-8", "ignore"))
                    found.append(features(value, before, body[end:end + AROUND], place or "", known.value))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(values, pa.string()),
                 pa.array(befores, pa.string()), pa.array(found, pa.list_(pa.float64()))],
                ["doc_id", "start", "value", "before", "features"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"), F.col(path).cast("string").alias("path"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {id_type}, start long, value string, before string, features array<double>")


def labelled(found: DataFrame) -> DataFrame:
    """Candidates with the ``label`` that an exact format check gives them, in any case.

    A cloud key id is known by its own letters, a password or token by the
    assignment in front of it; all others are false positives.
    """
    return found.withColumn("label", (F.col("value").rlike("^AKIA[0-9A-Z]{16}$")
                                      | F.col("before").rlike('(?i)(password=|token = ")$')).cast("int"))


def train(findings: DataFrame, max_findings: int = MAX_FINDINGS) -> RandomForestClassificationModel | float:
    """A forest from labelled ``findings`` (candidates with a ``label`` of 0 or 1).

    If all labels are the same, or there are none, it is the share of secrets alone.
    """
    shares = [r.label for r in findings.where("label is not null").select("label").distinct().collect()]
    if len(shares) < 2:
        return float(sum(shares))
    some = findings.where("label is not null").orderBy(F.xxhash64("doc_id", "start")).limit(max_findings)
    rows = some.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=30, maxDepth=8, seed=0).fit(rows)


def judged(found: DataFrame, forest: RandomForestClassificationModel | float) -> DataFrame:
    """(doc_id, start, length, value_sha256, score, secret) of every candidate; values stay out of the report."""
    rows = found.select("doc_id", "start", "value", array_to_vector("features").alias("features"))
    if isinstance(forest, float):
        scored = rows.withColumn("score", F.lit(forest))
    else:
        scored = forest.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", F.length("value").alias("length"), F.sha2(F.col("value").cast("binary"), 256).alias(
        "value_sha256"), "score", (F.col("score") >= 0.5).alias("secret"))
