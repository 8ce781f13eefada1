"""Removing lines that many documents share, with an index that documents can enter and leave.

The index holds an exact table of how many documents contain each line, and one
cuckoo filter per shard over the lines that reach the limit. Adding or removing
documents changes the counts by those documents alone; lines that cross the
limit enter or leave their shard's filter. Cleaning documents asks the filters
first, which lets nearly all rare lines go, and the exact table about the rest,
so a false positive of a filter never costs a line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.llm.cuckoo import SLOTS, CuckooFilter, key_words
from pallium.llm.tables import join_on_id, written

#: Part of a filter's slots that may be taken before it is built anew.
FULL = 0.9
#: Lines that one group looks up, about.
GROUP_LINES = 500_000
COUNTS = "key binary, docs long"
FILTERS = "shard int, buckets long, slots binary, stash binary"


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """One key per line: the digest of the stripped line in lower case (A-Z only).

    Lines whose stripped text is under ``min_chars`` code points have no key.
    """
    keys = []
    for line in text.split(b"\n"):
        line = line.strip().lower()
        enough = len(line) >= min_chars and (min_chars <= 1 or len(line.decode()) >= min_chars)
        keys.append(hashlib.md5(line).digest() if enough else None)
    return keys


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


@dataclass(frozen=True)
class LineIndex:
    """Lines of the documents added so far.

    ``min_docs`` documents make a line repeated. ``shards`` filters share the
    repeated lines; ``spread`` groups or more share the lookups in one filter, so that a
    line held by a third of all documents doesn't meet in one task. Filters and the
    number of groups grow with the lines.
    """

    counts: DataFrame
    filters: DataFrame
    min_docs: int = 10
    min_chars: int = 1
    shards: int = 64
    spread: int = 16

    @classmethod
    def empty(cls, spark: SparkSession, **options) -> "LineIndex":
        return cls(spark.createDataFrame([], COUNTS), spark.createDataFrame([], FILTERS), **options)

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> "LineIndex":
        """The index after ``docs`` came in. Rows that share an id are one document."""
        return self._changed(docs, doc_id, text, 1)

    def remove(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> "LineIndex":
        """The index after ``docs``, which were added before with the same texts, left."""
        return self._changed(docs, doc_id, text, -1)

    def lines(self, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
        """(id, key) of the distinct lines of each row."""
        min_chars = self.min_chars

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [list({k for k in line_keys(t or b"", min_chars) if k})
                         for t in batch.column(1).to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(k) for k in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)),
                     pa.array([k for ks in found for k in ks], pa.binary())], ["id", "key"])

        ids = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
        return ids.mapInArrow(keys, f"id {ids.schema['id'].dataType.simpleString()}, key binary")

    def _changed(self, docs: DataFrame, doc_id: str, text: str, sign: int) -> "LineIndex":
        delta = self.lines(docs, doc_id, text).distinct().groupBy("key").agg(
            (F.count(F.lit(1)) * sign).alias("change"))
        merged = (self.counts.select("key", "docs", F.lit(0).cast("long").alias("change"))
                  .unionByName(delta.select("key", F.lit(0).cast("long").alias("docs"), "change"))
                  .groupBy("key").agg(F.sum("docs").alias("before"),
                                      F.sum(F.col("docs") + F.col("change")).alias("docs")))
        merged = written(merged, "line-counts")
        least = F.lit(self.min_docs)
        keys = merged.select(_shard(F.col("key"), self.shards).alias("shard"), "key", (F.col("docs") >= least).alias("enters"),
                             (F.col("before") >= least).alias("held"))
        # A filter that its repeated lines would overfill is built anew from all of them, with room to grow.
        outgrown = keys.where("enters").groupBy(F.col("shard").alias("of")).agg(F.count(F.lit(1)).alias("lines")).join(
            self.filters.select("shard", "buckets"), F.col("of") == F.col("shard"), "left").select(
                "of", (F.col("lines") > F.coalesce("buckets", F.lit(0)) * SLOTS * FULL).alias("anew"))
        crossed = keys.join(F.broadcast(outgrown), F.col("shard") == F.col("of"), "left").withColumn(
            "anew", F.coalesce("anew", F.lit(False))).where("enters <> held or (anew and enters)").select(
                "shard", "key", "enters", "anew")

        def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
            enters = key_words(new.key[new.enters]) if len(new) else np.empty((0, 2), np.uint64)
            if len(new) and new.anew.iloc[0]:
                held = CuckooFilter.sized_for(2 * len(enters))
                held.add(enters)
                return pd.DataFrame([(new.shard.iloc[0], *held.state())], columns=["shard", "buckets", "slots", "stash"])
            if len(old):
                shard = old.shard.iloc[0]
                held = CuckooFilter(int(old.buckets.iloc[0]), old.slots.iloc[0], old.stash.iloc[0])
            else:
                shard, held = new.shard.iloc[0], CuckooFilter.sized_for(len(enters))
            held.delete(key_words(new.key[~new.enters.astype(bool)]) if len(new) else enters)
            held.add(enters)
            return pd.DataFrame([(shard, *held.state())], columns=["shard", "buckets", "slots", "stash"])

        filters = self.filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(
            update, FILTERS)
        return LineIndex(merged.where("docs > 0").select("key", "docs"),
                         written(filters, "line-filters"),
                         self.min_docs, self.min_chars, self.shards, self.spread)

    def repeated_lines(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """(id, key) of the lines of ``docs`` that at least ``min_docs`` added documents hold."""
        known = self.counts.agg(F.sum("docs")).first()[0] or 0
        spread = max(self.spread, -(-known // (self.shards * GROUP_LINES)))
        lines = self.lines(docs, doc_id, text)
        asked = lines.select("id", "key", _shard(F.col("key"), self.shards).alias("shard"),
                             F.pmod(F.xxhash64("id"), F.lit(spread)).cast("int").alias("part"))
        held = self.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))

        def probe(lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            if not len(lines) or not len(filters):
                return lines[["id", "key"]][:0]
            found = CuckooFilter(int(filters.buckets.iloc[0]), filters.slots.iloc[0],
                                 filters.stash.iloc[0]).contains(key_words(lines.key))
            return lines.loc[found, ["id", "key"]]

        likely = asked.groupBy("shard", "part").cogroup(held.groupBy("shard", "part")).applyInPandas(
            probe, lines.schema)
        return likely.join(self.counts.where(F.col("docs") >= self.min_docs).select("key"), "key")

    def clean(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Per row of ``docs``: id, n_lines, n_dropped and ``kept``, the text without repeated lines.

        A null text counts as one empty line and gives an empty text. Rows that
        share an id lose the lines that are repeated in any of them.
        """
        min_chars = self.min_chars
        dropped = self.repeated_lines(docs, doc_id, text).groupBy("id").agg(
            F.collect_set("key").alias("dropped"))
        joined = join_on_id(docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")),
                            dropped, "id", "id", "left")

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, gone, kept = [], [], []
                for body, drop in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                    body, n = body or b"", 0
                    lines = body.split(b"\n")
                    if drop:
                        drop = set(drop)
                        stay = [x for x, k in zip(lines, line_keys(body, min_chars), strict=True)
                                if k not in drop]
                        body, n = b"\n".join(stay), len(lines) - len(stay)
                    counts.append(len(lines))
                    gone.append(n)
                    kept.append(body)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "n_lines", "n_dropped", "kept"])

        id_type = joined.schema["id"].dataType.simpleString()
        return joined.mapInArrow(keep, f"id {id_type}, n_lines long, n_dropped long, kept string")
