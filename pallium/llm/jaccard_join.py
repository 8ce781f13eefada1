"""Groups of documents that are near copies, by the Jaccard similarity of their word shingles.

Two documents link if they share at least ``percent`` of the shingles that either
has; groups are the connected components. Every link between different texts
counts, found in steps that each keep all documents that may still have one:

1. Documents with the same shingles form a class, and one of them stands for it.
2. A linked document can miss at most a quarter (100 - ``percent``) of its shingles
   elsewhere. Of a fixed part of all shingle values, it is counted how many each
   class has in common with any other; most documents fall out here.
3. Of the rest, linked ones share one of their rarest shingles (prefix filter).
   Documents connected through rare shingles form a neighbourhood.
4. Neighbourhoods are dealt into blocks, and in each block a T-occurrence search
   (``overlap_search``) finds the links. A neighbourhood larger than a block is
   split into parts, and every pair of parts is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pallium.llm.components import components
from pallium.llm.overlap_search import SetBlock
from pallium.llm.shingles import pieces, shingles
from pallium.llm.tables import join_on_id, written

#: The part of all shingle values that step 2 looks at; more than a quarter, to tell documents apart.
SAMPLED = np.uint64(int(0.375 * 2**64))
#: Shingles that one block holds, about.
BLOCK_SHINGLES = 3_000_000


def _outlined(text: bytes | None, words: int) -> tuple[int, bytes | None, np.ndarray]:
    """How many shingles a text has, the digest of their set, and the sampled ones."""
    found = shingles(text, words)
    return len(found), md5(found.tobytes()).digest() if len(found) else None, found[found < SAMPLED]


def _outline(docs: DataFrame, words: int) -> DataFrame:
    """Per document: id, n, digest of its set, and its sampled shingles, combined within each batch.

    ``known`` counts sampled shingles that another class in the batch has too;
    those stand once, in ``common``, and the others in ``lone``. So however many
    documents share a shingle, each piece of a batch passes it on once.
    """
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            sizes, digests, sets = zip(*(_outlined(t.as_py(), words) for t in batch.column(1)), strict=True)
            first = {d: i for i, d in reversed(list(enumerate(digests))) if d}
            parts = [s if first.get(d) == i else s[:0] for i, (s, d) in enumerate(zip(sets, digests, strict=True))]
            sampled = np.array([len(p) for p in parts])
            held = np.concatenate(parts)
            values, index, counts = np.unique(held, return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(len(parts)), sampled)
            lone = counts[index] == 1
            ends = np.cumsum(np.bincount(owner[lone], minlength=len(parts)))
            common = values[counts > 1].view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(sampled), pa.array(np.bincount(owner[~lone], minlength=len(parts))),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                         pa.array(held[lone].view(np.int64))),
                pa.array([common] + [None] * (len(parts) - 1), pa.list_(pa.int64()))],
                ["id", "n", "digest", "sampled", "known", "lone", "common"])

    return docs.mapInArrow(outline, "id long, n long, digest binary, sampled long, known long, "
                                    "lone array<long>, common array<long>")


def _candidates(outline: DataFrame, percent: int) -> DataFrame:
    """Ids of the classes that may have a link: enough of their shingles occur in other classes."""
    owned = outline.select("id", F.xxhash64("digest").alias("class"), F.explode("lone").alias("shingle"))
    common = outline.select(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("class"),
                            F.explode("common").alias("shingle"))
    same = Window.partitionBy("shingle")
    elsewhere = owned.unionByName(common).select(
        "id", (F.min("class").over(same) != F.max("class").over(same))
        | (F.count("class").over(same) < F.count(F.lit(1)).over(same)), ).toDF("id", "shared")
    counts = elsewhere.where("shared and id is not null").groupBy(F.col("id").alias("of")).agg(
        F.count(F.lit(1)).alias("found"))
    shared = F.col("known") + F.coalesce("found", F.lit(0))
    missing = F.floor(F.col("n") * (100 - percent) / 100)
    return outline.where("sampled > 0 or n > 0").select("id", "n", "digest", "sampled", "known").join(
        counts, F.col("id") == F.col("of"), "left").groupBy("digest").agg(
            F.min("id").alias("id"), F.max(shared - F.col("sampled") + missing).alias("spare"),
            F.max("sampled").alias("sampled")).where("spare >= 0").select("id")


def _neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """(id, component) of ``sets`` (id, n, shingles) connected through one of their rarest shingles."""
    holders = Window.partitionBy("shingle")
    owner = Window.partitionBy("id")
    held = sets.select("id", "n", F.explode("shingles").alias("shingle")).withColumn(
        "holders", F.count(F.lit(1)).over(holders)).where("holders > 1")
    # Shingles of one document alone come first in the order of rarity and use up their part of the prefix.
    least = F.ceil(F.col("n") * percent / 100)
    rare = held.select("id", "shingle", (F.count(F.lit(1)).over(owner) - least + 1).alias("prefix"), F.row_number().over(
        owner.orderBy("holders", "shingle")).alias("place")).where("place <= prefix")
    return components(rare.select(F.col("id").alias("a"), F.min("id").over(holders).alias("b")))


def _linked(sets: DataFrame, neighbourhoods: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """(a, b): documents and the first one they are linked with in each block."""
    placed = sets.join(neighbourhoods, "id")
    sizes = placed.groupBy("component").agg(F.sum("n").alias("total"))
    blocks = max(1, -(-(sizes.agg(F.sum("total")).first()[0] or 0) // block_shingles))
    parts = sizes.select(F.col("component").alias("of"), F.ceil(F.col("total") / block_shingles).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    # Part i meets part j in block (i, j); a neighbourhood of one part only has block (0, 0).
    pairs = placed.join(parts, F.col("component") == F.col("of")).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = pairs.select("id", "shingles", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(blocks)))
                         .otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
                         .alias("block"))

    def search(block: pa.Table) -> pa.Table:
        ids, held = block.column("id").to_numpy(), block.column("shingles").combine_chunks()
        order = np.argsort(ids, kind="stable")
        held = held.take(pa.array(order))
        root = SetBlock(held.flatten().to_numpy(), np.diff(held.offsets.to_numpy()), percent).components()
        return pa.table({"a": ids[order], "b": ids[order][root]})

    return dealt.groupBy("block").applyInArrow(search, "a long, b long").where("a <> b")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                percent: int = 75, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``; ids are integers.

    ``component_id`` is the smallest id in the document's group. Null and blank
    texts have no shingles and are alone. Rows that share an id should share
    their text. Rows without an id are never linked.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    outline = written(_outline(rows, words), "shingle-outline")
    chosen = written(_candidates(outline, percent), "near-copy-candidates")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            sets = [shingles(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "n", "shingles"])

    sets = written(rows.join(chosen, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(
        whole, "id long, n long, shingles array<long>"), "shingle-sets")
    linked = components(_linked(sets, written(_neighbourhoods(sets, percent), "neighbourhoods"), percent, block_shingles))
    classes = outline.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")).join(
        linked.select(F.col("id").alias("first"), "component"), "first", "left").select(
            "digest", F.coalesce("component", "first").alias("component"))
    return outline.select("id", "n", "digest").join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def first_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The row with the smallest id of each group of near copies, with the same columns; rows without an id stay."""
    copies = near_copies(docs, doc_id, text, **options).where("doc_id <> component_id").select("doc_id")
    return join_on_id(docs, copies, doc_id, "doc_id", "left_anti")
