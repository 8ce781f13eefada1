"""A Merkle manifest of a corpus: one digest that vouches for every document, and short proofs.

Documents of a source, in the order of their ids, are the leaves of a tree in
which every three neighbours hash to one node; the roots of the sources are the
leaves of a last tree. A document's proof holds the digests beside its way up, so
that its presence and exact content can be checked without the other documents.

A tree is an append log: nodes are numbered in the order in which they are
complete, as a single writer would append them. A node's number follows from its
level and place alone (:func:`log_position`). So builders work apart, each on an
aligned stretch of leaves, which is a whole subtree and a gapless stretch of the
log, and proofs find the digests they need by number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pallium.llm.ranks import ranked
from pallium.llm.tables import written

#: Neighbours that hash to one node.
WIDTH = 3
#: Levels that one builder adds to its stretch of ``WIDTH ** LEVELS`` nodes.
LEVELS = 8

SIBLINGS = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over all values, each as its length in bytes and its text; null is told apart from empty."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def proof_digest(siblings: Column) -> Column:
    """SHA-256 over the digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s.left, s.right)), ""), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its proof lead to; another leaf leads to another root."""
    return F.aggregate(siblings, leaf, lambda below, s: F.sha2(F.concat(s.left, below, s.right), 256))


def log_position(level: int, place: np.ndarray, leaves: int) -> np.ndarray:
    """Numbers in the log of the nodes at ``place`` on ``level`` of a tree with so many leaves.

    A node is complete right after its last leaf and the lower nodes that end there.
    Before leaf e come e leaves and, for each level, the nodes that end before e.
    """
    last = np.minimum((place + 1) * WIDTH**level, leaves) - 1
    number, rest = last + level, last // WIDTH
    while rest.any():
        number, rest = number + rest, rest // WIDTH
    return number


def _width(level: int, leaves: int) -> int:
    """Nodes on a level."""
    return -(-leaves // WIDTH**level)


def _built(stretch: pa.Table, base: int, levels: int) -> pa.Table:
    """Log entries of the subtree over the nodes (tree, leaves, rank, node) of level ``base``."""
    stretch = stretch.sort_by("rank")
    leaves, first = stretch.column("leaves")[0].as_py(), stretch.column("rank")[0].as_py()
    number = first // WIDTH**levels
    nodes, level = [n.encode() for n in stretch.column("node").to_pylist()], base
    # The lowest nodes of an upper stretch are in the log already.
    found = [(level, first, nodes)] if base == 0 else []
    while level < base + levels and _width(level, leaves) > 1:
        nodes = [sha256(b"".join(nodes[i:i + WIDTH])).hexdigest().encode() for i in range(0, len(nodes), WIDTH)]
        level, first = level + 1, first // WIDTH
        found.append((level, first, nodes))
    heights = np.concatenate([np.full(len(n), at) for at, _, n in found])
    places = np.concatenate([start + np.arange(len(n)) for _, start, n in found])
    numbers = np.concatenate([log_position(at, start + np.arange(len(n)), leaves) for at, start, n in found])
    order = np.argsort(numbers)
    names = pa.array([n.decode() for _, _, level_nodes in found for n in level_nodes])
    widths = np.concatenate([np.full(len(n), _width(at, leaves)) for at, _, n in found])
    return pa.table({"tree": pa.repeat(stretch.column("tree")[0], len(order)),
                     "leaves": np.full(len(order), leaves), "stretch": np.full(len(order), number),
                     "level": heights[order], "width": widths[order], "rank": places[order],
                     "position": numbers[order], "node": names.take(pa.array(order))})


@dataclass(frozen=True)
class Forest:
    """Trees over (tree, leaves, rank, node, ...), and their log: one table per ``levels`` levels."""

    leaves: DataFrame
    log: list[DataFrame]
    levels: int

    def roots(self) -> DataFrame:
        """(tree, node): the last entry of each tree's log."""
        return _union([part.where("width = 1") for part in self.log]).groupBy("tree").agg(
            F.max_by("node", "level").alias("node"))

    def proofs(self) -> DataFrame:
        """The leaves with ``siblings``: per level, the digests to the left and right in the same run."""
        above = None
        for base, part in reversed(list(enumerate(self.log))):
            nodes = self.leaves if base == 0 else _stretch_roots(self.log[base - 1], base * self.levels)
            found = _with_siblings(nodes, part, base * self.levels, self.levels)
            if above is not None:
                found = found.join(above, F.col("tree").eqNullSafe(F.col("__tree")) & (F.col("__stretch") == F.col("__rank")),
                                   "left").withColumn("siblings", F.concat("siblings", F.coalesce("__above", F.array())))
            found = found.select(*[f"`{c}`" for c in nodes.columns], "siblings")
            above = found.select(F.col("tree").alias("__tree"), F.col("rank").alias("__rank"),
                                 F.col("siblings").alias("__above"))
        return found


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _stretch_roots(part: DataFrame, level: int) -> DataFrame:
    """The tops of full stretches whose trees go on above them."""
    return part.where((F.col("level") == level) & (F.col("width") > 1)).select(
        "tree", "leaves", "rank", "node")


def _stretch(levels: int) -> Column:
    return F.expr(f"rank div {WIDTH**levels}")


def grown(leaves: DataFrame, levels: int = LEVELS) -> Forest:
    """Trees over ``leaves`` (tree, leaves, rank from 0, node); other columns are kept beside the leaves."""
    def builder(base: int) -> Callable[[pa.Table], pa.Table]:
        return lambda stretch: _built(stretch, base, levels)

    largest = leaves.agg(F.max("leaves")).first()[0] or 1
    log, nodes, base = [], leaves.select("tree", "leaves", "rank", "node"), 0
    while base == 0 or _width(base, largest) > 1:
        log.append(written(nodes.groupBy("tree", _stretch(levels)).applyInArrow(
            builder(base), "tree string, leaves long, stretch long, level long, width long, rank long, "
                           "position long, node string"), "merkle-log"))
        base += levels
        nodes = _stretch_roots(log[-1], base)
    return Forest(leaves, log, levels)


def _with_siblings(nodes: DataFrame, part: DataFrame, base: int, levels: int) -> DataFrame:
    """``nodes`` of level ``base`` with their siblings up to the top of their stretch, and ``__stretch``."""
    def address(wanted: pa.Table, log: pa.Table) -> pa.Table:
        if not len(wanted):
            return wanted.append_column("siblings", pa.array([], arrow_siblings))
        leaves, rank = wanted.column("leaves")[0].as_py(), wanted.column("rank").to_numpy()
        numbers = np.concatenate([log.column("position").to_numpy(), log_position(base, rank, leaves)])
        digests = pa.concat_arrays([*log.column("node").cast(pa.string()).chunks,
                                    *wanted.column("node").cast(pa.string()).chunks])
        order = np.argsort(numbers, kind="stable")
        lefts, rights, at, level, start = [], [], [], base, 0
        while level < base + levels and _width(level, leaves) > 1:
            place = rank // WIDTH**(level - base)
            own, where = np.unique(place, return_inverse=True)
            beside = own[:, None] // WIDTH * WIDTH + np.arange(WIDTH)
            found = order[np.minimum(np.searchsorted(numbers[order], log_position(level, beside.ravel(), leaves)), len(order) - 1)]
            names = np.array(digests.take(pa.array(found)).to_pylist(), object).reshape(beside.shape)
            names[beside >= _width(level, leaves)] = ""
            lefts += ["".join(n[:i]) for n, i in zip(names, own % WIDTH, strict=True)]
            rights += ["".join(n[i + 1:]) for n, i in zip(names, own % WIDTH, strict=True)]
            at.append(start + where)
            level, start = level + 1, start + len(own)
        places = pa.array(np.stack(at, 1).ravel() if at else np.empty(0, np.int64))
        pairs = pa.StructArray.from_arrays([pa.array(lefts, pa.string()).take(places), pa.array(rights, pa.string()).take(places)],
                                           ["left", "right"])
        ends = np.arange(len(rank) + 1) * len(at)
        return wanted.append_column("siblings", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))

    arrow_siblings = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    schema = StructType([*nodes.schema.fields, StructField("siblings", SIBLINGS)])
    # Both sides of a stretch meet by its number among those of its tree.
    return nodes.groupBy("tree", _stretch(levels)).cogroup(part.groupBy("tree", "stretch")).applyInArrow(
        address, schema).withColumn("__stretch", _stretch(levels))


def manifest(docs: DataFrame, digest: str, doc_id: str = "doc_id", source: str = "source", keep: tuple[str, ...] = (),
             levels: int = LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, siblings) per row of ``docs``, whose column ``digest`` is its leaf.

    ``subroot`` vouches for the document's source, ``root`` for the corpus. A null
    source is a source of its own and comes first; null ids come first in a source,
    and rows that share an id are ordered by digest. Columns in ``keep`` are passed
    on under their names. Without documents the result is empty.
    """
    kept = [F.col(f"`{c}`").alias(f"__kept_{i}") for i, c in enumerate(keep)]
    # No source's name starts with a blank here, so the empty name of a null source stays free.
    rows = docs.select(F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string"))).alias("tree"),
                       F.col(doc_id).alias("__id"), F.col(digest).alias("node"), *kept)
    trees = grown(ranked(rows, "tree", ["__id", "node"], "merkle-leaves").withColumnRenamed("size", "leaves"), levels)
    tops = ranked(trees.roots().select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), "tree", ["source"],
                  "merkle-sources").withColumnRenamed("size", "leaves")
    crown = grown(tops, levels)
    root = crown.roots().select("node").first()
    above = crown.proofs().select(F.col("source").alias("__source"), F.col("node").alias("subroot"), F.col("siblings").alias("__top"))
    return trees.proofs().join(above, F.col("tree") == F.col("__source")).select(
        F.col("__id").alias(doc_id), F.col("node").alias("leaf"), "subroot", F.lit(root.node if root else None).alias("root"),
        F.concat("siblings", "__top").alias("siblings"), *[F.col(f"__kept_{i}").alias(c) for i, c in enumerate(keep)])
