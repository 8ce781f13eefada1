"""The manifest against a plain recursive tree, and what a proof notices."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from pallium.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """All levels of a tree over ``nodes``, lowest first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def proof(levels, place):
    found = []
    for level in levels[:-1]:
        run = level[place // 3 * 3:place // 3 * 3 + 3]
        found += run[:place % 3] + run[place % 3 + 1:]
        place //= 3
    return found


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, levels):
    rows = [(i, s, t) for s, n in ((None, 4), ("", 1), ("b", 31), ("é", 9), ("Z", 2))
            for i, t in zip(range(n), [None, "", "text\nßß", "x"] * 9)]
    rows += [(None, "b", "no id"), (None, "b", None), (3, "b", "again"), (3, "b", "again")]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string").withColumn(
        "rank", F.lit("clash")).withColumn("digest", merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    found = merkle.manifest(docs.repartition(5), "digest", keep=("text", "rank"), levels=levels).withColumn(
        "proof", merkle.proof_digest(F.col("siblings"))).withColumn(
        "folded", merkle.folded_root(F.col("leaf"), F.col("siblings"))).withColumn(
        "forged", merkle.folded_root(F.sha2(F.lit("other"), 256), F.col("siblings"))).collect()
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    forest = {s: tree([leaf(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: (
        r[0] is not None, r[0] or 0, leaf(r)))]) for s in sources}
    crown = tree([forest[s][-1][0] for s in sources])
    expected = sorted((node, forest[s][-1][0], crown[-1][0], digest(*proof(forest[s], i), *proof(crown, k)))
                      for k, s in enumerate(sources) for i, node in enumerate(forest[s][0]))
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.folded == r.root and r.forged != r.root and r.rank == "clash" for r in found)


def test_log_is_gapless_and_parents_follow_their_children():
    for leaves in (1, 2, 3, 4, 9, 10, 28, 81):
        widths, level = [], 0
        while not widths or widths[-1] > 1:
            widths.append(-(-leaves // 3**level))
            level += 1
        numbers = [merkle.log_position(at, np.arange(w), leaves) for at, w in enumerate(widths)]
        assert sorted(np.concatenate(numbers)) == list(range(sum(widths)))
        for below, above in zip(numbers, numbers[1:]):
            assert all(above[i // 3] > n for i, n in enumerate(below))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, digest string")
    assert merkle.manifest(docs, "digest").collect() == []
