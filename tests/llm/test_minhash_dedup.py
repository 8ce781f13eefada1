"""Sketches against exact similarities, and near copies against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from pallium.llm import minhash_dedup as minhash

WORD = re.compile("[^\x20\x09-\x0D]+")


def changed(rng, words, share):
    return [f"new{rng.random()}" if rng.random() < share else w for w in words]


def corpus(rng):
    texts = [None, "", " \n", "Short text", "short TEXT", "short text here"]
    for size in (5, 9, 30, 200, 900):
        for _ in range(4):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts += [" ".join(changed(rng, base, share)) for share in (0, 0, 0.01, 0.03, 0.05, 0.08)]
            texts += [" ".join(base[:int(size * cut)]) for cut in (0.9, 0.8, 0.7)]
    # Many copies of one text, each with its own change.
    base = [f"v{i}" for i in range(60)]
    return texts + [" ".join(changed(rng, base, 0.02)) for _ in range(120)]


def plain_groups(texts, words, percent):
    sets = []
    for text in texts:
        found = WORD.findall((text or "").lower())
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return [(len(s), top(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize("block", [3_000_000, 3_000])
def test_near_copies_equal_all_pairs(spark, block):
    texts = corpus(random.Random(2))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, id string, n int")
    found = {r.doc_id: r for r in minhash.near_duplicates(docs.repartition(3), block_shingles=block).collect()}
    expected = plain_groups(texts, 4, 80)
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_rows_without_an_id_or_repeated(spark):
    text = "one text that is here more than once"
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (7, text)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()), key=str)
    assert found == [(0, None, True), (0, None, True), (4, 4, True), (4, 4, True), (7, 4, False)]
    assert minhash.near_duplicates(docs.limit(0)).collect() == []


def test_registers_estimate_similarity():
    rng = np.random.default_rng(4)
    for shared, own in ((900, 100), (300, 300), (0, 3000)):
        errors = []
        for _ in range(60):
            values = rng.integers(1 << 63, size=shared + 2 * own, dtype=np.uint64) * np.uint64(2)
            sets = [np.unique(values[:shared + own]), np.unique(np.concatenate([values[:shared], values[shared + own:]]))]
            sketches = minhash.registers(sets)
            sizes = np.array([len(sets[1])])
            errors.append(minhash.similarity(sketches[0], len(sets[0]), sketches[1:], sizes)[0][0] - shared / (shared + 2 * own))
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06
