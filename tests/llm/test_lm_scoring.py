"""The window model against a plain walk down its tree, word by word. All texts are made up here."""

import math
import random

import numpy as np
import pytest

from pallium.llm import lm_scoring
from pallium.llm.lm_scoring import EDGE, REACH, ROWS

DOC = "doc_id long, text string"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    pairs = [("the", "cat"), ("a", "dog"), ("der", "Hund"), ("la", "casa")]
    return [(i, " ".join(f"{x} {y} {rng.choice(['runs', 'sleeps', f'w{rng.randrange(400)}'])}"
                         for x, y in rng.choices(pairs, k=30))) for i in range(200)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return lm_scoring.train(spark.createDataFrame(corpus, DOC))


def plain_chance(model, row_numbers, place, leaf):
    """Log-probability of one leaf at one place, from the weights alone."""
    tree, net = model.vocabulary.tree, model.network
    beside = [net.words[row_numbers[place + o]] for o in range(-REACH, REACH + 1) if o]
    hidden = np.tanh(np.concatenate(beside) @ net.mix + net.bias[0])
    node, total = len(tree.odds) + leaf, 0.0
    while node:
        branch = tree.parents[node]
        odds = float(hidden @ net.branches[branch]) + float(tree.odds[branch])
        total -= math.log1p(math.exp(-odds if tree.sides[node] else odds))
        node = branch
    return total


def test_scores_are_sums_over_all_words(spark, model):
    texts = [(1, "The cat sleeps"), (2, " der\tHUND never-seen runs \n"), (3, None), (4, ""), (5, " \n "), (None, "la"), (1, "The cat sleeps")]
    got = sorted(((r.doc_id or 0, r.n_words, r.log_likelihood, r.mean_log_likelihood) for r in
                  lm_scoring.pseudo_likelihoods(spark.createDataFrame(texts, DOC), model).collect()), key=lambda r: r[:2])
    known, expected = model.vocabulary, []
    for doc_id, text in texts:
        # Only A-Z change their case.
        words = [w.lower().encode() for w in (text or "").split()]
        leaves = [known.words.get(w, known.rare) for w in words]
        rows = [EDGE] * REACH + [int(known.look_up(lm_scoring.pa.array([w])).seen[REACH]) for w in words] + [EDGE] * REACH
        total = sum(plain_chance(model, rows, i + REACH, leaf) for i, leaf in enumerate(leaves))
        for word in words:
            if word not in known.words:
                ends = b" " + word + b" "
                total += sum(known.letters[a * 256 + b] for a, b in zip(ends, ends[1:]))
        expected.append((doc_id or 0, len(words), total))
    for (doc_id, n_words, total, mean), plain in zip(got, sorted(expected), strict=True):
        assert (doc_id, n_words) == plain[:2] and total == pytest.approx(plain[2], rel=1e-4)
        assert mean == pytest.approx(total / n_words) if n_words else mean is None


def test_chances_of_all_words_sum_up_to_one(model):
    rows = [EDGE, EDGE, 3, 5, ROWS - 1, EDGE, EDGE]
    leaves = range(len(model.vocabulary.words) + 1)
    assert sum(math.exp(plain_chance(model, rows, 3, leaf)) for leaf in leaves) == pytest.approx(1, abs=1e-4)
    letters = np.exp(model.vocabulary.letters).reshape(256, 256)
    assert np.allclose(letters.sum(1), 1)


def test_equally_frequent_words_are_told_apart(spark, model):
    texts = [(0, "the cat runs a dog runs"), (1, "the dog runs a cat runs"), (2, "der cat runs la dog runs")]
    right, swapped, mixed = (r.log_likelihood for r in lm_scoring.pseudo_likelihoods(
        spark.createDataFrame(texts, DOC).coalesce(1), model).orderBy("doc_id").collect())
    assert right > swapped + 1 and right > mixed + 1


def test_the_tree_gives_frequent_words_short_walks():
    counts = [40, 30, 10, 10, 5, 5]
    tree = lm_scoring.Tree.of(counts)
    steps = np.bincount(tree.walks(np.arange(6))[0])
    assert (steps * counts).sum() == 220 and list(steps) == sorted(steps)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "once")]])
def test_corpora_with_next_to_no_words(spark, rows):
    docs = spark.createDataFrame(rows, DOC)
    got = lm_scoring.pseudo_likelihoods(docs, lm_scoring.train(docs)).collect()
    assert len(got) == len(rows) and all(math.isfinite(r.log_likelihood) for r in got)
