"""Scoring documents with a language model that sees both sides of every word.

A small network reads the words around a place and predicts the word in the
middle. The summed log-probabilities of all words given their neighbours are the
document's pseudo-likelihood: low means per word mark scrambled or foreign text.

The network predicts a word as a walk down a Huffman tree of all frequent words:
at each branch it gives the chance of either side, so the chances of all words
sum up to 1, however many there are. Words too rare for a place in the tree share
one leaf, and their letters tell them apart, so every text has a probability.

The number of words in the tree grows with the square root of the corpus. Word
counts, letters and weights come from every document. Each partition trains its
own copy of the network on its documents, starting from the same weights, and
Spark averages the copies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pallium.llm.tables import written

#: Words to each side that a prediction sees.
REACH = 2
#: Numbers that describe a word, a branch or a place.
WIDTH = 24
#: Weight rows for words, and as many for branches. The most frequent half of them
#: have a row each; all others share the second half.
ROWS = 1 << 15
#: Branches near the root that every prediction looks at.
HEAVY = 128
#: Training hides one word in so many, chosen at random, and predicts it; scoring predicts every word.
HIDDEN_SHARE = 4
RATE = 0.1
BATCH = 4096
_OFFSETS = np.array([o for o in range(-REACH, REACH + 1) if o])
#: The row that stands beside the first and last word of a text.
EDGE = ROWS
_BLANK = 32


def weight_rows(numbers: np.ndarray) -> np.ndarray:
    """The weight row of each word or branch, numbered from the most frequent."""
    return np.where(numbers < ROWS, numbers, ROWS // 2 + numbers % (ROWS // 2)).astype(np.uint16)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of binary ``texts``, A-Z in lower case, and the number of words in each text."""
    # Only the bytes of blanks and of A-Z matter, so broken UTF-8 does no harm.
    lists = pc.ascii_split_whitespace(pc.ascii_lower(
        pa.Array.from_buffers(pa.string(), len(texts), texts.buffers(), texts.null_count, texts.offset)))
    flat = lists.flatten().view(pa.binary())
    full = pc.greater(pc.binary_length(flat), 0)
    ends = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
    return flat.filter(full).dictionary_encode(), np.diff(ends[bounds])


@dataclass(frozen=True)
class Tree:
    """A Huffman tree. Branches are numbered from the root, 0; leaves follow them."""

    parents: np.ndarray
    sides: np.ndarray
    #: Per branch the log-odds of side 1 by frequency alone.
    odds: np.ndarray

    @classmethod
    def of(cls, counts: list[int]) -> Tree:
        """The tree whose leaves have these counts, which must not rise."""
        branches = len(counts) - 1
        parents, sides = np.zeros(branches + len(counts), np.int64), np.zeros(branches + len(counts), np.int8)
        odds, weights = np.zeros(branches, np.float32), np.zeros(branches)
        leaf = lightest = branches  # the next leaf to place; one above the next branch to place
        for branch in reversed(range(branches)):
            pair = []
            for side in (0, 1):
                if leaf >= 0 and (lightest - 1 <= branch or counts[leaf] <= weights[lightest - 1]):
                    node, weight, leaf = branches + leaf, counts[leaf], leaf - 1
                else:
                    lightest -= 1
                    node, weight = lightest, weights[lightest]
                parents[node], sides[node] = branch, side
                pair.append(weight)
            weights[branch], odds[branch] = sum(pair), np.log(pair[1] / pair[0])
        return cls(parents, sides, odds)

    def walks(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``leaves``, branch, side) for all branches above all leaves."""
        if not len(self.odds):
            return (np.zeros(0, np.int64),) * 3
        place, node, found = np.arange(len(leaves)), leaves + len(self.odds), []
        while len(node):
            branch = self.parents.take(node)
            found.append((place, branch, self.sides.take(node)))
            below = np.flatnonzero(branch)
            place, node = place.take(below), branch.take(below)
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


@dataclass(frozen=True)
class Passage:
    """Words of several texts, ready for the network."""

    sizes: np.ndarray
    #: Weight rows of all words, with ``REACH`` edges around each text.
    seen: np.ndarray
    #: Where each word stands in ``seen``.
    middle: np.ndarray
    leaves: np.ndarray
    #: Log-probability of each word's letters; 0 for words with a leaf of their own.
    spelling: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    #: Leaves of the frequent words; ``rare`` is that of all others.
    words: dict[bytes, int]
    rare: int
    tree: Tree
    #: Log-probability of a byte after another; a blank stands for either end of a word.
    letters: np.ndarray

    def look_up(self, texts: pa.Array) -> Passage:
        found, sizes = split_words(texts)
        which, words = found.indices.to_numpy(), found.dictionary.to_pylist()
        leaves = np.fromiter((self.words.get(w, self.rare) for w in words), np.int64, len(words))
        rows, spelling = weight_rows(leaves), np.zeros(len(words))
        unknown = np.flatnonzero(leaves == self.rare)
        if len(unknown):
            rare = [words[i] for i in unknown]
            rows[unknown] = [ROWS // 2 + zlib.crc32(w) % (ROWS // 2) for w in rare]
            pairs, lengths = letter_pairs(rare)
            spelling[unknown] = np.add.reduceat(self.letters[pairs], np.cumsum(lengths) - lengths)
        middle = np.arange(len(which)) + REACH * np.repeat(np.arange(1, len(sizes) + 1), sizes)
        seen = np.full(len(which) + REACH * (len(sizes) + 1), EDGE, np.uint16)
        seen[middle] = rows[which]
        return Passage(sizes, seen, middle, leaves[which], spelling[which])


def letter_pairs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """256 * byte + next byte along all words and their ends, and the number of pairs in each word."""
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    return codes[:-1] * 256 + codes[1:], np.fromiter(map(len, words), np.int64, len(words)) + 1


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all documents; words are what blanks separate, A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = split_words(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [words.dictionary, pa.array(np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)), pa.int64())],
                ["word", "n"])

    return docs.select(F.col(text).cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """A tree of all words that occur often enough, and the letters of the others.

    A word needs 2 occurrences, or a 400th of the square root of all words if that
    is more: 22 in 0.5 GB of text, 10,000 in 100 TB.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") >= max(2, total**0.5 / 400)
    top = counts.where(often).toArrow()
    n = top.column("n").to_numpy()

    def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 16, np.int64)
        for batch in batches:
            if batch.num_rows:
                pairs, lengths = letter_pairs(batch.column(0).to_pylist())
                seen += np.bincount(pairs, np.repeat(batch.column(1).to_numpy(), lengths), 1 << 16).astype(np.int64)
        met = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(seen[met])], ["pair", "n"])

    pairs = counts.where(~often).select("word", "n").mapInArrow(count_letters, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).toArrow()
    letters = np.ones((256, 256))
    letters.ravel()[pairs.column("pair").to_numpy()] += pairs.column("n").to_numpy()
    # The rare words' leaf also stands for words not in the corpus.
    sizes = np.append(n, total - n.sum() + 1)
    order = np.lexsort((np.arange(len(sizes)), -sizes))
    leaves = np.empty(len(sizes), np.int64)
    leaves[order] = np.arange(len(sizes))
    words = top.column("word").to_pylist()
    return Vocabulary(dict(zip(words, leaves[:-1].tolist(), strict=True)), int(leaves[-1]), Tree.of(sizes[order].tolist()),
                      np.log(letters / letters.sum(1, keepdims=True)).ravel())


class WindowNetwork:
    """One hidden layer over the words at each offset; its product with a branch's weights shifts the odds there."""

    #: Rows for words and the edge, for branches, for mixing the offsets, and the bias.
    parts = (ROWS + 1, ROWS, len(_OFFSETS) * WIDTH, 1)

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.2, (sum(self.parts), WIDTH))
            weights[ROWS + 1:2 * ROWS + 1] = 0  # at first, words are as likely as they are frequent
        self.weights = np.array(weights, np.float32)
        self.slopes = np.full(len(weights), 1e-6, np.float32)
        self.uses = np.zeros(len(weights), np.int64)
        self.begins = np.cumsum((0, *self.parts))
        self.words, self.branches, self.mix, self.bias = np.split(self.weights, self.begins[1:-1])

    def _hidden(self, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.words.take(beside, 0).reshape(len(beside), -1)
        return inputs, np.tanh(inputs @ self.mix + self.bias)

    def _odds(self, tree: Tree, place: np.ndarray, branch: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-odds of side 1 at each step of the walks; which steps pass a heavy branch, and which another."""
        # Most steps pass a few branches near the root: one matrix product serves them.
        odds, heavy, other = tree.odds.take(branch), np.flatnonzero(branch < HEAVY), np.flatnonzero(branch >= HEAVY)
        near_root = hidden @ self.branches[:HEAVY].T
        odds[heavy] += near_root.ravel().take(place.take(heavy) * HEAVY + branch.take(heavy))
        odds[other] += np.einsum("ij,ij->i", self.branches.take(weight_rows(branch.take(other)), 0),
                                 hidden.take(place.take(other), 0))
        return odds, heavy, other

    def log_chances(self, tree: Tree, text: Passage) -> np.ndarray:
        """Per word the log-probability of its leaf given its neighbours."""
        found = np.zeros(len(text.middle))
        for i in range(0, len(found), BATCH):
            part = slice(i, i + BATCH)
            _, hidden = self._hidden(text.seen[text.middle[part, None] + _OFFSETS])
            place, branch, side = tree.walks(text.leaves[part])
            odds, _, _ = self._odds(tree, place, branch, hidden)
            found[part] = -np.bincount(place, np.log1p(np.exp(np.where(side, -odds, odds))), len(hidden))
        return found

    def _step(self, part: int, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Move some rows of a part against their slopes, less the more they have moved (AdaGrad by row)."""
        rows = rows + self.begins[part]
        self.slopes[rows] += np.einsum("ij,ij->i", slopes, slopes) / WIDTH
        self.weights[rows] -= RATE * slopes / np.sqrt(self.slopes[rows])[:, None]

    def learn(self, tree: Tree, text: Passage, chosen: np.ndarray) -> None:
        """Learn to predict the ``chosen`` words of a text."""
        for i in range(0, len(chosen), BATCH):
            part = chosen[i:i + BATCH]
            beside = text.seen[text.middle[part, None] + _OFFSETS]
            inputs, hidden = self._hidden(beside)
            place, branch, side = tree.walks(text.leaves[part])
            odds, heavy, other = self._odds(tree, place, branch, hidden)
            error = (1 / (1 + np.exp(-odds)) - side).astype(np.float32)
            near_root = np.zeros((len(hidden), HEAVY), np.float32)
            near_root[place[heavy], branch[heavy]] = error[heavy]
            place, row, error = place[other], weight_rows(branch[other]), error[other, None]
            back = near_root @ self.branches[:HEAVY]
            where, sums, _ = sums_by_key(place.astype(np.uint16), error * self.branches.take(row, 0))
            back[where] += sums
            back *= 1 - hidden**2
            into_words = (back @ self.mix.T).reshape(-1, WIDTH)
            self._step(1, np.arange(HEAVY), near_root.T @ hidden)
            self._step(2, np.arange(len(self.mix)), inputs.T @ back)
            self._step(3, np.arange(1), back.sum(0, keepdims=True))
            for number, rows, slopes in ((1, row, error * hidden.take(place, 0)), (0, beside.ravel(), into_words)):
                met, sums, times = sums_by_key(rows, slopes)
                self._step(number, met, sums)
                self.uses[met + self.begins[number]] += times
            self.uses[self.begins[1]:self.begins[1] + HEAVY] += len(hidden)
            self.uses[self.begins[2]:] += len(hidden)


def sums_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sum of their rows of ``values``, and how many there are."""
    if not len(keys):
        return np.zeros(0, np.int64), values, np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    met = keys[order]
    starts = np.flatnonzero(np.append(True, met[1:] != met[:-1]))
    return met[starts].astype(np.int64), np.add.reduceat(values.take(order, 0), starts), np.diff(np.append(starts, len(met)))


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    network: WindowNetwork


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LanguageModel:
    """Count and learn from every row of ``docs``.

    A first eighth of the documents, chosen by a hash, brings the network into a
    region where the copies that learn from the others can be averaged well.
    """
    words = vocabulary(written(count_words(docs, text), "word-counts"))
    shared = docs.sparkSession.sparkContext.broadcast(words)
    network = WindowNetwork()
    columns = [f"w{i}" for i in range(WIDTH)]
    first = F.pmod(F.xxhash64(doc_id), F.lit(8)) == 0
    for part in (first, ~first):
        start = docs.sparkSession.sparkContext.broadcast(network.weights)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, draw = WindowNetwork(start.value), np.random.default_rng(0)
            for batch in batches:
                found = shared.value.look_up(batch.column(0))
                own.learn(shared.value.tree, found, np.flatnonzero(draw.integers(0, HIDDEN_SHARE, len(found.middle)) == 0))
            used = np.flatnonzero(own.uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(own.uses[used]), *map(pa.array, own.weights[used].T.copy())], ["row", "uses", *columns])

        # One row per row of weights comes back, however many copies were trained.
        means = docs.where(part).select(F.col(text).cast("binary")).mapInArrow(
            learn, "row long, uses long, " + ", ".join(f"{c} float" for c in columns)).groupBy("row").agg(
                *[(F.sum(F.col(c) * F.col("uses")) / F.sum("uses")).cast("float").alias(c) for c in columns]).toArrow()
        weights = network.weights.copy()
        weights[means.column("row").to_numpy()] = np.stack([means.column(c).to_numpy() for c in columns], 1)
        network = WindowNetwork(weights)
    return LanguageModel(words, network)


def pseudo_likelihoods(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, log_likelihood (summed over all words) and log_likelihood per word.

    Texts without words, null ones too, have a sum of 0 and no mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, network = shared.value.vocabulary, shared.value.network
            found = words.look_up(batch.column(1))
            total = np.concatenate(([0.0], np.cumsum(network.log_chances(words.tree, found) + found.spelling)))
            ends, sizes = np.cumsum(found.sizes), found.sizes
            sums = np.where(sizes > 0, total[ends] - total[ends - sizes], 0.0)
            means = np.divide(sums, sizes, out=np.zeros(len(sizes)), where=sizes > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums), pa.array(means, mask=sizes == 0)],
                ["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {id_type}, n_words long, log_likelihood double, mean_log_likelihood double")
