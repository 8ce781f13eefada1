"""Near copies by HyperMinHash: small sketches find who may be a copy, full shingle sets decide.

A document's shingle hashes fall into :data:`BUCKETS` buckets. Of the least hash in
each, a register keeps the number of leading zeros and the next few bits, 16 bits in
all. Documents that agree in a whole band of registers are brought together;
chains of such meetings form neighbourhoods. Within one, registers estimate the
similarity of every pair, corrected for registers that agree by chance, and pairs
that may reach the limit are compared shingle by shingle.

At a similarity of 0.8, about one link in 10 million has no band in common, and
five standard errors are allowed for the estimate.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pallium.llm.components import components
from pallium.llm.shingles import pieces, shingles
from pallium.llm.tables import written

BUCKET_BITS, MANTISSA_BITS = 7, 10
BUCKETS = 1 << BUCKET_BITS
#: Registers in a band; 4 registers of 16 bits are one 64-bit number.
BAND = 4
#: Shingles that are searched in one task, about.
BLOCK_SHINGLES = 3_000_000
#: Of a neighbourhood in several blocks, every block also gets this part of a block's documents.
GREETERS = 8
MARGIN = 5.0

#: For each bucket, the order in which it looks for a register to borrow when it is empty.
_DONORS = np.random.default_rng(0).permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
_BAND_SEEDS = np.random.default_rng(1).integers(1 << 63, size=BUCKETS // BAND, dtype=np.uint64)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per sorted shingle set; 0 stands for an empty bucket."""
    found = np.zeros((len(sets), BUCKETS), np.uint16)
    values = np.concatenate([np.empty(0, np.uint64), *sets])
    places = np.repeat(np.arange(len(sets)) * BUCKETS, list(map(len, sets))) + (
        values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    least = np.flatnonzero(np.diff(places, prepend=-1))
    # 53 bits fit a float exactly, whose exponent tells the leading zeros.
    rest = (values[least] << np.uint64(BUCKET_BITS)) >> np.uint64(11)
    zeros = np.minimum(53 - np.frexp(rest.astype(np.float64))[1], 52).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1)) & np.uint64((1 << 53) - 1)) >> np.uint64(53 - MANTISSA_BITS)
    found.ravel()[places[least]] = (zeros << np.uint64(MANTISSA_BITS) | mantissa) + np.uint64(1)
    return found


def bands(sketches: np.ndarray) -> np.ndarray:
    """One number per band of registers; empty buckets borrow, so that small sets agree as often as large ones."""
    full = sketches.copy()
    for bucket in range(BUCKETS):
        empty = np.flatnonzero(sketches[:, bucket] == 0)
        order = _DONORS[bucket]
        donor = order[np.argmax(sketches[np.ix_(empty, order)] > 0, axis=1)]
        full[empty, bucket] = sketches[empty, donor]
    mixed = (np.ascontiguousarray(full).view(np.uint64) ^ _BAND_SEEDS) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)


def _chance(left: int, right: np.ndarray) -> np.ndarray:
    """How likely the registers of one bucket agree for unrelated sets of these sizes.

    The least hashes are spread exponentially; both must fall into one cell, and
    cells are half as wide with every leading zero.
    """
    x, y = left / BUCKETS, right / BUCKETS
    edge = 0.5 ** np.arange(54)
    inside = np.exp(-np.outer(x + y, edge[1:])) - np.exp(-np.outer(x + y, edge[:-1]))
    return x * y / (x + y) * (inside @ edge[1:]) * 0.5**MANTISSA_BITS


#: The same by the sizes' powers of two; more exactness is lost in the registers' own error.
_CHANCE = np.stack([_chance(2**i, 2.0 ** np.arange(40)) for i in range(40)])


def similarity(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of one sketch with others, and the buckets that either has."""
    used = ((others > 0) | (own > 0)).sum(1)
    agree = ((others == own) & (own > 0)).sum(1)
    chance = _CHANCE[int(np.log2(size)), np.log2(sizes).astype(int)]
    return (agree - used * chance) / used, used


def linked_groups(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first one that it is linked with, directly or through others.

    A set that is reached isn't compared again: one link into a group is enough.
    """
    sizes, limit = np.array(list(map(len, sets))), percent / 100
    root, left = np.arange(len(sets)), np.arange(len(sets))
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            at = waiting.pop()
            near = left[100 * np.minimum(sizes[left], sizes[at]) >= percent * np.maximum(sizes[left], sizes[at])]
            if not len(near):
                continue
            estimate, used = similarity(sketches[at], sizes[at], sketches[near], sizes[near])
            near = near[estimate >= limit - MARGIN * np.sqrt(limit * (1 - limit) / used)]
            shared = np.array([_shared(sets[at], sets[i]) for i in near], np.int64)
            new = near[100 * shared >= percent * (sizes[at] + sizes[near] - shared)]
            root[new] = start
            left = np.setdiff1d(left, new, assume_unique=True)
            waiting += new.tolist()
    return root


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    return int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())


def _sketched(rows: DataFrame, words: int) -> DataFrame:
    """(id, n, digest, sketch, bands); of equal sets in a piece, only the first has bands."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
            digests = [md5(s.tobytes()).digest() if len(s) else None for s in sets]
            sketches, first = registers(sets), {d: i for i, d in reversed(list(enumerate(digests))) if d}
            keys = bands(sketches).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(list(map(len, sets)), pa.int64()), pa.array(digests, pa.binary()),
                pa.array([s.tobytes() for s in sketches], pa.binary()),
                pa.array([k if first.get(d) == i else None for i, (k, d) in enumerate(zip(keys, digests, strict=True))],
                         pa.list_(pa.int64()))], ["id", "n", "digest", "sketch", "bands"])

    return rows.mapInArrow(sketch, "id long, n long, digest binary, sketch binary, bands array<long>")


def _neighbourhoods(sketches: DataFrame) -> DataFrame:
    """(id, component) of different sets that are connected through equal bands."""
    firsts = sketches.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("id"))
    # A set's first row may have left its bands to an earlier row of its piece, so bands go by digest.
    banded = sketches.select("digest", F.explode("bands").alias("band"))
    held = banded.groupBy("band").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least <> most")
    edges = banded.join(held, "band").select("digest", "least").where("digest <> least").distinct()
    named = firsts.select(F.col("digest").alias("least"), F.col("id").alias("b"))
    return components(edges.join(firsts, "digest").join(named, "least").select(F.col("id").alias("a"), "b"))


def _links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): members (block, component, id, text, sketch) and the first of the group they are in, by block."""
    def search(block: pa.Table) -> pa.Table:
        block = block.sort_by([("component", "ascending"), ("id", "ascending")])
        ids, home = block.column("id").to_numpy(), block.column("component").to_numpy()
        sketches = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint16).reshape(-1, BUCKETS)
        sets = [shingles(t.as_py(), words) for t in block.column("text")]
        ends = [*np.flatnonzero(np.diff(home)) + 1, len(ids)]
        first = [ids[start:end][linked_groups(sets[start:end], sketches[start:end], percent)]
                 for start, end in zip([0, *ends], ends)]
        return pa.table({"a": ids, "b": np.concatenate(first)})

    return members.groupBy("block").applyInArrow(search, "a long, b long").where("a <> b")


def _searched(members: DataFrame, words: int, percent: int, block_shingles: int) -> DataFrame:
    """(id, component) of the linked ones among ``members`` (id, n, component, text, sketch).

    Small neighbourhoods share blocks. A large one is split into parts that all
    hold the same few greeters, through whom the copies of one text find together.
    What then stands outside the largest group meets every part once more.
    """
    sizes = members.groupBy("component").agg(F.sum("n").alias("total")).withColumn(
        "parts", F.ceil(F.col("total") / block_shingles).cast("int"))
    every, largest = sizes.agg(F.sum("total"), F.max("parts")).first()
    blocks = max(1, -(-(every or 0) // block_shingles))
    placed = members.join(sizes.select("component", "parts"), "component").withColumn("draw", F.xxhash64("id"))
    own = F.pmod("draw", F.col("parts")).cast("int")
    greets = F.pmod(F.shiftright("draw", 20), F.col("parts") * GREETERS) == 0
    met = placed.withColumn("part", F.explode(F.when(greets, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))))
    block = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(blocks))).otherwise(F.xxhash64("component", "part"))
    links = written(_links(met.withColumn("block", block), words, percent), "near-copy-links")
    if (largest or 1) == 1:
        return components(links)
    groups = components(links).select(F.col("id").alias("of"), F.col("component").alias("group"))
    split = placed.where("parts > 1").join(groups, F.col("id") == F.col("of"), "left").withColumn("group", F.coalesce("group", "id"))
    main = split.groupBy("component", "group").agg(F.sum("n").alias("held")).groupBy("component").agg(
        F.max_by("group", "held").alias("main"), (F.sum("held") - F.max("held")).alias("outside"))
    again = split.join(main, "component").where("outside > 0").withColumn(
        "rows", F.ceil(F.col("outside") / block_shingles).cast("int"))
    row = F.pmod(F.shiftright("draw", 40), F.col("rows")).cast("int")
    inside = again.select("*", own.alias("part"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"))
    outside = again.where(F.col("group") != F.col("main")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), row.alias("row"))
    meeting = inside.unionByName(outside).withColumn("block", F.xxhash64("component", "part", "row")).dropDuplicates(["block", "id"])
    return components(links.unionByName(_links(meeting, words, percent)))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, percent: int = 80,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``docs``; ids are integers.

    Documents link if they share ``percent`` of the shingles that either has;
    ``component_id`` is the smallest id that links lead to, whose document is kept.
    Null and blank texts have no shingles and no links. Rows without an id have no
    component and are kept. Rows that share an id should share their text.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    sketches = written(_sketched(rows, words), "minhash-sketches")
    near = written(_neighbourhoods(sketches), "minhash-neighbourhoods")
    members = rows.dropDuplicates(["id"]).join(near, "id").join(
        sketches.select("id", "n", "sketch").dropDuplicates(["id"]), "id")
    groups = _searched(members, words, percent, block_shingles).select(F.col("id").alias("first"), "component")
    classes = sketches.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")).join(
        groups, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.select("id", "n", "digest").join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))
