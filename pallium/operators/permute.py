"""One-to-one shuffles of a column's distinct values.

A shuffle pairs every distinct non-null value of a domain with another value of
the same domain, one-to-one: the domain is put in two independent keyed random
orders and the values at equal positions are paired. A value may be paired with
itself, as in any uniformly random permutation.

Ranking a whole domain with one unpartitioned window would move it to a single
task. Instead each value's 60-bit keyed draw is split into a bucket (its top
:data:`RANK_BUCKET_BITS` bits) and a position within the bucket: values are
ranked inside their bucket by a partitioned window, and each bucket's offset is
the running total of the counts of the buckets before it. Only the per-bucket
counts, at most ``2**RANK_BUCKET_BITS`` rows, are gathered in one place; the
domain itself stays spread over the cluster. Draws are uniform, so buckets are
even and no task receives a hot bucket, whatever the data's skew.

A shuffle may also be restricted to classes (``class`` column): values are then
paired only with values of the same class, for example values with the same row
count, which keeps a column's multiset of values exactly. Ranks, buckets and
offsets are then per class; a class holding most of the domain is still spread
over all its buckets.

The distinct domain with both draws is computed once and checkpointed to the session's checkpoint folder, so both
rankings read it instead of recomputing the ``distinct`` over the source table,
and a lost executor never forces that shuffle again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pallium.functions.keyed import canonical_text, digest, draw, quote

RANK_BUCKET_BITS = 16
# Bytes that a pair takes in a broadcast table besides its texts.
PAIR_OVERHEAD = 64


def domain(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of a column, as a one-column frame named ``value``."""
    c = F.col(quote(column))
    return df.select(c.alias("value")).where(c.isNotNull()).distinct()


def domain_by_count(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values with their row count as ``class``."""
    c = F.col(quote(column))
    return (df.where(c.isNotNull()).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("class")))


def _bucket(h: Column) -> Column:
    return F.shiftright(h, 60 - RANK_BUCKET_BITS).cast("int")


def _rank(keyed: DataFrame, h: str, bucket: str, classes: bool = False) -> DataFrame:
    """``value, _c, rank``: ranks 0..n-1 within each class ``_c`` in the order of draw ``h``.

    Ties are broken by the value. Without classes, the offsets table has at
    most 2**RANK_BUCKET_BITS rows and is broadcast; with classes its size follows
    the data and Spark's size checks pick the join.
    """
    counts = keyed.groupBy("_c", F.col(bucket).alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("_c").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    if not classes:
        running = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_c", "_b", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    # Only what orders the values moves with them.
    own = ["_c"] if classes else []
    within = Window.partitionBy(*own, "_b").orderBy(h, "value")
    ranked = keyed.select("value", *own, h, F.col(bucket).alias("_b")).withColumn("_rn", F.row_number().over(within))
    side = offsets if classes else F.broadcast(offsets.drop("_c"))
    return (ranked.join(side, [*own, "_b"])
            .select("value", *own, (F.col("_offset") + F.col("_rn") - F.lit(1)).alias("rank")))


def keyed_draws(values: DataFrame, salt: str) -> DataFrame:
    """The domain with its class and two independent keyed draws, ``from`` and ``to``."""
    dtype = values.schema["value"].dataType
    text = canonical_text(F.col("value"), dtype)
    h_from = draw(digest(salt + "from", text))
    h_to = draw(digest(salt + "to", text))
    cls = F.col("class").cast("long") if "class" in values.columns else F.lit(0).cast("long")
    return values.select("value", cls.alias("_c"), h_from.alias("_hf"), h_to.alias("_ht")) \
        .select("*", _bucket(F.col("_hf")).alias("_bf"), _bucket(F.col("_ht")).alias("_bt"))


def keyed_rank(values: DataFrame, salt: str) -> DataFrame:
    """Rank the distinct values of column ``value`` in the keyed random order of ``salt``.

    Returns ``value, rank`` with ranks 0 .. n-1, equal to a global sort by the
    keyed draw (ties broken by the value), without a single-partition sort.
    """
    dtype = values.schema["value"].dataType
    text = canonical_text(F.col("value"), dtype)
    h = draw(digest(salt, text))
    keyed = values.select("value", F.lit(0).cast("long").alias("_c"), h.alias("_h")) \
        .withColumn("_bk", _bucket(F.col("_h")))
    return _rank(keyed, "_h", "_bk").select("value", "rank")


def permutation_map(values: DataFrame, salt: str, checkpoint: bool = True) -> DataFrame:
    """A keyed one-to-one pairing ``fromvalue, tovalue`` of a domain with itself.

    ``values`` holds the distinct non-null values in column ``value`` (see
    :func:`domain`), and optionally a ``class`` column (see
    :func:`domain_by_count`) restricting pairs to values of the same class.
    Equal salt and equal domain give equal pairs. Without ``checkpoint``, both
    rankings compute the domain anew.
    """
    keyed = keyed_draws(values, salt)
    return _paired(keyed.checkpoint(eager=True) if checkpoint else keyed, "class" in values.columns)


def permutation_of_new(values: DataFrame, salt: str) -> DataFrame | None:
    """The pairs of :func:`permutation_map`, or None without values, which are sought only once."""
    keyed = keyed_draws(values, salt).checkpoint(eager=True)
    return None if keyed.isEmpty() else _paired(keyed, "class" in values.columns)


def measured_permutation(values: DataFrame, salt: str) -> tuple[DataFrame, int]:
    """The pairs of :func:`permutation_map` and the memory they take, about, counted on the stored domain."""
    keyed = keyed_draws(values, salt).checkpoint(eager=True)
    text = canonical_text(F.col("value"), values.schema["value"].dataType).alias("text")
    return _paired(keyed, "class" in values.columns), pair_memory(keyed.select(text), "text", "text")


def pair_memory(pairs: DataFrame, source: str, target: str) -> int:
    """Bytes that a broadcast of ``pairs`` takes, about, by its rows and the length of its texts."""
    text = F.octet_length(source) + F.octet_length(target)
    return int(pairs.agg(F.coalesce(F.sum(text + PAIR_OVERHEAD), F.lit(0))).first()[0])


def _paired(keyed: DataFrame, classes: bool) -> DataFrame:
    source = _rank(keyed, "_hf", "_bf", classes).withColumnRenamed("value", "fromvalue")
    target = _rank(keyed, "_ht", "_bt", classes).withColumnRenamed("value", "tovalue")
    return source.join(target, ["_c", "rank"] if classes else "rank").select("fromvalue", "tovalue")
