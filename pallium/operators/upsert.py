"""Merging masked batches into a replica that keeps the latest version of each row.

:func:`latest_versions` combines the stored replica with a new batch: per key,
the row with the highest version wins, and on a tie the stored row is kept, so
an older or repeated version never replaces what is stored and nothing is ever
deleted. Few keys come twice, so rows move to their key's partition first and
are sorted and aggregated (``max_by`` over a struct) only there. A batch without
a new key or a higher version, such as one that runs again, leaves the replica
as it is: only keys and versions are compared, and nothing is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pallium.functions.keyed import quote
from pallium.sources.versioned import VersionedTable


def latest_versions(stored: DataFrame | None, batch: DataFrame, key: str, version: str) -> DataFrame:
    columns = batch.columns
    # Spark can't hash maps.
    hashable = [F.col(quote(f.name)).cast("string") if "map<" in f.dataType.simpleString() else F.col(quote(f.name))
                for f in batch.schema.fields]
    incoming = batch.withColumn("__stored", F.lit(0))
    both = incoming if stored is None else stored.select(*columns).withColumn("__stored", F.lit(1)) \
        .unionByName(incoming)
    # A stored row is the only one of its key, so just new rows need a tie-breaker.
    order = F.struct(F.col(quote(version)), F.col("__stored"),
                     F.when(F.col("__stored") == 0, F.xxhash64(*hashable)))
    best = both.repartition(F.col(quote(key))).groupBy(F.col(quote(key)).alias("__key")).agg(
        F.max_by(F.struct(*[F.col(quote(c)) for c in columns]), order).alias("__row"))
    return best.select("__row.*")


def brings_news(stored: DataFrame, batch: DataFrame, key: str, version: str) -> bool:
    """Whether a batch has a key that the replica lacks, or a higher version of one."""
    came = batch.groupBy(F.col(quote(key)).alias("__key")).agg(F.max(quote(version)).alias("__came"))
    held = stored.select(F.col(quote(key)).alias("__held_key"), F.col(quote(version)).alias("__held"), F.lit(True).alias("__known"))
    newer = F.col("__came").isNotNull() & (F.col("__held").isNull() | (F.col("__came") > F.col("__held")))
    return not came.join(held, F.col("__key").eqNullSafe(F.col("__held_key")), "left").where(
        F.col("__known").isNull() | newer).isEmpty()


def merge_into(target: VersionedTable, batch: DataFrame, key: str, version: str) -> int:
    """Merge a batch into the replica; returns the replica's version, a new one if the batch changed anything."""
    stored = target.current()
    if stored is not None and not brings_news(stored, batch, key, version):
        return target.versions()[-1]
    return target.commit(latest_versions(stored, batch, key, version))
