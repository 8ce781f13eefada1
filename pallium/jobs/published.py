"""Changing what is already published: a new key, forgotten people, lasting names, and results turned back.

Each job works on the map store and the masked copies that earlier jobs left. Maps
and copies of one generation lie in folders of the same number, so that a copy and
the maps that made it are always found together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.config import MaskSettings
from pallium.functions.keyed import derive_salt, quote
from pallium.jobs.reports import union_all
from pallium.operators.composite import ensure_tuple_shuffle, mask_tuples
from pallium.operators.maps import as_text_pairs, typed_pairs
from pallium.operators.permute import permutation_map
from pallium.plans.database import DatabaseMasker, MapSpec, perm_salt, run_concurrently
from pallium.sources import files
from pallium.sources.map_store import MapStore, perm_name


def copies_of(store: MapStore, copies: str) -> str:
    """The folder of the masked copies that belong to a store's generation."""
    return f"{copies.rstrip('/')}/generation={store.generation:06d}"


def retire(masker: DatabaseMasker, copies: str) -> list[str]:
    """Delete a past generation's maps and copies; returns folders that other runs wrote."""
    folder = copies_of(masker.store, copies)
    return masker.store.retire() + files.remove_made(
        masker.spark, [f"{folder}/{sub}" for sub in files.subfolders(masker.spark, folder)])


def rekey_copy(masker: DatabaseMasker, table: str, columns: Sequence[str], copies: str, key: str) -> DataFrame:
    """Move a table's published copy, and all stored maps, to a new key.

    Returns, per shuffled column and masked value of the old copy, the value that
    stands for the same original now, and the rows that held it. The two maps meet
    inside this job only; originals are neither returned nor written. Until the new
    store goes live, at the end, a job that stopped can simply run again.
    """
    spark = masker.spark
    new = masker.rekeyed(key)
    folder = copies_of(new.store, copies)
    new.publish(table, folder)
    old_copy = spark.read.parquet(f"{copies_of(masker.store, copies)}/{table}_masked")
    parts = []
    for column in columns:
        name, dtype = perm_name(*masker.domain_of(table, column)), old_copy.schema[column].dataType
        before, after = (typed_pairs(m.store.read(name), dtype).select("fromvalue", F.col("tovalue").alias(f"{side}_value"))
                         for m, side in ((masker, "old"), (new, "new")))
        held = old_copy.where(F.col(quote(column)).isNotNull()).groupBy(F.col(quote(column)).alias("old_value")).agg(
            F.count(F.lit(1)).alias("row_count"))
        parts.append(held.join(before, "old_value").join(after, "fromvalue").select(
            F.lit(column).alias("column_name"), "old_value", "new_value", "row_count"))
    path = f"{folder}/{table}_new_keys"
    union_all(parts).write.parquet(files.made(path))
    new.store.go_live()
    retire(masker, copies)
    return spark.read.parquet(path)


def without_subjects(tables: Mapping[str, DataFrame], subjects: DataFrame, key: str,
                     references: Sequence[str]) -> dict[str, DataFrame]:
    """The tables without the rows whose ``key`` is in ``subjects``; columns in ``references`` that name one become NULL."""
    # Grouped rather than distinct: the ids then bring no file places of their own into the joined tables.
    ids = subjects.where(F.col(quote(key)).isNotNull()).groupBy(F.col(quote(key)).alias("__subject")).agg(
        F.count(F.lit(1))).select("__subject")
    left = {}
    for name, df in tables.items():
        out = df.join(ids, F.col(quote(key)) == F.col("__subject"), "left_anti") if key in df.columns else df
        for column in references:
            if column in df.columns:
                out = out.join(ids, F.col(quote(column)) == F.col("__subject"), "left").withColumn(
                    column, F.when(F.col("__subject").isNull(), F.col(quote(column)))).drop("__subject")
        left[name] = out.select(*[F.col(quote(c)) for c in df.columns])
    return left


def forget(masker: DatabaseMasker, subjects: DataFrame, copies: str, key: str = "business_entity_id",
           references: Sequence[str] = ("sales_person_id",)) -> DataFrame:
    """Take people out of the stored maps and the masked copies.

    A pair goes when no remaining row of the columns its map was built from holds
    its value. Pseudonyms that stay are unchanged. A shuffle that lost a value is
    drawn anew over the others, since its gap would betray the pair. The cleaned
    maps are a new generation of the store, and the old one's files are deleted.
    Returns per map the pairs before, removed and after.
    """
    remaining = without_subjects(masker.tables, subjects, key, references)
    new = masker.successor(masker.settings, remaining)
    specs = [s for s in masker.needed_maps() if masker.store.has(s.name)]

    def clean(spec: MapSpec) -> tuple[str, int, int]:
        dtype = masker.values_of(spec).schema["value"].dataType
        pairs = masker.store.read(spec.name)
        held = new.values_of(spec).distinct().select(F.col("value").alias("fromvalue"))
        kept = as_text_pairs(held.select("fromvalue", F.col("fromvalue").alias("tovalue"))).select("fromvalue")
        stay = pairs.join(kept, "fromvalue", "left_semi")
        before = pairs.count()
        if spec.kind != "perm":
            # Counted where they were written, so that the pairs are sought once.
            new.store.append(spec.name, stay, masker.store.last_batch(spec.name))
            return spec.name, before, new.store.read(spec.name).count()
        after = stay.count()
        if after < before:
            # A salt of its own: the former draw over fewer values would tell where the gap was.
            salt = derive_salt(masker.settings.key, "redrawn", new.store.generation, *spec.columns[0])
            values = typed_pairs(stay, dtype).select(F.col("fromvalue").alias("value"))
            new.store.append(spec.name, as_text_pairs(permutation_map(values, salt)), 1)
        else:
            new.store.append(spec.name, pairs, masker.store.last_batch(spec.name))
        return spec.name, before, after

    counts = run_concurrently([lambda s=s: clean(s) for s in specs])
    new.publish_all(copies_of(new.store, copies))
    new.store.go_live()
    retire(masker, copies)
    return masker.spark.createDataFrame(
        [(name, before, before - after, after) for name, before, after in counts],
        "map_name string, pairs_before bigint, pairs_removed bigint, pairs_after bigint")


def mask_composite_link(parent: DataFrame, parent_key: Sequence[str], child: DataFrame, child_key: Sequence[str],
                        store: MapStore, name: str, settings: MaskSettings, copies: str) -> DataFrame:
    """Write masked copies of a parent and a child that a key of several columns joins.

    Both copies go through one stored shuffle of the parent's tuples, so every
    masked tuple is one that the parent has. Returns each tuple of the parent with
    its replacement (``masked_...``) and the child rows that hold it (``masked_rows``).
    """
    pairs = ensure_tuple_shuffle(store, perm_name(name, ",".join(parent_key)), parent, parent_key,
                                 perm_salt(settings.key, (name, ",".join(parent_key))))
    mask_tuples(parent, parent_key, pairs).write.parquet(files.made(f"{copies}/parent_masked"))
    mask_tuples(child, child_key, pairs).write.parquet(files.made(f"{copies}/child_masked"))
    held = parent.sparkSession.read.parquet(f"{copies}/child_masked").groupBy(
        *[F.col(quote(c)).alias(f"masked_{p}") for c, p in zip(child_key, parent_key, strict=True)]).agg(
            F.count(F.lit(1)).alias("masked_rows"))
    both = parent.select(*map(quote, parent_key), *[F.col(quote(c)).alias(f"masked_{c}") for c in parent_key])
    return mask_tuples(both, [f"masked_{c}" for c in parent_key], pairs).join(
        held, [f"masked_{c}" for c in parent_key], "left").select(
            *map(quote, parent_key), *[quote(f"masked_{c}") for c in parent_key],
            F.coalesce("masked_rows", F.lit(0)).alias("masked_rows"))


def catalog_name(table: str) -> str:
    """The name under which a masked table is saved, such as vw_hr_work_shift_Anonymized."""
    return f"vw_{table.replace('.', '_')}_Anonymized"


def publish_to_catalog(masker: DatabaseMasker, database: str, copies: str) -> DataFrame:
    """Save every masked table under a lasting name in ``database``; each is replaced as a whole.

    A table's new copy is written beside the old one. Then its name is pointed to
    the new folder, so a query sees one copy or the other. Maps stay in the store,
    apart from the database. Per table: source, name, rows and columns, read back by name.
    """
    spark = masker.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    rows = []
    for result in masker.publish_all(copies):
        short = catalog_name(result.table)
        name, wanted = f"{quote(database)}.{quote(short)}", spark.read.parquet(result.path).schema
        location = result.path.replace("'", "\\'")
        if spark.catalog.tableExists(name) and spark.table(name).schema != wanted:
            spark.sql(f"DROP TABLE {name}")
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        saved = spark.table(name)
        rows.append((result.table, short, saved.count(), ",".join(saved.columns)))
    return spark.createDataFrame(rows, "source_name string, published_name string, row_count bigint, columns string")


def unmasked_totals(totals: DataFrame, column: str, masker: DatabaseMasker, table: str) -> DataFrame:
    """``totals`` with the masked values of ``column`` turned back into the originals of ``table``'s shuffle.

    Totals have one row per masked value, so the map meets a small table, never the rows themselves.
    """
    pairs = masker.stable_shuffle(table, column).pairs
    return totals.join(pairs, F.col(quote(column)) == F.col("tovalue")).select(
        *[F.col("fromvalue").alias(c) if c == column else F.col(quote(c)) for c in totals.columns])
