"""Map store jobs: building, auditing, growing and rotating the stored maps.

Stored maps hold original values beside their replacements; they live in a map
store apart from the masked output (see :mod:`pallium.sources.map_store`).
"""

from __future__ import annotations

import logging
from decimal import Decimal, getcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.config import MaskSettings, run_folder, settings_from_session
from pallium.functions.declared import parse_declared, replacement_space
from pallium.functions.keyed import quote
from pallium.jobs.common import database_masker, map_store_for, read_table, read_tables
from pallium.operators.maps import (apply_map, as_text_pairs, bulk_pairs, bulk_values, extend_map,
                                    typed_pairs)
from pallium.operators.permute import domain, permutation_map
from pallium.jobs.reports import union_all
from pallium.plans.database import DatabaseMasker, global_salt, perm_salt, scoped_salt
from pallium.sources.links import links_from_table
from pallium.sources.map_store import MapStore, global_name, perm_name, scoped_name
from pallium.sources.policy import STABLE_SHUFFLE, numbered, rule

log = logging.getLogger("pallium")

# Batches of the extract: rows extracted before this instant arrive first.
FIRST_BATCH_BEFORE = "2022-01-01 00:00:00"

DATETIME_COLUMNS = [("sales_order", "order_date"), ("sales_order", "ship_date"),
                    ("special_offer", "start_date"), ("sales_person", "modified_date")]

class RepeatedFromValue(AssertionError):
    """A stored map holds two pairs for one value, which would multiply rows in lookups."""


def _first_batch(df: DataFrame) -> DataFrame:
    return df.where(F.col("extracted_at") < F.to_timestamp_ntz(F.lit(FIRST_BATCH_BEFORE)))


def rotated_key(settings: MaskSettings, spark: SparkSession) -> str:
    """The key a rotation moves to: ``spark.pallium.newKey``, else one derived from the old key."""
    return spark.conf.get("spark.pallium.newKey", None) or f"{settings.key}/rotated"


def check_unique(masker: DatabaseMasker, names: list[str]) -> None:
    bad = masker.duplicate_pairs(names).collect()
    if bad:
        raise RepeatedFromValue("maps with a repeated fromvalue: " + ", ".join(r.map_name for r in bad))


def build_stable_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every map policy ``standard`` needs, once, and write them to the map store.

    Returns the stored pairs as text: ``map_name, fromvalue, tovalue``.
    """
    masker, _ = database_masker(spark, data_dir, "build_stable_maps")
    names = masker.build_maps()
    check_unique(masker, names)
    return masker.store.read_all(names).select("map_name", "fromvalue", "tovalue")


def map_audit(pairs: DataFrame) -> DataFrame:
    """Per map: pairs, distinct from and to values, and whether to-values are exactly the from-values."""
    stats = pairs.groupBy("map_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("fromvalue").alias("distinct_from"),
        F.count_distinct("tovalue").alias("distinct_to"))
    outside = (pairs.select("map_name", F.col("tovalue").alias("v")).distinct()
               .join(pairs.select("map_name", F.col("fromvalue").alias("v")), ["map_name", "v"], "left_anti")
               .groupBy("map_name").agg(F.count(F.lit(1)).alias("outside")))
    return (stats.join(outside, "map_name", "left")
            .select("map_name", "pairs", "distinct_from", "distinct_to",
                    ((F.coalesce(F.col("outside"), F.lit(0)) == 0)
                     & (F.col("distinct_to") == F.col("distinct_from"))).alias("is_permutation")))


def map_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the maps of policy ``standard``: one pair per value; shuffles pair a domain with itself."""
    masker, _ = database_masker(spark, data_dir, "map_uniqueness_check")
    names = masker.build_maps()
    return map_audit(masker.store.read_all(names))


def map_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the work_shift.shift_id shuffle, write it again, and read back the same pairs."""
    work_shift = read_table(spark, data_dir, "work_shift")
    settings = settings_from_session(spark)
    store, _ = map_store_for(spark, "map_store_roundtrip")
    dom = ("work_shift", "shift_id")
    name = perm_name(*dom)
    dtype = work_shift.schema["shift_id"].dataType
    first = permutation_map(domain(work_shift, "shift_id"), perm_salt(settings.key, dom))
    store.write_once(name, as_text_pairs(first))
    second = permutation_map(domain(work_shift, "shift_id"), perm_salt(settings.key, dom))
    if store.write_once(name, as_text_pairs(second)):
        raise AssertionError("a second write of a stored shuffle must not write")
    back = typed_pairs(store.read(name), dtype).select("fromvalue", "tovalue")
    if back.exceptAll(first).limit(1).count() or first.exceptAll(back).limit(1).count():
        raise AssertionError("pairs read back differ from the pairs written")
    return back


def map_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed one-to-one pairing of all distinct sales_order_id values with themselves."""
    orders = read_table(spark, data_dir, "sales_order")
    key = settings_from_session(spark).key
    return permutation_map(domain(orders, "sales_order_id"), perm_salt(key, ("sales_order", "sales_order_id")))


def map_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """sales_order.sales_person_id replaced through the stored sales_person key shuffle.

    NULL stays NULL; a value the map lacks becomes NULL; no row is lost or multiplied.
    """
    tables = read_tables(spark, data_dir, ["sales_order", "sales_person"])
    links = links_from_table(read_table(spark, data_dir, "fk_links"))
    store, _ = map_store_for(spark, "map_apply")
    masker = DatabaseMasker(spark, tables, numbered([
        rule("sales_order", "sales_person_id", "bigint", STABLE_SHUFFLE)]),
        links, settings_from_session(spark), store)
    lookup = masker.stable_shuffle("sales_order", "sales_person_id")
    orders = tables["sales_order"].select("sales_order_id", "revision_number", "sales_person_id")
    return apply_map(orders, "sales_person_id", lookup.pairs, unmatched="null", small=lookup.small)


def map_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """One datetime pseudonym map for four columns in three tables; each value once."""
    tables = read_tables(spark, data_dir, ["sales_order", "special_offer", "sales_person"])
    declared = parse_declared("datetime")
    key = settings_from_session(spark).key
    return bulk_pairs([(tables[t], c) for t, c in DATETIME_COLUMNS], declared,
                      global_salt(key, "datetime"))


def map_extend_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the datetime map of order_date: batch 1 under one key, batch 2 under another.

    Batch-1 pairs keep their replacements; batch 2 maps only new values; repeating
    batch 2 adds nothing.
    """
    orders = read_table(spark, data_dir, "sales_order")
    settings = settings_from_session(spark)
    key_b = rotated_key(settings, spark)
    store, _ = map_store_for(spark, "map_extend_global")
    declared = parse_declared("datetime")
    name = global_name("datetime")
    for batch, frame, key in ((1, _first_batch(orders), settings.key), (2, orders, key_b),
                              (2, orders, key_b)):
        extend_map(store, name, bulk_values([(frame, "order_date")], declared), declared,
                   global_salt(key, "datetime"), batch)
    return typed_pairs(store.read(name), declared.spark_type) \
        .select("fromvalue", "tovalue", F.col("batch").cast("int"))


def map_extend_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow two per-column maps, stored partitioned by scope, over two batches and two keys."""
    tables = read_tables(spark, data_dir, ["sales_order", "sales_person"])
    settings = settings_from_session(spark)
    key_b = rotated_key(settings, spark)
    store, _ = map_store_for(spark, "map_extend_scoped")
    scopes = [("sales_order", "account_number", "nvarchar(15)"), ("sales_person", "bonus", "money")]
    batches = [(1, {"sales_order": _first_batch(tables["sales_order"]),
                    "sales_person": tables["sales_person"]}, settings.key),
               (2, tables, key_b), (2, tables, key_b)]
    for batch, frames, key in batches:
        for t, c, type_text in scopes:
            declared = parse_declared(type_text)
            extend_map(store, scoped_name(t, c), bulk_values([(frames[t], c)], declared), declared,
                       scoped_salt(key, t, c), batch)
    return store.read_scoped()


def extend_stable_maps_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the order maps of policy ``standard`` as extracts arrive; a rerun adds nothing.

    Run 1 reads the first extract batch, run 2 everything, and run 2 is repeated as
    after a crash. Returns the maps after the last run, as text.
    """
    masker, _ = database_masker(spark, data_dir, "extend_stable_maps_restart")
    wanted = {global_name("datetime"), scoped_name("sales_order", "account_number")}
    specs = [s for s in masker.needed_maps() if s.name in wanted]
    for s in specs:
        s.columns = [(t, c) for t, c in s.columns if t == "sales_order"]
    orders = masker.tables["sales_order"]
    for batch, frame in ((1, _first_batch(orders)), (2, orders), (2, orders)):
        masker.build_maps(specs, batch, tables={"sales_order": frame})
    names = [s.name for s in specs]
    check_unique(masker, names)
    return masker.store.read_all(names).select("map_name", "fromvalue", "tovalue")


def grow_stored_shuffles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored shuffles of policy ``standard`` when new keys arrive, so that their rows aren't lost.

    The rows modified before 2022 fill the maps; all rows then add the values they
    lack, shuffled among themselves, and no earlier pair changes. A value that
    arrives alone maps to itself, which is logged by map.
    """
    tables = read_tables(spark, data_dir)
    early = {t: df.where(F.col("modified_date") < F.to_timestamp_ntz(F.lit(FIRST_BATCH_BEFORE)))
             for t, df in tables.items()}
    store = MapStore(spark, f"{run_folder(spark, 'grow_stored_shuffles')}/maps")
    for batch in (early, tables):
        masker, _ = database_masker(spark, data_dir, "grow_stored_shuffles", store=store, tables=batch)
        names = masker.build_maps([s for s in masker.needed_maps() if s.kind == "perm"])
    pairs = store.read_all(names)
    alone = pairs.groupBy("map_name", "batch").count().where("count = 1").collect()
    for r in alone:
        log.warning("%s: the only new value of batch %d had to map to itself", r.map_name, r.batch)
    return pairs


def rotate_masking_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the live map store of policy ``standard`` to a new key and republish the masked copies.

    Maps that the store lacks are first built under the old key. The store goes
    over to the new maps at once, when they and the copies are complete; then the
    old ones are deleted. Per map: its pairs, whether the values are the same ones,
    and how many got another replacement.
    """
    old, folder = database_masker(spark, data_dir, "rotate_masking_key")
    names = old.build_maps()
    new = old.rekeyed(rotated_key(old.settings, spark))
    new.publish_all(f"{folder}/out")
    a = old.store.read_all(names).select("map_name", "fromvalue", F.col("tovalue").alias("old_to"))
    b = new.store.read_all(names).select("map_name", "fromvalue", F.col("tovalue").alias("new_to"))
    summary = a.join(b, ["map_name", "fromvalue"], "full_outer").groupBy("map_name").agg(
        F.count(F.col("new_to")).alias("pairs"),
        (F.count_if(F.col("old_to").isNull() | F.col("new_to").isNull()) == 0).alias("same_from"),
        F.count_if(F.col("old_to") != F.col("new_to")).alias("changed_pairs"))
    report = f"{folder}/report"
    summary.write.parquet(report)
    new.store.go_live()
    old.store.retire()
    return spark.read.parquet(report)


def expected_merged(n: int, space: float) -> float:
    """Expected number of values lost to collisions when n values draw from ``space`` replacements."""
    getcontext().prec = 60
    N = Decimal(repr(space)) if space < 1e300 else Decimal(10) ** 300
    n_d = Decimal(n)
    distinct = N * (1 - ((N - 1) / N) ** n_d)
    return float(n_d - distinct)


def pseudonym_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replacements shared by distinct values in each pseudonym map, against the count expected by chance."""
    masker, _ = database_masker(spark, data_dir, "pseudonym_collision_report")
    specs = [s for s in masker.needed_maps() if s.kind in ("global", "scoped")]
    names = masker.build_maps(specs)
    stats = (masker.store.read_all(names).groupBy("map_name")
             .agg(F.count_distinct("fromvalue").alias("distinct_from"),
                  F.count_distinct("tovalue").alias("distinct_to")).collect())
    space = {s.name: replacement_space(s.declared) for s in specs}
    rows = [(r.map_name, r.distinct_from, r.distinct_to, r.distinct_from - r.distinct_to,
             expected_merged(r.distinct_from, space[r.map_name])) for r in stats]
    return spark.createDataFrame(rows, "map_name string, distinct_from bigint, distinct_to bigint, "
                                       "merged bigint, expected_merged double")


def permutation_fixed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values each stable shuffle of policy ``standard`` leaves unchanged, and the rows holding them."""
    masker, _ = database_masker(spark, data_dir, "permutation_fixed_points")
    specs = [s for s in masker.needed_maps() if s.kind == "perm"]
    masker.build_maps(specs)
    frames = []
    for s in specs:
        dom = s.columns[0]
        lookup = masker.ensure_perm(dom)
        fixed = lookup.pairs.where(F.col("fromvalue") == F.col("tovalue")).select(F.col("fromvalue").alias("v"))
        parts = [lookup.pairs.select(F.lit(1).alias("domain_size"),
                                     (F.col("fromvalue") == F.col("tovalue")).cast("int").alias("fixed_points"),
                                     F.lit(0).alias("affected_rows"))]
        for r in masker.rules:
            if r.anonymization == STABLE_SHUFFLE and masker.domain_of(r.table, r.column) == dom:
                col = F.col(quote(r.column))
                held = masker.tables[r.table].select(col.alias("v")).join(fixed, "v", "left_semi")
                parts.append(held.select(F.lit(0).alias("domain_size"), F.lit(0).alias("fixed_points"),
                                         F.lit(1).alias("affected_rows")))
        frames.append(union_all(parts).agg(
            F.lit(s.name).alias("map_name"),
            F.coalesce(F.sum("domain_size"), F.lit(0)).cast("long").alias("domain_size"),
            F.coalesce(F.sum("fixed_points"), F.lit(0)).cast("long").alias("fixed_points"),
            F.coalesce(F.sum("affected_rows"), F.lit(0)).cast("long").alias("affected_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

