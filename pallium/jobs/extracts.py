"""Join-complete masked extracts: one copy of a database per group of its rows, each under a key of its own.

An extract starts with some rows of one table and takes in every row that a taken
row's foreign key names. All groups are followed at once, as pairs of group and
key, so the closure costs one join per foreign key however many groups there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pallium.config import MaskSettings
from pallium.functions.keyed import derive_salt, quote
from pallium.jobs.reports import union_all
from pallium.operators.maps import as_text_pairs
from pallium.operators.permute import domain, permutation_map
from pallium.plans.database import DatabaseMasker, perm_salt, run_concurrently
from pallium.sources import files
from pallium.sources.links import OK, CyclicLinks, ForeignKey, classify_links, parents, resolve_root
from pallium.sources.map_store import MapStore, perm_name
from pallium.sources.policy import OMIT, STABLE_SHUFFLE, Rule

GROUP = "__group"


def usable_links(links: Sequence[ForeignKey], tables: Mapping[str, DataFrame]) -> list[ForeignKey]:
    status = classify_links(links, {t: df.schema for t, df in tables.items()})
    return [x for x in links if status[x.link_no] == OK]


def children_first(links: Sequence[ForeignKey], tables: Mapping[str, DataFrame]) -> list[str]:
    """The tables in an order in which each comes before those it names; refuses foreign keys that lead in a circle."""
    order, left = [], list(tables)
    while left:
        named = {x.parent_table for x in links if x.table in left}
        free = [t for t in left if t not in named]
        if not free:
            raise CyclicLinks("foreign keys lead in a circle through " + ", ".join(left))
        order += free
        left = [t for t in left if t in named]
    return order


def closure(tables: Mapping[str, DataFrame], links: Sequence[ForeignKey], start: str, chosen: DataFrame) -> dict[str, DataFrame]:
    """Per table, its rows in each group: ``chosen`` rows of ``start``, and all rows that taken rows name.

    ``chosen`` has the columns of ``start`` and ``GROUP``. A row is taken once per
    group, by however many ways it is reached.
    """
    taken = {start: chosen}
    for table in children_first(links, tables):
        reached: dict[str, list[DataFrame]] = {}
        for x in links:
            if x.parent_table == table and x.table in taken:
                reached.setdefault(x.parent_column, []).append(taken[x.table].where(F.col(quote(x.column)).isNotNull()).select(
                    GROUP, F.col(quote(x.column)).alias("__key")))
        if not reached:
            continue
        names, rows = tables[table].columns, []
        # A row's place tells it from equal ones when several of its columns are named.
        source = tables[table] if len(reached) == 1 else tables[table].select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("__place"))
        for column, keys in reached.items():
            rows.append(source.join(union_all(keys).distinct(), F.col(quote(column)) == F.col("__key")).drop("__key"))
        found = rows[0] if len(rows) == 1 else union_all(rows).dropDuplicates([GROUP, "__place"])
        if table in taken:
            found = taken[table].unionByName(found.select(*taken[table].columns))
        taken[table] = found.select(*[F.col(quote(c)) for c in names], GROUP)
    return taken


def linked_rules(rules: Sequence[Rule], links: Sequence[ForeignKey], schemas: Mapping[str, DataFrame]) -> list[Rule]:
    """The policy with a stable shuffle on both columns of every link, so that each join survives."""
    keys = {c for x in links for c in (x.child, x.parent)}
    changed = [replace(r, anonymization=STABLE_SHUFFLE, default=None)
               if (r.table, r.column) in keys and r.anonymization != OMIT else r for r in rules]
    return [r for r in changed if r.table in schemas]


def masked_extract(tables: Mapping[str, DataFrame], rules: Sequence[Rule], links: Sequence[ForeignKey],
                   settings: MaskSettings, store: MapStore, out: str) -> list[str]:
    """Mask one group's rows so that every join along ``links`` returns as many rows as before; returns the tables written.

    All columns of a chain of links share the shuffle of its root. A key that some
    middle table holds but the root lacks is shuffled with the others; one that
    names no row at all becomes NULL, and its row stays.
    """
    masker = DatabaseMasker(store.spark, tables, linked_rules(rules, links, tables), links, settings, store,
                            resolve="root", unmatched="null")
    above = parents(links)
    chains: dict[tuple[str, str], set[tuple[str, str]]] = {}
    for x in links:
        if x.parent_table in tables:
            root = resolve_root(x.parent, above)[0]
            chains.setdefault(root, set()).add(x.parent)
    for root, columns in chains.items():
        # A chain whose root table has no rows here has no root column to shuffle.
        if root[0] in tables and not store.has(perm_name(*root)):
            values = union_all([domain(tables[t], c) for t, c in sorted(columns | {root})]).distinct()
            store.append(perm_name(*root), as_text_pairs(permutation_map(values, perm_salt(settings.key, root))), 1)
    return [r.table for r in masker.publish_all(out)]


def masked_extracts(tables: Mapping[str, DataFrame], rules: Sequence[Rule], links: Sequence[ForeignKey], start: str,
                    chosen: DataFrame, settings: MaskSettings, stores: str, out: str) -> DataFrame:
    """Write a masked, join-complete copy of every group's rows under ``<out>/<group>``, each with its own secret key.

    Returns (group, table_name, row_count, dangling_keys) for each group and table
    with rows; dangling keys are foreign keys that name no row, counted per row and link.
    """
    spark = chosen.sparkSession
    usable = usable_links(links, tables)
    taken = closure(tables, usable, start, chosen)
    rows = f"{stores}/extracted"
    for table, df in taken.items():
        df.write.partitionBy(GROUP).parquet(files.made(f"{rows}/{table}"))
    groups = [r[0] for r in chosen.select(GROUP).distinct().orderBy(GROUP).collect()]
    schemas = {t: tables[t].schema for t in taken}

    def mask(group: object) -> None:
        own = {}
        for table, schema in schemas.items():
            folder = f"{rows}/{table}/{GROUP}={group}"
            if files.exists(spark, folder):
                own[table] = spark.read.schema(schema).parquet(folder)
        key = derive_salt(settings.key, "group key", group)
        masked_extract(own, rules, [x for x in usable if x.table in own and x.parent_table in own], settings.with_key(key),
                       MapStore(spark, f"{stores}/maps/{group}"), f"{out}/{group}")

    run_concurrently([lambda g=g: mask(g) for g in groups])
    counts = []
    for table, df in taken.items():
        held = spark.read.parquet(f"{rows}/{table}")
        dangling = F.lit(0)
        for i, x in enumerate(x for x in usable if x.table == table):
            known = domain(tables[x.parent_table], x.parent_column).select(F.col("value").alias(f"__parent_{i}"))
            held = held.join(known, F.col(quote(x.column)) == F.col(f"__parent_{i}"), "left")
            dangling += (F.col(quote(x.column)).isNotNull() & F.col(f"__parent_{i}").isNull()).cast("long")
        counts.append(held.groupBy(F.col(GROUP).alias("group")).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.sum(dangling).cast("long").alias("dangling_keys")))
    report = f"{out}/row_counts"
    union_all(counts).write.parquet(files.made(report))
    # The unmasked rows were only needed for masking.
    files.remove_made(spark, [f"{rows}/{table}" for table in taken])
    return spark.read.parquet(report)
