"""Masking a whole database under one policy and one list of foreign keys.

:class:`DatabaseMasker` checks the policy against the table schemas before any
data is read, works out which maps the policy needs, builds each stored map
once (a key column and every foreign key pointing at it share one shuffle, so
masked children still join masked parents), then masks and publishes each table.

Maps:

* a stable shuffle (``RandomPseudonymFromSet``) uses the stored map named after
  its domain column: the column itself, its one-hop parent (``resolve="one_hop"``,
  the default), or the root of its foreign-key chain (``resolve="root"``);
* a fresh shuffle (``RandomFromSet``) permutes the same domain under the run id
  and the child column, so each column and each run gets its own permutation;
* global and per-column pseudonyms are keyed functions of the value and need no
  lookup at all; :meth:`DatabaseMasker.build_maps` still writes them out as maps
  so they can be audited, extended and rotated.

Published tables are written copies, never views over the originals.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pallium.config import MaskSettings, protect_salts
from pallium.functions.declared import DeclaredType, parse_declared
from pallium.functions.keyed import derive_salt
from pallium.operators.maps import as_text_pairs, broadcast_limit, bulk_values, extend_map, redrawn_pairs, typed_pairs
from pallium.operators.masking import Lookup, MaskedTable, finish, mask_table, unmatched_rows
from pallium.operators.permute import (domain, domain_by_count, measured_permutation, pair_memory, permutation_map,
                                       permutation_of_new)
from pallium.plans.validate import check_policy
from pallium.sources.links import ForeignKey, classify_links, parents, resolve_root, OK
from pallium.sources import files
from pallium.sources.map_store import MapStore, global_name, perm_name, scoped_name
from pallium.sources.policy import PSEUDONYM, PSEUDONYM_PER_TABLE, SHUFFLE, STABLE_SHUFFLE, Rule

log = logging.getLogger("pallium")

RESOLVE_MODES = ("own", "one_hop", "root")


# Independent Spark jobs (one per map, one per table) are submitted from this many
# driver threads at once, so small jobs overlap instead of queueing.
CONCURRENT_JOBS = 4


def run_concurrently(tasks: Sequence[Callable[[], object]], workers: int = CONCURRENT_JOBS) -> list:
    """Run independent job-submitting functions from a few driver threads; results in order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


@dataclass
class PublishResult:
    table: str
    name: str
    path: str
    row_count: int
    left_out: int
    columns: list[str]


@dataclass
class MapSpec:
    """A map the policy needs: its kind, source columns and declared type."""

    name: str
    kind: str
    columns: list[tuple[str, str]] = field(default_factory=list)
    declared: DeclaredType | None = None


def perm_salt(key: str, domain_column: tuple[str, str]) -> str:
    return derive_salt(key, "perm", *domain_column)


def global_salt(key: str, declared_text: str) -> str:
    return derive_salt(key, "global", declared_text)


def scoped_salt(key: str, table: str, column: str) -> str:
    return derive_salt(key, "scoped", table, column)


class FaultyLink(ValueError):
    """A shuffle rule's column is named by a foreign key that cannot be followed."""


class DatabaseMasker:
    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule],
                 links: Sequence[ForeignKey], settings: MaskSettings, store: MapStore, *,
                 resolve: str = "one_hop", unmatched: str = "leave_out",
                 row_keys: Mapping[str, Sequence[str]] | None = None, validate: bool = True,
                 keep_counts: Collection[tuple[str, str]] = ()):
        if resolve not in RESOLVE_MODES:
            raise ValueError(f"resolve must be one of {RESOLVE_MODES}")
        self.spark = spark
        protect_salts(spark)
        self.tables = dict(tables)
        self.rules = sorted(rules, key=lambda r: r.rule_no)
        self.schemas = {t: df.schema for t, df in self.tables.items()}
        self.links = list(links)
        self.link_status = classify_links(self.links, self.schemas)
        self.usable = [x for x in sorted(self.links, key=lambda x: x.link_no)
                       if self.link_status[x.link_no] == OK]
        self.parent_of = parents(self.usable)
        self.settings = settings
        self.store = store
        self.resolve = resolve
        self.unmatched = unmatched
        self.row_keys = dict(row_keys or {})
        self.keep_counts = set(keep_counts)
        self._stable: dict[tuple[str, str], Lookup] = {}
        self._fresh: dict[tuple[str, str], Lookup] = {}
        self._lock = threading.Lock()
        self._domain_locks: dict[tuple[str, str], threading.Lock] = {}
        if validate:
            check_policy(self.rules, self.schemas)
            for r in self.rules:
                if r.anonymization in (STABLE_SHUFFLE, SHUFFLE):
                    self.check_links_of(r.table, r.column)
                    self.domain_of(r.table, r.column)

    def check_links_of(self, table: str, column: str) -> None:
        """Refuse a shuffled column that a composite, dangling or conflicting link names.

        Following such a link is impossible or ambiguous, and silently shuffling
        the column over its own values instead would break the joins it promised.
        """
        for link in self.links:
            status = self.link_status[link.link_no]
            if status in (OK, "repeated") or link.table != table:
                continue
            if column in [c.strip() for c in link.column.split(",")]:
                raise FaultyLink(f"{table}.{column} is shuffled but its foreign key {link.link_no} "
                                 f"is {status}")

    # -- which domain each shuffled column draws from ---------------------------------
    def domain_of(self, table: str, column: str) -> tuple[str, str]:
        if self.resolve == "own":
            return (table, column)
        if self.resolve == "root":
            return resolve_root((table, column), self.parent_of)[0]
        return self.parent_of.get((table, column), (table, column))

    def policy_tables(self) -> list[str]:
        out: list[str] = []
        for r in self.rules:
            if r.table not in out:
                out.append(r.table)
        return out

    def rules_of(self, table: str) -> list[Rule]:
        return [r for r in self.rules if r.table == table]

    # -- shuffle maps ---------------------------------------------------------------
    def ensure_perm(self, dom: tuple[str, str]) -> Lookup:
        """The stored shuffle of a domain column, built and written once."""
        with self._lock:
            lock = self._domain_locks.setdefault(dom, threading.Lock())
        with lock:
            if dom not in self._stable:
                self._stable[dom] = self._load_or_build_perm(dom)
            return self._stable[dom]

    def _load_or_build_perm(self, dom: tuple[str, str]) -> Lookup:
        """Read a stored shuffle, first adding the domain's values that came since it was written.

        New values are shuffled among themselves, so no pair ever changes; a value
        that comes alone keeps its place.
        """
        name = perm_name(*dom)
        dtype = self.schemas[dom[0]][dom[1]].dataType
        values = domain(self.tables[dom[0]], dom[1])
        salt, batch = perm_salt(self.settings.key, dom), 1
        if self.store.has(name):
            known = typed_pairs(self.store.read(name), dtype).select(F.col("fromvalue").alias("value"))
            values, batch = values.join(known, "value", "left_anti"), self.store.last_batch(name) + 1
        pairs = permutation_map(values, salt) if batch == 1 else permutation_of_new(values, salt)
        if pairs is not None:
            self.store.append(name, as_text_pairs(pairs), batch)
        return self._stored_perm(dom)

    def _stored_perm(self, dom: tuple[str, str]) -> Lookup:
        name, dtype = perm_name(*dom), self.schemas[dom[0]][dom[1]].dataType
        stored, limit = self.store.read(name), broadcast_limit(self.spark)
        # Compressed files above the limit need no count.
        memory = self.store.size_bytes(name)
        if memory <= limit:
            memory = pair_memory(stored, "fromvalue", "tovalue")
        return Lookup(typed_pairs(stored, dtype).select("fromvalue", "tovalue"), memory <= limit, memory)

    def prepare(self, tables: Sequence[str]) -> None:
        """Build or load, concurrently, every shuffle the given tables use."""
        tasks, doms = [], []
        for r in self.rules:
            if r.table not in tables:
                continue
            if r.anonymization == STABLE_SHUFFLE:
                dom = self.domain_of(r.table, r.column)
                if dom not in doms:
                    doms.append(dom)
                    tasks.append(lambda d=dom: self.ensure_perm(d))
            elif r.anonymization == SHUFFLE:
                tasks.append(lambda t=r.table, c=r.column: self.fresh_shuffle(t, c))
        run_concurrently(tasks)

    def stable_shuffle(self, table: str, column: str) -> Lookup:
        return self.ensure_perm(self.domain_of(table, column))

    def fresh_shuffle(self, table: str, column: str) -> Lookup:
        """This run's shuffle of a column, over its domain; one per column and run.

        The shuffle is uniform. In a column of ``keep_counts``, a value only trades
        places with values of the same row count, so the masked column keeps its
        multiset of values; values whose count no other has stay.
        """
        with self._lock:
            lock = self._domain_locks.setdefault(("fresh", table, column), threading.Lock())
        with lock:
            if (table, column) not in self._fresh:
                dom = self.domain_of(table, column)
                salt = derive_salt(self.settings.key, "shuffle", self.settings.run_id, table, column, *dom)
                values = (domain_by_count(self.tables[table], column) if (table, column) in self.keep_counts
                          else domain(self.tables[dom[0]], dom[1]))
                pairs, memory = measured_permutation(values, salt)
                self._fresh[(table, column)] = Lookup(pairs, memory <= broadcast_limit(self.spark), memory)
            return self._fresh[(table, column)]

    # -- masking and publishing -----------------------------------------------------
    def mask(self, table: str, df: DataFrame | None = None,
             carry: Sequence[str] = ()) -> MaskedTable | None:
        source = self.tables[table] if df is None else df
        return mask_table(source, table, self.rules_of(table), self.settings, self, self.unmatched,
                          self.row_keys.get(table), carry)

    def without_parent(self, table: str, df: DataFrame) -> DataFrame:
        """The rows of ``df``, as they are, that have a key which its parent's map lacks.

        A column with a stored shuffle of its own values isn't looked up: the map
        got all of them when it was prepared.
        """
        rules = [r for r in self.rules_of(table) if r.anonymization == SHUFFLE or (
            r.anonymization == STABLE_SHUFFLE and self.domain_of(table, r.column) != (table, r.column))]
        found = mask_table(df, table, rules, self.settings, self, self.unmatched, carry=df.columns)
        return df.where(F.lit(False)) if found is None else unmatched_rows(found, df.columns).drop("reason")

    def masked_frame(self, table: str) -> DataFrame | None:
        m = self.mask(table)
        return None if m is None else finish(m)

    def publish(self, table: str, out_root: str, view: bool = False) -> PublishResult | None:
        """Write the masked copy of ``table`` to ``<out_root>/<table>_masked``.

        With ``view``, a temporary view of that name, with _ for the dot after a
        schema, is registered over the written copy (never over the originals).
        """
        self.prepare([table])
        m = self.mask(table)
        if m is None:
            return None
        obs = Observation(f"published_{table}_{uuid.uuid4().hex[:8]}")
        out = finish(m, obs)
        path = f"{out_root.rstrip('/')}/{table}_masked"
        out.write.mode("errorifexists").parquet(files.made(path))
        seen = obs.get or {}
        left = int(seen.get("left_out") or 0)
        rows = int(seen.get("rows") or 0) - left
        if left:
            log.info("%s: %d rows left out for keys missing from their maps", table, left)
        if view:
            self.spark.read.parquet(path).createOrReplaceTempView(f"{table.replace('.', '_')}_masked")
        return PublishResult(table, f"{table}_masked", path, rows, left, list(m.columns))

    def publish_all(self, out_root: str) -> list[PublishResult]:
        """Publish every table of the policy, several tables at once."""
        tables = [t for t in self.policy_tables() if t in self.tables]
        self.prepare(tables)
        results = run_concurrently([lambda t=t: self.publish(t, out_root) for t in tables])
        return [r for r in results if r is not None]

    # -- the maps the policy needs ---------------------------------------------------
    def needed_maps(self) -> list[MapSpec]:
        specs: dict[str, MapSpec] = {}
        for r in self.rules:
            if r.anonymization == STABLE_SHUFFLE:
                dom = self.domain_of(r.table, r.column)
                name = perm_name(*dom)
                spec = specs.setdefault(name, MapSpec(name, "perm", [dom]))
            elif r.anonymization == PSEUDONYM:
                name = global_name(r.datatype)
                spec = specs.setdefault(name, MapSpec(name, "global", [], parse_declared(r.datatype)))
                spec.columns.append((r.table, r.column))
            elif r.anonymization == PSEUDONYM_PER_TABLE:
                name = scoped_name(r.table, r.column)
                specs.setdefault(name, MapSpec(name, "scoped", [(r.table, r.column)], r.declared))
        return list(specs.values())

    def build_maps(self, specs: Sequence[MapSpec] | None = None, batch: int | None = None,
                   tables: Mapping[str, DataFrame] | None = None) -> list[str]:
        """Write every needed map to the store, adding only values not mapped yet."""
        tables = tables or self.tables
        specs = self.needed_maps() if specs is None else list(specs)

        def build(spec: MapSpec) -> None:
            if spec.kind == "perm":
                self.ensure_perm(spec.columns[0])
            elif spec.kind == "global":
                values = bulk_values([(tables[t], c) for t, c in spec.columns], spec.declared)
                extend_map(self.store, spec.name, values, spec.declared,
                           global_salt(self.settings.key, spec.declared.text), batch)
            else:
                t, c = spec.columns[0]
                values = bulk_values([(tables[t], c)], spec.declared)
                extend_map(self.store, spec.name, values, spec.declared,
                           scoped_salt(self.settings.key, t, c), batch)

        run_concurrently([lambda s=s: build(s) for s in specs])
        return [s.name for s in specs]

    def values_of(self, spec: MapSpec) -> DataFrame:
        """The values, in column ``value``, of every column that a map is built from."""
        if spec.kind == "perm":
            table, column = spec.columns[0]
            return domain(self.tables[table], column)
        return bulk_values([(self.tables[t], c) for t, c in spec.columns], spec.declared)

    def salt_of(self, spec: MapSpec) -> str:
        if spec.kind == "perm":
            return perm_salt(self.settings.key, spec.columns[0])
        if spec.kind == "global":
            return global_salt(self.settings.key, spec.declared.text)
        return scoped_salt(self.settings.key, *spec.columns[0])

    def successor(self, settings: MaskSettings, tables: Mapping[str, DataFrame] | None = None) -> "DatabaseMasker":
        """A masker with the same policy over the store's next generation, which is still empty."""
        return DatabaseMasker(self.spark, tables or self.tables, self.rules, self.links, settings, self.store.successor(),
                              resolve=self.resolve, unmatched=self.unmatched, row_keys=self.row_keys,
                              keep_counts=self.keep_counts)

    def rekeyed(self, key: str) -> "DatabaseMasker":
        """A masker under a new key, with new maps for every value that this one's store maps.

        Nothing changes for others until the new masker's store goes live.
        """
        new = self.successor(self.settings.with_key(key))

        def redraw(spec: MapSpec) -> None:
            dtype = self.values_of(spec).schema["value"].dataType
            stored, salt = self.store.read(spec.name), new.salt_of(spec)
            if spec.kind != "perm":
                new.store.append(spec.name, redrawn_pairs(stored, dtype, spec.declared, salt), 1)
                return
            values = typed_pairs(stored, dtype).select(F.col("fromvalue").alias("value"))
            new.store.append(spec.name, as_text_pairs(permutation_map(values, salt)), 1)
            dom = spec.columns[0]
            if dom in self._stable:
                # This masker's map has every value of the tables, so the new one needn't seek more.
                new._stable[dom] = new._stored_perm(dom)

        run_concurrently([lambda s=s: redraw(s) for s in self.needed_maps() if self.store.has(s.name)])
        return new

    def duplicate_pairs(self, names: Sequence[str]) -> DataFrame:
        """Maps in which a fromvalue repeats, with the count of such values."""
        pairs = self.store.read_all(list(names))
        return (pairs.groupBy("map_name", "fromvalue").count().where(F.col("count") > 1)
                .groupBy("map_name").agg(F.count(F.lit(1)).alias("repeated")))
