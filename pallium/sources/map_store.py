"""The map store: stored pseudonym and shuffle maps, kept apart from masked output.

Stored maps hold original values next to their replacements, so they belong in
a folder of their own with its own access rules, never beside the masked copies
handed out. Three kinds of map are stored, each as pairs of text
``(fromvalue, tovalue)`` plus the ``batch`` that first wrote the pair:

* ``perm:T.C`` - a one-to-one shuffle of the distinct values of ``T.C``;
* ``global:TYPE`` - pseudonyms shared by every column of one declared type;
* ``scoped:T.C`` - pseudonyms of one table column, stored partitioned by
  ``tablename`` and ``columnname``.

Values are written as text (see :func:`pallium.functions.keyed.store_text`) so
maps of any type share one layout; readers cast back to the column type.

Every write goes to a new ``attempt=<batch>-<id>`` folder and only counts once
Spark's ``_SUCCESS`` marker is there, so a write interrupted by a crash is
ignored and simply redone. Growing a map appends a new attempt holding only
values not mapped yet; existing pairs are never rewritten. :meth:`MapStore.compact`
rewrites a map grown in many small attempts into one; the compacted attempt
supersedes the attempts it covers, which stay on disk until removed by the
store's owner. One writer per map at a time is assumed.

All maps are replaced together, for a new key or to forget values, by a new
generation of the store: :meth:`MapStore.successor` gives an empty store beside the
live one, and :meth:`MapStore.go_live` makes it the live one by a single marker
file. A job keeps to the generation that was live when it opened the store.
:meth:`MapStore.retire` then deletes the maps left behind, as far as this run wrote
them, and names the folders that are the owner's to delete.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.sources import files

log = logging.getLogger("pallium")

PAIR_COLUMNS = ("fromvalue", "tovalue", "batch")


def perm_name(table: str, column: str) -> str:
    return f"perm:{table}.{column}"


def global_name(type_text: str) -> str:
    return f"global:{type_text}"


def scoped_name(table: str, column: str) -> str:
    """The first dot ends the table, so dots of the table itself, as after a schema, are escaped."""
    return f"scoped:{table.replace('%', '%25').replace('.', '%2E')}.{column}"


def _batch_of(attempt: str) -> int:
    return int(attempt.split("=", 1)[1].split("-", 1)[0])


def _escape(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9._-]", lambda m: "".join(f"%{b:02X}" for b in m.group(0).encode()), text)


def _unescape(text: str) -> str:
    return re.sub(r"(%[0-9A-F]{2})+",
                  lambda m: bytes.fromhex(m.group(0).replace("%", "")).decode("utf-8"), text)


class MapStore:
    def __init__(self, spark: SparkSession, root: str, generation: int | None = None):
        self.spark = spark
        self.base = root.rstrip("/")
        if generation is None:
            generation = max((int(f[5:]) for f in files.list_files(spark, self.base) if f.startswith("live=")), default=0)
        self.generation = generation
        # The first generation lies in the store's own folder.
        self.root = f"{self.base}/generation={generation:06d}" if generation else self.base

    def successor(self) -> "MapStore":
        """An empty store to take this one's place; readers don't see it before :meth:`go_live`."""
        taken = [int(f[11:]) for f in files.subfolders(self.spark, self.base) if f.startswith("generation=")]
        return MapStore(self.spark, self.base, max([self.generation, *taken]) + 1)

    def go_live(self) -> None:
        """Make this generation the one that jobs find from now on."""
        files.touch(self.spark, f"{self.base}/live={self.generation:06d}")

    def retire(self) -> list[str]:
        """Delete every map of this generation, superseded parts too; returns folders that other runs wrote."""
        parts = []
        for kind in ("perm", "global", "scoped"):
            parts += self._parts(f"{self.root}/{kind}")
        left = files.remove_made(self.spark, parts)
        if left:
            log.warning("%d folders of retired maps were written by other runs; the store's owner has to delete them", len(left))
        return left

    def _parts(self, folder: str) -> list[str]:
        """Folders under ``folder`` that hold pairs."""
        found = []
        for sub in files.subfolders(self.spark, folder):
            path = f"{folder}/{sub}"
            found += [path] if sub.startswith(("attempt=", "covered-")) else self._parts(path)
        return found

    def folder(self, name: str) -> str:
        kind, _, rest = name.partition(":")
        if kind == "scoped":
            table, _, column = rest.partition(".")
            return f"{self.root}/scoped/tablename={_escape(_unescape(table))}/columnname={_escape(column)}"
        if kind == "perm":
            return f"{self.root}/perm/map={_escape(rest)}"
        if kind == "global":
            return f"{self.root}/global/type={_escape(rest)}"
        raise ValueError(f"unknown map kind in {name!r}")

    def attempts(self, name: str) -> list[str]:
        """Committed attempt folders that hold the map's pairs, oldest batch first.

        A compacted attempt replaces exactly the attempts it was made from, which
        are listed beside it.
        """
        base = self.folder(name)
        done = [sub for sub in files.subfolders(self.spark, base)
                if sub.startswith("attempt=") and files.committed(self.spark, f"{base}/{sub}")]
        lists = [f"{base}/covered-{sub.rpartition('-')[2]}" for sub in done if "-compact-" in sub]
        if lists:
            covered = {r.value for r in self.spark.read.text(lists).collect()}
            done = [sub for sub in done if sub not in covered]
        return [f"{base}/{sub}" for sub in sorted(done, key=lambda sub: (_batch_of(sub), sub))]

    def has(self, name: str) -> bool:
        return bool(self.attempts(name))

    def last_batch(self, name: str) -> int:
        return max((_batch_of(a.rsplit("/", 1)[1]) for a in self.attempts(name)), default=0)

    def compact(self, name: str) -> str | None:
        """Rewrite a map held in several attempts as one attempt; pairs and batches are unchanged."""
        attempts = self.attempts(name)
        if len(attempts) <= 1:
            return None
        batch = max(_batch_of(a.rsplit("/", 1)[1]) for a in attempts)
        run = uuid.uuid4().hex[:12]
        target = f"{self.folder(name)}/attempt={batch:06d}-compact-{run}"
        covered = self.spark.createDataFrame([(a.rpartition("/")[2],) for a in attempts], "value string")
        covered.coalesce(1).write.text(files.made(f"{self.folder(name)}/covered-{run}"))
        self.spark.read.parquet(*attempts).select(*PAIR_COLUMNS).write.mode("errorifexists").parquet(files.made(target))
        return target

    def read(self, name: str) -> DataFrame | None:
        """The pairs of a map as text, or None when the map was never written."""
        attempts = self.attempts(name)
        if not attempts:
            return None
        return self.spark.read.parquet(*attempts).select(*PAIR_COLUMNS)

    def append(self, name: str, pairs: DataFrame, batch: int) -> str:
        """Write pairs ``(fromvalue, tovalue)`` as text in a new attempt of ``batch``."""
        target = f"{self.folder(name)}/attempt={batch:06d}-{uuid.uuid4().hex[:12]}"
        (pairs.select(F.col("fromvalue").cast("string"), F.col("tovalue").cast("string"),
                      F.lit(batch).cast("int").alias("batch"))
         .write.mode("errorifexists").parquet(files.made(target)))
        return target

    def size_bytes(self, name: str) -> int:
        """Bytes the committed pairs of a map take in the store."""
        return sum(files.size_bytes(self.spark, a) for a in self.attempts(name))

    def read_scoped(self) -> DataFrame | None:
        """Every scoped map at once, with ``tablename`` and ``columnname`` from the partition folders."""
        attempts = [a for n in self.names() if n.startswith("scoped:") for a in self.attempts(n)]
        if not attempts:
            return None
        return (self.spark.read.option("basePath", f"{self.root}/scoped").parquet(*attempts)
                .select("tablename", "columnname", *PAIR_COLUMNS))

    def write_once(self, name: str, pairs: DataFrame) -> bool:
        """Write a map only if the store has none of that name; True when written."""
        if self.has(name):
            return False
        self.append(name, pairs, 1)
        return True

    def names(self) -> list[str]:
        """Every map in the store that has a committed attempt."""
        out = []
        for sub in files.subfolders(self.spark, f"{self.root}/perm"):
            if sub.startswith("map="):
                out.append("perm:" + _unescape(sub[4:]))
        for sub in files.subfolders(self.spark, f"{self.root}/global"):
            if sub.startswith("type="):
                out.append("global:" + _unescape(sub[5:]))
        for t in files.subfolders(self.spark, f"{self.root}/scoped"):
            if t.startswith("tablename="):
                for c in files.subfolders(self.spark, f"{self.root}/scoped/{t}"):
                    if c.startswith("columnname="):
                        out.append(scoped_name(_unescape(t[10:]), _unescape(c[11:])))
        return sorted(n for n in out if self.has(n))

    def read_all(self, names: list[str] | None = None) -> DataFrame:
        """All pairs of the given maps (default: every map) with a ``map_name`` column."""
        frames = []
        for n in (self.names() if names is None else names):
            df = self.read(n)
            if df is not None:
                frames.append(df.select(F.lit(n).alias("map_name"), *PAIR_COLUMNS))
        if not frames:
            return self.spark.createDataFrame(
                [], "map_name string, fromvalue string, tovalue string, batch int")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
