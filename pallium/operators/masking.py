"""Masking one table under its rules.

:func:`mask_table` applies a table's rules in one pass: lookups for shuffled
columns are left joins against their maps, everything else is one projection of
built-in expressions, and the output columns follow rule order. Every lookup
reads the original values. A table whose rules all say ``Omit`` has no output.

Rule types:

===========================  ==========================================================
``None``                     the column as stored
``Omit``                     left out; columns with no rule are left out too
``Default value``            the rule's default expression, else the schema's declared
                             default, cast to the declared type; ``getdate()`` is the
                             job clock, ``newid()`` a fresh GUID per row
``Set Null``                 NULL of the declared type
``Random``                   a fresh value per row from the type's generator, keyed by the
                             whole row and the run id, so NULLs are replaced too
``RandomPseudonym``          keyed by declared type and value: equal in, equal out,
                             across every table and column of that declared type
``RandomPseudonymPerTable``  keyed by table, column and value
``RandomFromSet``            a one-to-one shuffle of the domain's values, new each run
``RandomPseudonymFromSet``   a stored one-to-one shuffle, the same on every run
===========================  ==========================================================

The domain of a shuffle is the column's own values, or its parent key's values
when a foreign key names one; the caller resolves that through a
:class:`ShuffleSource`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pallium.config import MaskSettings
from pallium.functions.keyed import derive_salt, digest, quote, row_text
from pallium.functions.replace import replacement
from pallium.operators.maps import UNMATCHED_MODES, broadcast_limit, pseudonym
from pallium.sources.policy import (DEFAULT, KEEP, PSEUDONYM, PSEUDONYM_PER_TABLE, RANDOM,
                                    SET_NULL, SHUFFLE, STABLE_SHUFFLE, Rule)
from pallium.functions.declared import parse_declared
from pallium.sources import files

CATALOG_DEFAULT_KEY = "CURRENT_DEFAULT"

_CLOCK_RE = re.compile(r"^[(\s]*(getdate|current_timestamp|now|sysdatetime|getutcdate)\s*(\(\s*\))?[)\s]*$", re.I)
_NEWID_RE = re.compile(r"^[(\s]*(newid|uuid|newsequentialid)\s*\(\s*\)[)\s]*$", re.I)


class MissingDefault(ValueError):
    """A Default value rule has neither a configured nor a declared default."""


@dataclass
class Lookup:
    """A map used for a lookup: ``fromvalue, tovalue``, and whether its size is known to be small.

    ``small`` is True when the map was measured below the broadcast limit, and
    ``memory`` is then its size, about; any other map is joined by a shuffle that
    spreads hot and NULL keys.
    """

    pairs: DataFrame
    small: bool | None = None
    memory: int = 0


# Keys that may hold more rows than half a join partition's share (but at least this
# share of a table's rows) are treated as hot in lookups against maps too large to
# broadcast; at most 1/share keys of a column can.
HOT_KEY_SHARE = 1e-4
# A hot key's rows are spread over this many join partitions.
HOT_KEY_SPREAD = 32
# Tells which of those partitions a row goes to.
DEAL = "__pallium_deal"


def hot_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """For each column, every value that may hold the hot share of the rows, and perhaps a few others.

    One pass over the table finds them for all columns. Hot keys of a stream aren't
    known before its data.
    """
    if df.isStreaming or not columns:
        return {c: [] for c in columns}
    share = max(HOT_KEY_SHARE, 1.0 / (2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    keys = df.select(*[F.col(quote(c)).alias(f"k{i}") for i, c in enumerate(columns)])
    found = keys.stat.freqItems(keys.columns, share).first()
    return {c: [v for v in values if v is not None] for c, values in zip(columns, found, strict=True)}


def dealt(df: DataFrame) -> Column:
    """A number below HOT_KEY_SPREAD per row: by its place in its file, so that equal rows part too.

    A task that runs again deals its rows alike. Rows that don't come straight from
    files are dealt by their values.
    """
    if not df.isStreaming:
        try:
            df.select("_metadata.row_index")
            return F.pmod(F.col("_metadata.row_index"), F.lit(HOT_KEY_SPREAD))
        except AnalysisException:
            pass
    # Spark can't hash maps.
    values = [F.col(quote(f.name)) for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.pmod(F.xxhash64(*values), F.lit(HOT_KEY_SPREAD)) if values else F.lit(0)


def lookup_join(base: DataFrame, column: str, lookup: Lookup, f_name: str, t_name: str, hot: Sequence = ()) -> DataFrame:
    """Left-join ``base`` to a map on ``column``, choosing the join by the map's size.

    Small maps are broadcast. For all others, the rows of NULL keys and of ``hot``
    keys are spread over HOT_KEY_SPREAD partitions by column ``DEAL``, and only the
    map rows of hot keys are repeated for each.
    """
    c = F.col(quote(column))
    side = lookup.pairs.select(F.col("fromvalue").alias(f_name), F.col("tovalue").alias(t_name))
    if lookup.small:
        return base.join(F.broadcast(side), c == F.col(f_name), "left")
    row_salt, map_salt = f"{f_name}_row_salt", f"{f_name}_map_salt"
    salted = base.withColumn(row_salt, F.when(c.isNull() | c.isin(*hot), F.col(DEAL)).otherwise(F.lit(0)))
    spread_side = side.withColumn(map_salt, F.explode(
        F.when(F.col(f_name).isin(*hot), F.sequence(F.lit(0), F.lit(HOT_KEY_SPREAD - 1)))
        .otherwise(F.array(F.lit(0)))))
    return (salted.join(spread_side, (c == F.col(f_name)) & (F.col(row_salt) == F.col(map_salt)), "left")
            .drop(row_salt, map_salt))


def within_broadcast_limit(lookups: dict[str, Lookup], limit: int) -> dict[str, Lookup]:
    """The same lookups, of which only so many stay small that all of them fit ``limit`` together."""
    out, taken = dict(lookups), 0
    for column, lookup in sorted(lookups.items(), key=lambda x: x[1].memory):
        if lookup.small:
            taken += lookup.memory
            if taken > limit:
                out[column] = Lookup(lookup.pairs, False, lookup.memory)
    return out


class ShuffleSource(Protocol):
    def stable_shuffle(self, table: str, column: str) -> Lookup: ...

    def fresh_shuffle(self, table: str, column: str) -> Lookup: ...


@dataclass
class MaskedTable:
    table: str
    frame: DataFrame
    columns: list[str]
    left_out: Column | None
    unmatched_flags: dict[str, Column]


def catalog_default(field: T.StructField) -> str | None:
    return (field.metadata or {}).get(CATALOG_DEFAULT_KEY)


def _clock_value(settings: MaskSettings, target: T.DataType, declared_family: str) -> Column:
    ts = F.to_timestamp_ntz(F.lit(settings.clock.strftime("%Y-%m-%d %H:%M:%S.%f")))
    if declared_family == "time":
        return F.date_format(ts, "HH:mm:ss")
    return ts.cast(target)


def default_value(text: str, target: T.DataType, family: str, settings: MaskSettings,
                  row_id: Column, scope: tuple[str, str]) -> Column:
    """Evaluate a default expression for every row."""
    if _CLOCK_RE.match(text):
        return _clock_value(settings, target, family)
    if _NEWID_RE.match(text):
        d = digest(derive_salt(settings.key, "newid", settings.run_id, *scope), row_id)
        return replacement(parse_declared("uniqueidentifier"), d).cast(target)
    expr = re.sub(r"(?<![\w'])N'", "'", text)
    return F.expr(expr).cast(target)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over every core when it arrives in fewer partitions.

    Masking is CPU work per row (hashing, text generation); an input read as one
    large file would otherwise be masked by one task. Inputs that already have at
    least as many partitions as the cluster has cores are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def _needs_row_id(rules: Sequence[Rule]) -> bool:
    for r in rules:
        if r.anonymization == RANDOM:
            return True
        if r.anonymization == DEFAULT and r.default and _NEWID_RE.match(r.default):
            return True
    return False


def with_row_identity(df: DataFrame, columns: Sequence[str], row_key: Sequence[str],
                      randomized: Sequence[str], more: Sequence[Column] = ()) -> DataFrame:
    """``columns`` of ``df`` and ``__pallium_row``, a text that tells its rows apart (see :func:`mask_table`)."""
    wanted = [F.col(quote(c)) for c in columns] + list(more)
    if not row_key:
        try:
            return df.select(*wanted, F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")
                             .alias("__pallium_row"))
        except AnalysisException:
            row_key = [c for c in df.columns if c not in randomized] or df.columns
    return df.select(*wanted, F.sha2(row_text([(c, df.schema[c].dataType) for c in row_key]), 256)
                     .alias("__pallium_row"))


def mask_table(df: DataFrame, table: str, rules: Sequence[Rule], settings: MaskSettings,
               shuffles: ShuffleSource | None = None, unmatched: str = "leave_out",
               row_key: Sequence[str] | None = None,
               carry: Sequence[str] = ()) -> MaskedTable | None:
    """Mask ``df`` (table ``table``) under ``rules``; None when every column is omitted.

    ``row_key`` names the columns a Random draw is keyed by; by default it is the
    row's place in its file, which says nothing about the row's values. Frames that
    don't come straight from files are keyed by the columns that no rule
    randomizes. ``unmatched``
    says what happens to a row whose shuffled key is missing from its domain:
    ``leave_out`` (the row is left out and counted in ``left_out``), ``null``,
    ``drop`` (NULL keys are dropped too) or ``error``. ``carry`` names original
    columns to bring along as ``__src_<name>`` for quarantines and audits; they
    are not part of the masked output.
    """
    if unmatched not in UNMATCHED_MODES:
        raise ValueError(f"unmatched must be one of {UNMATCHED_MODES}")
    kept = [r for r in rules if r.kept and r.table == table]
    if not kept:
        return None
    fields = {f.name: f for f in df.schema.fields}
    for r in kept:
        if r.column not in fields:
            raise KeyError(f"rule {r.rule_no} names column {table}.{r.column}, which the table lacks")
        if r.anonymization == DEFAULT and r.default is None and catalog_default(fields[r.column]) is None:
            raise MissingDefault(f"rule {r.rule_no}: {table}.{r.column} has no default to apply")

    lookups = {}
    for r in kept:
        if r.anonymization in (SHUFFLE, STABLE_SHUFFLE):
            if shuffles is None:
                raise ValueError("shuffle rules need a ShuffleSource")
            find = shuffles.stable_shuffle if r.anonymization == STABLE_SHUFFLE else shuffles.fresh_shuffle
            lookups[r.column] = find(table, r.column)
    lookups = within_broadcast_limit(lookups, broadcast_limit(df.sparkSession))
    joined = [c for c, lookup in lookups.items() if not lookup.small]
    hot = hot_keys(df, joined)

    base = df.select(*[F.col(quote(c)) for c in dict.fromkeys([r.column for r in kept] + list(carry))],
                     *([dealt(df).alias(DEAL)] if joined else []))
    row_id = F.col("__pallium_row")
    if _needs_row_id(kept):
        base = with_row_identity(df, [c for c in base.columns if c != DEAL], row_key or (),
                                 [r.column for r in kept if r.anonymization == RANDOM],
                                 [dealt(df).alias(DEAL)] if joined else [])
    base = spread(base)

    outputs: list[Column] = []
    flags: dict[str, Column] = {}
    for i, r in enumerate(kept):
        c = F.col(quote(r.column))
        source_type = fields[r.column].dataType
        declared = r.declared
        target = declared.spark_type or source_type
        kind = r.anonymization
        if kind == KEEP:
            out = c
        elif kind == SET_NULL:
            out = F.lit(None).cast(target)
        elif kind == DEFAULT:
            text = r.default if r.default is not None else catalog_default(fields[r.column])
            out = default_value(text, target, declared.family, settings, row_id, (table, r.column))
        elif kind == RANDOM:
            salt = derive_salt(settings.key, "random", settings.run_id, table, r.column)
            out = replacement(declared, digest(salt, row_id))
        elif kind == PSEUDONYM:
            out = pseudonym(c, source_type, declared, derive_salt(settings.key, "global", declared.text))
        elif kind == PSEUDONYM_PER_TABLE:
            out = pseudonym(c, source_type, declared, derive_salt(settings.key, "scoped", table, r.column))
        elif kind in (SHUFFLE, STABLE_SHUFFLE):
            f_name, t_name = f"__pallium_from_{i}", f"__pallium_to_{i}"
            base = lookup_join(base, r.column, lookups[r.column], f_name, t_name, hot.get(r.column, ()))
            orphan = c.isNotNull() & F.col(t_name).isNull()
            flags[r.column] = orphan
            out = F.col(t_name).cast(source_type)
            if unmatched == "error":
                out = F.when(orphan, F.raise_error(
                    F.lit(f"no map entry for a value of column {table}.{r.column}"))).otherwise(out)
        else:
            raise ValueError(f"rule {r.rule_no}: unknown anonymization {kind!r}")
        outputs.append(out.alias(r.column))

    left_out = None
    if flags:
        any_orphan = F.lit(False)
        for f in flags.values():
            any_orphan = any_orphan | f
        if unmatched == "leave_out":
            left_out = F.sum(any_orphan.cast("long"))
            base = base.withColumn("__pallium_orphan", any_orphan)
        elif unmatched == "drop":
            keep = F.lit(True)
            for r in kept:
                if r.column in flags:
                    keep = keep & F.col(quote(r.column)).isNotNull() & ~flags[r.column]
            left_out = F.sum((~keep).cast("long"))
            base = base.withColumn("__pallium_orphan", ~keep)
    extra = [F.col(quote(c)).alias(f"__src_{c}") for c in carry]
    if flags:
        names = list(flags)
        missed = F.array_compact(F.array(*[F.when(flags[n], F.lit(n)) for n in names]))
        reason = F.when(F.size(missed) == 2, F.lit("both")).otherwise(F.array_join(missed, ","))
        extra.append(F.when(reason != "", reason).alias("__pallium_reason"))
    frame = base.select(*outputs, *([F.col("__pallium_orphan")] if left_out is not None else []), *extra)
    return MaskedTable(table, frame, [r.column for r in kept], left_out, flags)


def finish(masked: MaskedTable, observation=None, keep_carried: bool = False) -> DataFrame:
    """Rows of a masked table with left-out rows removed.

    With an ``observation``, the same pass counts the input rows (``rows``) and the
    rows left out (``left_out``).
    """
    frame = masked.frame
    if observation is not None:
        left = (F.sum(F.col("__pallium_orphan").cast("long")) if masked.left_out is not None
                else F.lit(0).cast("long"))
        frame = frame.observe(observation, F.count(F.lit(1)).alias("rows"), left.alias("left_out"))
    if masked.left_out is not None:
        frame = frame.where(~F.col("__pallium_orphan"))
    keep = [c for c in frame.columns if c in masked.columns
            or (keep_carried and c.startswith("__src_"))]
    return frame.select(*[F.col(quote(c)) for c in keep])


def unmatched_rows(masked: MaskedTable, columns: Sequence[str]) -> DataFrame:
    """Original ``columns`` (carried) and ``reason`` of rows whose key missed its map.

    ``reason`` names the column whose value has no map entry, or ``both`` when
    two columns miss.
    """
    if not masked.unmatched_flags:
        return masked.frame.where(F.lit(False)).select(
            *[F.col(f"__src_{c}").alias(c) for c in columns], F.lit(None).cast("string").alias("reason"))
    return masked.frame.where(F.col("__pallium_reason").isNotNull()).select(
        *[F.col(quote(f"__src_{c}")).alias(c) for c in columns], F.col("__pallium_reason").alias("reason"))


def project_policy_columns(df: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """The columns a policy does not omit, in rule order, unchanged."""
    names = [r.column for r in sorted(rules, key=lambda r: r.rule_no) if r.table == table and r.kept]
    return df.select(*[F.col(quote(n)) for n in names])


def not_null_violations(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """NULL counts of the output columns a policy declares NOT NULL, in one pass."""
    names = [r.column for r in rules if r.table == table and r.kept and r.not_null
             and r.column in df.columns]
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "table_name string, column_name string, null_count bigint")
    counts = df.agg(*[F.count_if(F.col(quote(n)).isNull()).alias(f"c{i}") for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                      for i, n in enumerate(names)])
    return counts.select(F.inline(pairs)).select(F.lit(table).alias("table_name"), "column_name",
                                                 F.col("null_count").cast("long"))
