"""Pseudonym maps and lookups.

* :func:`pseudonym` replaces a column by a keyed function of its value: equal
  values get equal replacements wherever the same salt is used, with no map and
  no shuffle. Global pseudonyms salt by declared type, per-column pseudonyms by
  table and column.
* :func:`pseudonym_pairs` and :func:`bulk_pairs` write those replacements out as
  a map, one pair per distinct non-null value.
* :func:`extend_map` grows a stored map with values not mapped yet, leaving
  every existing pair as it is.
* :func:`apply_map` replaces a column by lookup in a map, with an explicit rule
  for values the map lacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pallium.functions.declared import DeclaredType
from pallium.functions.keyed import canonical_text, digest, quote, store_text
from pallium.functions.replace import replacement
from pallium.sources.map_store import MapStore

UNMATCHED_MODES = ("error", "null", "drop", "leave_out")

# Stored maps of at most this many bytes are broadcast to every task; larger ones
# are joined by shuffle, where adaptive execution splits hot keys. The session
# option spark.pallium.broadcastMaxBytes overrides it.
DEFAULT_BROADCAST_MAX_BYTES = 32 * 1024 * 1024

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType,
            T.DoubleType)
_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


_WHOLE_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _digits(dtype: T.DataType) -> tuple[int, int] | None:
    """Digits before and after the point that a type holds exactly; None for other types."""
    if isinstance(dtype, T.DecimalType):
        return dtype.precision - dtype.scale, dtype.scale
    whole = _WHOLE_DIGITS.get(type(dtype))
    return None if whole is None else (whole, 0)


def _never_loses(source: T.DataType, target: T.DataType) -> bool:
    """Whether every value of ``source`` has its own equal value in ``target``."""
    held, room = _digits(source), _digits(target)
    if held and room:
        return held[0] <= room[0] and held[1] <= room[1]
    return isinstance(source, T.DateType) and isinstance(target, _TEMPORAL)


def aligned(c: Column, source: T.DataType, declared: DeclaredType) -> tuple[Column, T.DataType]:
    """A value in the declared type's Spark type if no value of its own type is lost that way."""
    target = declared.spark_type
    if target is None or source == target or not _never_loses(source, target):
        return c, source
    return c.cast(target), target


def declared_text(c: Column, source: T.DataType, declared: DeclaredType) -> Column:
    """Text that tells values apart, and is the same for equal values of one declared type.

    Columns of one declared type may be stored with different Spark types. A value
    that the declared type can hold is written in that type; any other, such as 1.2
    or 3000000000 declared ``int``, is written as it is stored.
    """
    value, vtype = aligned(c, source, declared)
    target = declared.spark_type
    alike = any(isinstance(source, kind) and isinstance(target, kind) for kind in (_NUMERIC, _TEMPORAL))
    if vtype == target or not alike:
        return canonical_text(value, vtype)
    fitted = c.try_cast(target)
    return F.when(fitted.try_cast(source) == c, canonical_text(fitted, target)).otherwise(canonical_text(c, source))


def pseudonym(c: Column, source: T.DataType, declared: DeclaredType, salt: str) -> Column:
    """Keyed pseudonym of ``c``: equal in, equal out; NULL stays NULL."""
    return replacement(declared, digest(salt, declared_text(c, source, declared)))


def pseudonym_pairs(values: DataFrame, declared: DeclaredType, salt: str) -> DataFrame:
    """``fromvalue, tovalue`` for the distinct non-null values of column ``value``."""
    return _with_pseudonyms(values.where(F.col("value").isNotNull()).distinct(), declared, salt)


def _with_pseudonyms(values: DataFrame, declared: DeclaredType, salt: str) -> DataFrame:
    """``fromvalue, tovalue`` for each row of column ``value``.

    The digest is a column of its own: right after a ``distinct``, Spark would
    otherwise compute it anew for every part of a replacement drawn from it.
    """
    src = values.schema["value"].dataType
    text = declared_text(F.col("value"), src, declared)
    return (values.select(F.col("value").alias("fromvalue"), digest(salt, text).alias("_digest"))
            .select("fromvalue", replacement(declared, F.col("_digest")).alias("tovalue")))


def bulk_values(frames: Sequence[tuple[DataFrame, str]], declared: DeclaredType) -> DataFrame:
    """Union of several columns of one declared type, as column ``value``."""
    parts = []
    for df, column in frames:
        v, _ = aligned(F.col(quote(column)), df.schema[column].dataType, declared)
        parts.append(df.select(v.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.where(F.col("value").isNotNull())


def bulk_pairs(frames: Sequence[tuple[DataFrame, str]], declared: DeclaredType, salt: str) -> DataFrame:
    """One pseudonym map for many columns of one declared type; a value in several columns appears once."""
    return pseudonym_pairs(bulk_values(frames, declared), declared, salt)


def as_text_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(store_text(F.col("fromvalue"), pairs.schema["fromvalue"].dataType).alias("fromvalue"),
                        store_text(F.col("tovalue"), pairs.schema["tovalue"].dataType).alias("tovalue"))


def typed_pairs(pairs: DataFrame, from_type: T.DataType, to_type: T.DataType | None = None) -> DataFrame:
    """Cast text pairs read from the store back to column types."""
    to_type = to_type or from_type
    return pairs.select(_from_text(F.col("fromvalue"), from_type).alias("fromvalue"),
                        _from_text(F.col("tovalue"), to_type).alias("tovalue"),
                        *[c for c in pairs.columns if c not in ("fromvalue", "tovalue")])


def _from_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BinaryType):
        return F.unhex(c)
    return c.cast(dtype)


def extend_map(store: MapStore, name: str, values: DataFrame, declared: DeclaredType, salt: str,
               batch: int | None = None) -> int:
    """Add pairs for the values of column ``value`` that ``name`` does not map yet.

    Existing pairs are never changed; a rerun after a crash, or a repeat of the
    same batch, adds nothing. Returns the batch number written.
    """
    src = values.schema["value"].dataType
    fresh = values.where(F.col("value").isNotNull()).distinct()
    existing = store.read(name)
    if existing is not None:
        known = existing.select(F.col("fromvalue").alias("_text"))
        fresh = fresh.join(known, store_text(F.col("value"), src) == F.col("_text"), "left_anti")
    pairs = as_text_pairs(_with_pseudonyms(fresh, declared, salt))
    if batch is None:
        batch = store.last_batch(name) + 1
    store.append(name, pairs, batch)
    return batch


def redrawn_pairs(pairs: DataFrame, source: T.DataType, declared: DeclaredType, salt: str) -> DataFrame:
    """The text pairs of a stored pseudonym map with the replacements that another salt gives.

    Its values are distinct already, so none has to move.
    """
    new = pseudonym(_from_text(F.col("fromvalue"), source), source, declared, salt)
    return pairs.select("fromvalue", store_text(new, declared.spark_type or source).alias("tovalue"))


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.pallium.broadcastMaxBytes", str(DEFAULT_BROADCAST_MAX_BYTES)))


def apply_map(df: DataFrame, column: str, pairs: DataFrame, unmatched: str = "error",
              small: bool | None = None) -> DataFrame:
    """Replace ``column`` by its ``tovalue`` in ``pairs``, keeping column order.

    NULL stays NULL. A non-null value the map lacks: ``"error"`` fails the job
    without naming the value, ``"null"`` gives NULL, ``"leave_out"`` leaves the
    row out, ``"drop"`` leaves out such rows and NULL rows too (an inner join).
    The map must hold one pair per ``fromvalue``, so no row is multiplied.
    ``small=True`` (a measured size) broadcasts the map; otherwise the rows of
    NULL and hot keys are spread and Spark chooses the join.
    """
    if unmatched not in UNMATCHED_MODES:
        raise ValueError(f"unmatched must be one of {UNMATCHED_MODES}")
    from pallium.operators.masking import DEAL, Lookup, dealt, hot_keys, lookup_join
    c = F.col(quote(column))
    base, hot = (df, []) if small else (df.select("*", dealt(df).alias(DEAL)), hot_keys(df, [column])[column])
    joined = lookup_join(base, column, Lookup(pairs, small), "__pallium_from", "__pallium_to", hot)
    orphan = c.isNotNull() & F.col("__pallium_to").isNull()
    out = F.col("__pallium_to")
    if unmatched == "error":
        out = F.when(orphan, F.raise_error(F.lit(f"no map entry for a value of column {column}"))) \
            .otherwise(F.col("__pallium_to"))
    elif unmatched == "leave_out":
        joined = joined.where(~orphan)
    elif unmatched == "drop":
        joined = joined.where(F.col("__pallium_to").isNotNull())
    return joined.select(*[out.alias(n) if n == column else F.col(quote(n)) for n in df.columns])
