"""Declared column types.

A masking policy states each column's type as the source database declares it
(``nvarchar(50)``, ``money``, ``time(7)``, ``hierarchyid`` ...). The declared type,
not the Spark type Parquet happens to carry, decides which replacement values a
column may receive, how long generated text is, and which columns share a global
pseudonym map. This module turns the declared text into a :class:`DeclaredType`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Replacement ranges of integer types: values are drawn uniformly from [0, N).
INTEGER_RANGES = {"tinyint": 255, "smallint": 10**4, "int": 10**9, "bigint": 10**13}

# Digits before and after the point of generated money amounts.
MONEY_DIGITS = {"money": (11, 4), "smallmoney": (5, 4)}

# Replacement ranges of floating types; the narrower real type gets the wider range.
FLOAT_RANGES = {"real": 10**12, "float": 10**9}

# Length used for generated text and bytes when a type is declared with max.
MAX_CHARS = 4000
MAX_BYTES = 8000

_DATETIME_NAMES = {"datetime", "datetime2", "smalldatetime"}
_STRING_NAMES = {"char", "varchar", "nchar", "nvarchar"}
_BINARY_NAMES = {"binary", "varbinary"}
_OPAQUE_NAMES = {"xml", "geography", "geometry", "sql_variant", "image", "text", "ntext"}

_TYPE_RE = re.compile(r"^\s*([A-Za-z_][A-Za-z0-9_]*)\s*(?:\((.*)\))?\s*$", re.S)


@dataclass(frozen=True)
class DeclaredType:
    """A parsed declared type.

    ``family`` names the replacement recipe: integer, decimal, float, date,
    datetime, datetimeoffset, time, bit, string, binary, uuid, hierarchy, or
    opaque for types that can be kept, omitted, nulled or defaulted but never
    randomly generated.
    """

    text: str
    family: str
    spark_type: T.DataType | None
    length: int | None = None
    precision: int | None = None
    scale: int | None = None
    int_digits: int | None = None
    upper: int | None = None

    @property
    def has_generator(self) -> bool:
        return self.family != "opaque"


def _length(args: str | None, default: int, max_value: int) -> int | None:
    if args is None:
        return default
    a = args.strip().lower()
    if a == "max":
        return max_value
    if a.isdigit():
        return int(a)
    return None


def parse_declared(text: str) -> DeclaredType:
    """Parse a declared type such as ``nvarchar(15)`` or ``decimal(19,4)``."""
    m = _TYPE_RE.match(text or "")
    if not m:
        return DeclaredType(text, "opaque", None)
    base, args = m.group(1).lower(), m.group(2)
    if base in INTEGER_RANGES and args is None:
        spark = {"tinyint": T.ShortType(), "smallint": T.ShortType(),
                 "int": T.IntegerType(), "bigint": T.LongType()}[base]
        return DeclaredType(text, "integer", spark, upper=INTEGER_RANGES[base])
    if base in ("decimal", "numeric"):
        parts = [p.strip() for p in (args or "").split(",")]
        if len(parts) == 2 and all(p.isdigit() for p in parts):
            p, s = int(parts[0]), int(parts[1])
            if 0 < p <= 38 and 0 <= s <= p:
                return DeclaredType(text, "decimal", T.DecimalType(p, s),
                                    precision=p, scale=s, int_digits=p - s)
        return DeclaredType(text, "opaque", None)
    if base in MONEY_DIGITS and args is None:
        int_digits, scale = MONEY_DIGITS[base]
        spark = T.DecimalType(19, 4) if base == "money" else T.DecimalType(10, 4)
        return DeclaredType(text, "decimal", spark, precision=spark.precision,
                            scale=scale, int_digits=int_digits)
    if base in FLOAT_RANGES:
        spark = T.FloatType() if base == "real" else T.DoubleType()
        return DeclaredType(text, "float", spark, upper=FLOAT_RANGES[base])
    if base == "date" and args is None:
        return DeclaredType(text, "date", T.DateType())
    if base in _DATETIME_NAMES:
        return DeclaredType(text, "datetime", T.TimestampNTZType())
    if base == "datetimeoffset":
        return DeclaredType(text, "datetimeoffset", T.TimestampType())
    if base == "time":
        return DeclaredType(text, "time", T.StringType())
    if base == "bit" and args is None:
        return DeclaredType(text, "bit", T.BooleanType())
    if base in _STRING_NAMES:
        n = _length(args, 1, MAX_CHARS)
        if n is not None and n > 0:
            return DeclaredType(text, "string", T.StringType(), length=n)
        return DeclaredType(text, "opaque", None)
    if base in _BINARY_NAMES:
        n = _length(args, 1, MAX_BYTES)
        if n is not None and n > 0:
            return DeclaredType(text, "binary", T.BinaryType(), length=n)
        return DeclaredType(text, "opaque", None)
    if base == "uniqueidentifier" and args is None:
        return DeclaredType(text, "uuid", T.StringType(), length=36)
    if base == "hierarchyid" and args is None:
        return DeclaredType(text, "hierarchy", T.BinaryType())
    if base in _OPAQUE_NAMES:
        return DeclaredType(text, "opaque", None)
    if args is not None:
        # An alias type written as Alias(base type), e.g. NameStyle(bit).
        inner = parse_declared(args)
        if inner.family != "opaque":
            return DeclaredType(text, inner.family, inner.spark_type, inner.length,
                                inner.precision, inner.scale, inner.int_digits, inner.upper)
    return DeclaredType(text, "opaque", None)


def replacement_space(declared: DeclaredType) -> float | None:
    """Number of distinct replacement values the type's generator can produce."""
    f = declared.family
    if f == "integer":
        return float(declared.upper)
    if f == "decimal":
        return float(10 ** (declared.int_digits + declared.scale))
    if f == "bit":
        return 2.0
    if f == "date":
        return 7305.0
    if f in ("datetime", "datetimeoffset"):
        return 631152000.0
    if f == "time":
        return 86400.0
    if f == "string":
        return 69.0 ** declared.length
    if f == "binary":
        return 256.0 ** declared.length
    if f == "hierarchy":
        return 100000.0
    if f == "uuid":
        return 2.0 ** 122
    if f == "float":
        return 2.0 ** 53
    return None
