"""Typed replacement values.

:func:`replacement` turns a SHA-256 digest column into a value of a declared type,
with the fixed, data-independent ranges masked columns receive. Random columns
hash a row key, pseudonyms hash the value they replace; both come through here,
so a pseudonym and a random draw of one type share one recipe. Everything is a
built-in Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pallium.functions.declared import DeclaredType
from pallium.functions.keyed import draw, hex_stream

# Characters random text is drawn from: a-z, A-Z, 0-9, then , . ! ? : ; -
STRING_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789,.!?:;-"

# Random dates and times are whole seconds from 2000-01-01 00:00:00 (inclusive)
# to 2020-01-01 00:00:00 (exclusive): 7305 days.
EPOCH_TEXT = "2000-01-01 00:00:00"
SECONDS_SPAN = 7305 * 86400

# Random hierarchy ids encode a number below this bound.
HIERARCHY_BOUND = 100000


class NoGenerator(ValueError):
    """The declared type has no random replacement."""


def _decimal_digits(d: Column, n: int) -> Column:
    """``n`` (at most 48) uniform decimal digits from the four draws of a digest."""
    blocks = math.ceil(n / 12)
    parts = [F.lpad((draw(d, i) % F.lit(10**12)).cast("string"), 12, "0") for i in range(blocks)]
    return F.substring(F.concat(*parts), 1, n)


def _seconds(d: Column) -> Column:
    return draw(d) % F.lit(SECONDS_SPAN)


def _timestamp(d: Column) -> Column:
    return F.timestamp_add("SECOND", _seconds(d), F.to_timestamp_ntz(F.lit(EPOCH_TEXT)))


# Texts up to this length are built from plain arithmetic on the draws; longer
# ones by a higher-order function over the hex stream.
SHORT_TEXT = 36


def _short_text(d: Column, n: int) -> Column:
    """``n`` characters, three per 60-bit draw (20 bits each), twelve per SHA-256 block."""
    blocks = [d] + [F.sha2(F.concat(d, F.lit(f":{j}")), 256) for j in range(1, math.ceil(n / 12))]
    alphabet = F.array(*map(F.lit, STRING_ALPHABET))
    chars = []
    for i in range(n):
        b, within = divmod(i, 12)
        value = F.shiftright(draw(blocks[b], within // 3), 20 * (within % 3)) % F.lit(1 << 20)
        chars.append(F.get(alphabet, (value % F.lit(len(STRING_ALPHABET))).cast("int")))
    return F.concat(*chars)


def _random_text(d: Column, n: int) -> Column:
    """``n`` characters of :data:`STRING_ALPHABET` drawn from the keyed stream.

    Short texts use plain arithmetic, which stays inside generated code. Long ones
    compute each SHA-256 block of the stream once and split it into sixteen
    4-digit groups, so the work per row grows with ``n``, not with ``n`` squared.
    """
    if n <= SHORT_TEXT:
        return _short_text(d, n)
    blocks = math.ceil(n / 16)
    if blocks == 1:
        groups = F.regexp_extract_all(d, F.lit("(....)"), 1)
    else:
        groups = F.flatten(F.transform(
            F.sequence(F.lit(0), F.lit(blocks - 1)),
            lambda j: F.regexp_extract_all(F.sha2(F.concat(d, F.lit(":"), j.cast("string")), 256),
                                           F.lit("(....)"), 1)))
    chars = F.transform(F.slice(groups, 1, n),
                        lambda g: F.substring(F.lit(STRING_ALPHABET),
                                              (F.conv(g, 16, 10).cast("int") % F.lit(len(STRING_ALPHABET))) + 1, 1))
    return F.array_join(chars, "")


def replacement(declared: DeclaredType, d: Column) -> Column:
    """A value of ``declared`` drawn from digest ``d``, typed as its Spark type; NULL for a NULL digest.

    Most recipes give NULL for a NULL digest by themselves. They stay free of a
    condition, since Spark computes a digest that is used many times only once
    outside of conditions.
    """
    value = _value(declared, d)
    return F.when(d.isNotNull(), value) if _needs_guard(declared) else value


def _needs_guard(declared: DeclaredType) -> bool:
    """Whether a recipe would make a value of a NULL digest."""
    long = declared.family in ("string", "binary") and declared.length > SHORT_TEXT
    return long or declared.family in ("float", "time")


def _value(declared: DeclaredType, d: Column) -> Column:
    f = declared.family
    t = declared.spark_type
    if f == "integer":
        return (draw(d) % F.lit(declared.upper)).cast(t)
    if f == "decimal":
        n = declared.int_digits + declared.scale
        digits = _decimal_digits(d, n)
        if declared.scale == 0:
            return digits.cast(t)
        whole = F.substring(digits, 1, declared.int_digits) if declared.int_digits else F.lit("0")
        frac = F.substring(digits, declared.int_digits + 1, declared.scale)
        return F.concat(whole, F.lit("."), frac).cast(t)
    if f == "float":
        unit = F.shiftright(draw(d), 7).cast("double") / F.lit(float(2**53))
        v = (unit * F.lit(float(declared.upper))).cast(t)
        # Rounding to the target type may land on the bound itself; fold that back to 0.
        return F.when(v < F.lit(float(declared.upper)).cast(t), v).otherwise(F.lit(0.0).cast(t))
    if f == "date":
        return F.date_add(F.to_date(F.lit(EPOCH_TEXT[:10])), F.floor(_seconds(d) / 86400).cast("int"))
    if f == "datetime":
        return _timestamp(d)
    if f == "datetimeoffset":
        return _timestamp(d).cast("timestamp")
    if f == "time":
        s = _seconds(d) % F.lit(86400)
        return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"),
                               ((s % 3600) / 60).cast("int"), (s % 60).cast("int"))
    if f == "bit":
        return (draw(d) % F.lit(2)) == F.lit(1)
    if f == "string":
        return _random_text(d, declared.length)
    if f == "binary":
        return F.unhex(F.substring(hex_stream(d, 2 * declared.length), 1, 2 * declared.length))
    if f == "uuid":
        variant = F.substring(F.lit("89ab"), F.conv(F.substring(d, 17, 1), 16, 10).cast("int") % 4 + 1, 1)
        return F.concat(F.substring(d, 1, 8), F.lit("-"), F.substring(d, 9, 4), F.lit("-4"),
                        F.substring(d, 14, 3), F.lit("-"), variant, F.substring(d, 18, 3),
                        F.lit("-"), F.substring(d, 21, 12))
    if f == "hierarchy":
        return F.unhex(F.lpad(F.hex(draw(d) % F.lit(HIERARCHY_BOUND)), 6, "0"))
    raise NoGenerator(f"no random replacement for declared type {declared.text!r}")
