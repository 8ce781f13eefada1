"""Keyed pseudo-random draws.

Every random choice a masking job makes is a function of a secret key and of the
thing being masked: a salt is derived on the driver from the key, the purpose and
the scope, and each value is hashed with Spark's built-in SHA-256 together with
that salt. Draws therefore stay inside generated code, do not depend on how the
data is partitioned, are recomputed identically when a task is retried after an
executor loss, and can be reproduced from the key alone.

Salts start with :data:`SALT_PREFIX` so that ``spark.sql.redaction.string.regex``
can hide them in plans and logs (see :func:`pallium.config.redaction_regex`).
"""

from __future__ import annotations

import hashlib
import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT_PREFIX = "pallium-salt-"


def derive_salt(key: str, purpose: str, *scope: object) -> str:
    """Salt for one purpose and scope, derived from the secret key."""
    payload = json.dumps([key, purpose, *[str(s) for s in scope]], ensure_ascii=False,
                         separators=(",", ":"))
    return SALT_PREFIX + hashlib.sha256(payload.encode("utf-8")).hexdigest() + ":"


def canonical_text(c: Column, dtype: T.DataType) -> Column:
    """Text that identifies a value within its type, independent of session settings; NULL stays NULL.

    Timestamps with a time zone are written as microseconds since the epoch, so the
    session time zone cannot change a draw; every other type uses its plain cast.
    """
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def store_text(c: Column, dtype: T.DataType) -> Column:
    """Text form used when maps are written as text.

    Integers plainly, decimals with their scale, dates ``yyyy-MM-dd``, timestamps
    ``yyyy-MM-dd HH:mm:ss`` with ``.ffffff`` only when the fraction is not zero,
    strings as they are.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # The cast leaves out a fraction's last zeros, which the padding brings back.
        text = c.cast("string")
        point = F.instr(text, ".")
        return F.when(point > 0, F.rpad(text, point + F.lit(6), F.lit("0"))).otherwise(text)
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(c))
    return canonical_text(c, dtype)


def digest(salt: str, text: Column) -> Column:
    """64 hex digits of SHA-256 over salt and text. NULL text gives NULL."""
    return F.sha2(F.concat(F.lit(salt), text), 256)


def draw(d: Column, i: int = 0) -> Column:
    """The i-th 60-bit unsigned draw of a digest (hex digits 15i+1 .. 15i+15), i in 0..3."""
    return F.conv(F.substring(d, 15 * i + 1, 15), 16, 10).cast("long")


def hex_stream(d: Column, n_hex: int) -> Column:
    """At least ``n_hex`` pseudo-random hex digits grown from a digest."""
    if n_hex <= 64:
        return d
    blocks = math.ceil(n_hex / 64)
    if blocks <= 8:
        return F.concat(*[F.sha2(F.concat(d, F.lit(f":{j}")), 256) for j in range(blocks)])
    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)),
                    lambda j: F.sha2(F.concat(d, F.lit(":"), j.cast("string")), 256)),
        "")


def row_text(columns: list[tuple[str, T.DataType]]) -> Column:
    """Unambiguous text of a whole row: each field length-prefixed, NULL written as ``~``."""
    parts = []
    for name, dtype in columns:
        t = canonical_text(F.col(quote(name)), dtype)
        parts.append(F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("~")))
    if not parts:
        return F.lit("")
    return F.concat_ws("|", *parts)


def quote(name: str) -> str:
    """Quote a column name so dots and odd characters are taken literally."""
    return "`" + name.replace("`", "``") + "`"
