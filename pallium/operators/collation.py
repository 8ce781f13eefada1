"""Masking text by the equality of the database it comes from.

Many databases compare text without regard to case and trailing blanks, so that
``Tokyo`` and ``TOKYO `` are one value there and join. :func:`collated` gives both the
same form. Draws, domains and lookups go by that form, and only replacements are
written as the column spells them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pallium.functions.declared import DeclaredType
from pallium.functions.keyed import quote
from pallium.operators.maps import apply_map, pseudonym
from pallium.operators.permute import permutation_map


def collated(text: Column) -> Column:
    """The form that texts share if they differ in case and trailing blanks alone."""
    # Some letters have two lower-case forms but one upper-case form, so both steps are needed.
    return F.lower(F.upper(F.rtrim(text)))


def collated_shuffle(values: DataFrame, salt: str) -> DataFrame:
    """``fromvalue, tovalue``: a shuffle of the different values in column ``value``.

    ``fromvalue`` is a value's collated form, ``tovalue`` the first spelling of another one.
    """
    spelled = values.where("value is not null").groupBy(collated(F.col("value")).alias("form")).agg(
        F.min("value").alias("spelling"))
    pairs = permutation_map(spelled.select(F.col("form").alias("value")), salt)
    return pairs.join(spelled, F.col("tovalue") == F.col("form")).select("fromvalue", F.col("spelling").alias("tovalue"))


def shuffle_collated(df: DataFrame, column: str, pairs: DataFrame, small: bool | None = None) -> DataFrame:
    """Replace a text column through a map of :func:`collated_shuffle`; all spellings of a value get the same text."""
    return apply_map(df.withColumn(column, collated(F.col(quote(column)))), column, pairs, "null", small)


def collated_pseudonym(text: Column, declared: DeclaredType, salt: str) -> Column:
    """A pseudonym that all spellings of a value share."""
    return pseudonym(collated(text), T.StringType(), declared, salt)
