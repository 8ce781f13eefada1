"""Keys of several columns, masked as one value.

A foreign key of two columns names a pair. Shuffling its columns one by one would
make pairs that the parent doesn't have. Here the parent's tuples are shuffled among
themselves, and one lookup replaces all columns of a row together. In the map store
a tuple is the JSON list of its values' texts, so that such a map is like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pallium.functions.keyed import quote, store_text
from pallium.operators.maps import apply_map
from pallium.operators.permute import permutation_map
from pallium.sources.map_store import MapStore

_KEY = "__pallium_tuple"


def tuple_text(columns: Sequence[tuple[str, T.DataType]]) -> Column:
    """One text for the values of several columns; NULL if one of them is."""
    texts = [store_text(F.col(quote(c)), dtype) for c, dtype in columns]
    missing = F.greatest(*[t.isNull() for t in texts]) if len(texts) > 1 else texts[0].isNull()
    return F.when(~missing, F.to_json(F.array(*texts)))


def _typed(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, T.DataType]]:
    return [(c, df.schema[c].dataType) for c in columns]


def ensure_tuple_shuffle(store: MapStore, name: str, parent: DataFrame, columns: Sequence[str], salt: str) -> DataFrame:
    """The stored shuffle of a parent's tuples; tuples that came since are shuffled among themselves and added."""
    known, batch = store.read(name), store.last_batch(name) + 1
    values = parent.select(tuple_text(_typed(parent, columns)).alias("value")).where("value is not null").distinct()
    if known is not None:
        values = values.join(known.select(F.col("fromvalue").alias("value")), "value", "left_anti")
    if known is None or not values.isEmpty():
        store.append(name, permutation_map(values, salt), batch)
    return store.read(name).select("fromvalue", "tovalue")


def mask_tuples(df: DataFrame, columns: Sequence[str], pairs: DataFrame, unmatched: str = "null",
                small: bool | None = None) -> DataFrame:
    """Replace ``columns`` together by the tuple that ``pairs`` gives; a tuple with a NULL becomes all NULL.

    ``unmatched`` says what happens to a tuple that the map lacks, as in :func:`apply_map`.
    """
    keyed = df.withColumn(_KEY, tuple_text(_typed(df, columns)))
    masked = apply_map(keyed, _KEY, pairs, unmatched, small).withColumn(_KEY, F.from_json(_KEY, "array<string>"))
    places = {c: i for i, c in enumerate(columns)}

    def value(c: str) -> Column:
        text, dtype = F.col(_KEY)[places[c]], df.schema[c].dataType
        return F.unhex(text) if isinstance(dtype, T.BinaryType) else text.cast(dtype)

    return masked.select(*[value(c).alias(c) if c in places else F.col(quote(c)) for c in df.columns])
