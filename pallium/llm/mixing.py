"""Mixing sources of documents to target weights, counted in words.

Sources are drawn from by weight until the mixture holds ``ratio`` times the
words of the corpus. A source gives at most ``max_epochs`` times its own words;
what it can't give goes to the others by weight. Within a source, documents are
taken in a random order fixed by a hash, whole passes first, then up to the exact
remaining budget. Only DataFrame functions touch the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pallium.llm.tables import BLANKS, join_on_id, unused, written

WEIGHTS = (5, 2, 1)
#: Ranges of the random order that one source is split into. Running totals are
#: built per range, then over the totals of the ranges, so no source meets in one task.
RANGES = 1024

_WORD = f"[^{BLANKS}]++"


def word_count(text: Column) -> Column:
    """Words between blanks; 0 for a null text."""
    body = F.trim(text, F.lit(BLANKS))
    return F.when(F.length(body) > 0, F.size(F.split(body, f"[{BLANKS}]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ratio: float = 1.5,
                   max_epochs: int = 2) -> DataFrame:
    """(source, source_size, target) of the sources in ``sizes`` (source, source_size).

    Weights go to sources in code point order, null last, and repeat. Sources are
    filled in proportion to weight; sorted by the level at which each is full, a
    source is full exactly if the words left by those before it reach that level.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    total = Window.partitionBy()
    full = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    onward = full.rowsBetween(0, Window.unboundedFollowing)
    ranked = sizes.select(
        "source", "source_size", (F.sum("source_size").over(total) * ratio).alias("words"),
        F.element_at(F.array(*map(F.lit, map(float, weights))),
                     ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")).alias("weight"))
    levels = ranked.select("*", (F.col("source_size") * max_epochs / F.col("weight")).alias("level"))
    left = levels.select(
        "*", ((F.col("words") - F.coalesce(F.sum(F.col("source_size") * max_epochs).over(before), F.lit(0)))
              / F.sum("weight").over(onward)).alias("reached"))
    # The first source that isn't full sets the level for all after it.
    first = F.first(F.when(F.col("reached") < F.col("level"), F.col("reached")), ignorenulls=True).over(
        full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return left.select("source", "source_size", F.least(
        F.col("source_size") * float(max_epochs), F.col("weight") * first).alias("target"))


def mixture(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
            weights: Sequence[float] = WEIGHTS, ratio: float = 1.5, max_epochs: int = 2,
            seed: int = 0) -> DataFrame:
    """Per row of ``docs``: doc_id, source, size, source_size, target and taken words.

    ``taken`` is the document's words times the full passes over its source, plus
    its words in the last, partial pass; the document at the cut gives only the
    words that the budget still allows. Rows with the same id and size tie and are
    taken one after the other. The choice depends on ids, sizes and ``seed`` alone.
    Null and blank texts have size 0 and are never taken.
    """
    sized = written(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        word_count(F.col(text)).alias("size")), "mixture-sizes")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    keyed = sized.select("*", draw.alias("draw"),
                         F.pmod(F.shiftrightunsigned(draw, 20), F.lit(RANGES)).alias("range"))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, ratio, max_epochs)
    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col("source").alias("of"), F.col("range").alias("at"),
                           F.coalesce(F.sum("range_size").over(up_to), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "range").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = keyed.select("*", F.coalesce(F.sum("size").over(within), F.lit(0)).alias("inside")).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    budgets = targets.select(
        F.col("source").alias("named"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0).alias("passes"))
    rest = F.round(F.col("target")) - F.col("passes") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start") - F.col("inside")))
    return placed.join(budgets, F.col("source").eqNullSafe(F.col("named"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + part).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mixture takes them, with the same columns.

    The one document of each source that the budget cuts ends after its last taken
    word. Ids should be unique; rows that share one are each taken as the id's
    first row is. Rows without an id are kept too, as rows that share one.
    """
    take, left = unused(docs, "__take"), unused(docs, "__words")
    taken = mixture(docs, doc_id, text, **options).groupBy(F.col("doc_id").alias("of")).agg(
        F.max(F.struct("taken", "size")).alias(take)).where(f"{take}.taken > 0")
    whole = (F.col(f"{take}.taken") / F.col(f"{take}.size")).cast("int")
    rest = (F.col(f"{take}.taken") % F.col(f"{take}.size")).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.array_repeat(rest, (rest > 0).cast("int")))
    words = F.regexp_extract_all(F.col(text), F.lit(f"[{BLANKS}]*+{_WORD}"), F.lit(0))
    cut = F.when(F.col(left) > 0, F.array_join(F.slice(words, F.lit(1), F.greatest(
        F.col(left), F.lit(1))), "")).otherwise(F.col(text))
    return join_on_id(docs, taken, doc_id, "of").withColumn(left, F.explode(copies)).withColumn(
        text, cut).select(*[f"`{c}`" for c in docs.columns])
