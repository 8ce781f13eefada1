"""Places of rows in a sorted order, found without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pallium.llm.tables import written


def ranked(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with ``rank`` (from 0) by ``order`` within ``group``, and ``size``, the group's rows.

    Nulls come first; a null group is a group of its own. Rows are dealt out in
    sorted ranges, so a group of any size spreads over many tasks; only the counts
    per range and group are summed up. Rows equal in group and order are numbered
    in any order.
    """
    placed = written(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).select(
        "*", F.monotonically_increasing_id().alias("__place")), name)
    # The upper bits of a place name its range.
    part = F.shiftright("__place", 33)
    up_to = Window.partitionBy("__group").orderBy("__part")
    starts = placed.groupBy(F.col(group).alias("__group"), part.alias("__part")).agg(
        F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__rows")).select(
            "__group", "__part", "__first",
            F.coalesce(F.sum("__rows").over(up_to.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
            F.sum("__rows").over(Window.partitionBy("__group")).alias("size"))
    return placed.join(starts, F.col(group).eqNullSafe(F.col("__group")) & (part == F.col("__part"))).select(
        *[f"`{c}`" for c in rows.columns], (F.col("__before") + F.col("__place") - F.col("__first")).alias("rank"), "size")
