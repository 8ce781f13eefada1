"""Finding the foreign keys of a database that declares none.

Masking keeps a join only if the policy's list of links names it, so a list made
from the data shows what is missing from a declared one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pallium.functions.keyed import quote
from pallium.jobs.common import read_tables
from pallium.jobs.reports import union_all

SALES_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")

#: Percent of a child's non-null rows whose value the parent must hold.
MATCHED_PERCENT = 95


def key_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each int or bigint column with the smallest key column of another table that holds 95% of its rows.

    A key column has rows, no NULL and no value twice. Parents of equal size are all
    listed, and so are chance hits, such as line numbers among nation keys. Every
    table is reduced to its columns' values and their row counts; a value then
    meets each column that holds it once, however many rows do.
    """
    frames = []
    for t, df in tables.items():
        columns = [c for c, kind in df.dtypes if kind in ("int", "bigint")]
        if columns:
            frames.append(df.select(F.lit(t).alias("table"), F.inline(F.array(*(F.struct(
                F.lit(c).alias("column"), F.col(quote(c)).cast("long").alias("value")) for c in columns)))))
    counts = union_all(frames).groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per column of the schema: small enough to send everywhere.
    sizes = counts.groupBy("table", "column").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("rows"), F.count("value").alias("values"),
        ((F.max("n") == 1) & (F.count_if(F.col("value").isNull()) == 0)).alias("is_key"))
    held = F.struct("table", "column", "rows", "values", "n")
    met = (counts.where(F.col("value").isNotNull()).join(F.broadcast(sizes), ["table", "column"])
           .groupBy("value").agg(F.collect_list(held).alias("children"),
                                 F.collect_list(F.when(F.col("is_key"), held)).alias("parents"))
           .select(F.explode("parents").alias("parent"), "children")
           .select("parent", F.explode("children").alias("child"))
           .where(F.col("parent.table") != F.col("child.table")))
    links = met.groupBy(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
        F.col("child.rows").alias("child_rows"), F.col("child.values").alias("child_values"),
        F.col("parent.values").alias("parent_values")).agg(F.sum("child.n").alias("matched_rows"))
    tightest = F.rank().over(Window.partitionBy("child_table", "child_column").orderBy("parent_values"))
    return (links.where(100 * F.col("matched_rows") >= MATCHED_PERCENT * F.col("child_rows"))
            .withColumn("place", tightest).where("place = 1")
            .select("child_table", "child_column", "parent_table", "parent_column", "child_rows", "matched_rows",
                    "child_values", "parent_values"))


def discover_key_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys that the data of the sales tables implies."""
    return key_links(read_tables(spark, data_dir, SALES_TABLES))
