"""Analytics on masked copies of the order star schema.

Keys masked with stable one-to-one shuffles, one map per parent key shared with
every foreign key pointing at it, keep every join of the schema intact: these
jobs show that analysts get the same answers from the masked tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.config import settings_from_session
from pallium.jobs.common import map_store_for, read_table
from pallium.plans.database import DatabaseMasker
from pallium.sources.links import ForeignKey
from pallium.sources.policy import KEEP, OMIT, STABLE_SHUFFLE, numbered, rule

# Expected result for the segment report, computed on the raw tables.
SEGMENT_REVENUE_SQL = """
SELECT c.c_mktsegment,
       count(*) AS orders,
       sum(CAST(o.o_totalprice AS DECIMAL(18,2))) AS revenue
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY c.c_mktsegment
"""


class UnchangedKeys(AssertionError):
    """Masking left every key of a multi-value domain as it was."""


def assert_some_changed(lookup_pairs: DataFrame, what: str) -> None:
    """Fail when a shuffle of two or more values changed none of them."""
    stats = lookup_pairs.agg(F.count(F.lit(1)).alias("n"),
                             F.count_if(F.col("fromvalue") != F.col("tovalue")).alias("moved")).first()
    if stats.n >= 2 and stats.moved == 0:
        raise UnchangedKeys(f"masking left every {what} unchanged")


def masked_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per market segment, computed on masked customer and orders.

    ``c_custkey`` and ``o_custkey`` go through one stored shuffle of the customer
    keys; names and balances are omitted. The answer equals the raw one.
    """
    customer = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders")
    rules = numbered([
        rule("customer", "c_custkey", "bigint", STABLE_SHUFFLE, nullable="NOT NULL"),
        rule("customer", "c_name", "varchar(25)", OMIT),
        rule("customer", "c_acctbal", "float", OMIT),
        rule("customer", "c_mktsegment", "varchar(10)", KEEP),
        rule("orders", "o_orderkey", "bigint", KEEP, nullable="NOT NULL"),
        rule("orders", "o_custkey", "bigint", STABLE_SHUFFLE),
        rule("orders", "o_totalprice", "float", KEEP),
    ])
    links = [ForeignKey(1, "orders", "o_custkey", "customer", "c_custkey")]
    store, _ = map_store_for(spark, "masked_segment_revenue")
    masker = DatabaseMasker(spark, {"customer": customer, "orders": orders}, rules, links,
                            settings_from_session(spark), store)
    assert_some_changed(masker.stable_shuffle("customer", "c_custkey").pairs, "customer key")
    c = masker.masked_frame("customer")
    o = masker.masked_frame("orders")
    return (o.join(c, o.o_custkey == c.c_custkey)
            .groupBy("c_mktsegment")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("revenue")))


STAR_JOINS = (
    ("lineitem_orders", "lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("orders_customer", "orders", "o_custkey", "customer", "c_custkey"),
    ("lineitem_part", "lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem_supplier", "lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ("customer_nation", "customer", "c_nationkey", "nation", "n_nationkey"),
)


def _join_parity(spark: SparkSession, raw: dict[str, DataFrame], masked: dict[str, DataFrame],
                 joins) -> DataFrame:
    from pallium.jobs.reports import join_rows, union_all
    frames = []
    for name, lt, lc, rt, rc in joins:
        r = join_rows(raw[lt], lc, raw[rt], rc).select(F.lit(name).alias("join_name"),
                                                       F.col("rows").alias("raw_rows"), F.lit(0).cast("long").alias("masked_rows"))
        m = join_rows(masked[lt], lc, masked[rt], rc).select(F.lit(name).alias("join_name"),
                                                             F.lit(0).cast("long").alias("raw_rows"), F.col("rows").alias("masked_rows"))
        frames += [r, m]
    return union_all(frames).groupBy("join_name").agg(F.sum("raw_rows").alias("raw_rows"),
                                                      F.sum("masked_rows").alias("masked_rows"))


def masked_star_join_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask every key of the star schema with stable shuffles; each join keeps its row count."""
    names = ["customer", "orders", "lineitem", "part", "supplier", "nation"]
    raw = {n: read_table(spark, data_dir, n) for n in names}
    keys = {"customer": ["c_custkey", "c_nationkey"], "orders": ["o_orderkey", "o_custkey"],
            "lineitem": ["l_orderkey", "l_partkey", "l_suppkey"], "part": ["p_partkey"],
            "supplier": ["s_suppkey"], "nation": ["n_nationkey"]}
    shuffled = {"c_custkey", "o_orderkey", "o_custkey", "l_orderkey", "l_partkey", "l_suppkey",
                "p_partkey", "s_suppkey"}
    rules = numbered([rule(t, c, "bigint" if c in shuffled else "int",
                           STABLE_SHUFFLE if c in shuffled else KEEP) for t in names for c in keys[t]])
    links = [ForeignKey(1, "orders", "o_custkey", "customer", "c_custkey"),
             ForeignKey(2, "lineitem", "l_orderkey", "orders", "o_orderkey"),
             ForeignKey(3, "lineitem", "l_partkey", "part", "p_partkey"),
             ForeignKey(4, "lineitem", "l_suppkey", "supplier", "s_suppkey"),
             ForeignKey(5, "customer", "c_nationkey", "nation", "n_nationkey")]
    store, _ = map_store_for(spark, "masked_star_join_parity")
    masker = DatabaseMasker(spark, raw, rules, links, settings_from_session(spark), store,
                            unmatched="null")
    masked = {n: masker.masked_frame(n) for n in names}
    return _join_parity(spark, raw, masked, STAR_JOINS)


CHAIN_JOINS = (
    ("employee_business_entity", "employee", "business_entity_id", "business_entity", "business_entity_id"),
    ("sales_person_employee", "sales_person", "business_entity_id", "employee", "business_entity_id"),
    ("retail_store_sales_person", "retail_store", "sales_person_id", "sales_person", "business_entity_id"),
    ("history_employee", "employee_department_history", "business_entity_id", "employee", "business_entity_id"),
    ("sales_order_sales_person", "sales_order", "sales_person_id", "sales_person", "business_entity_id"),
)


def mask_fk_chain_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask a chain of keys through its root key's one map; every join along the chain survives.

    Each key is resolved through fk_links to business_entity.business_entity_id
    and shuffled by that one stored map; keys missing from it become NULL.
    Cyclic link chains are refused.
    """
    from pallium.sources.links import links_from_table
    names = ["business_entity", "employee", "sales_person", "retail_store",
             "employee_department_history", "sales_order"]
    raw = {n: read_table(spark, data_dir, n) for n in names}
    links = links_from_table(read_table(spark, data_dir, "fk_links"))
    columns = [("business_entity", "business_entity_id"), ("employee", "business_entity_id"),
               ("sales_person", "business_entity_id"), ("retail_store", "sales_person_id"),
               ("employee_department_history", "business_entity_id"), ("sales_order", "sales_person_id")]
    rules = numbered([rule(t, c, "bigint", STABLE_SHUFFLE) for t, c in columns])
    store, _ = map_store_for(spark, "mask_fk_chain_root")
    masker = DatabaseMasker(spark, raw, rules, links, settings_from_session(spark), store,
                            resolve="root", unmatched="null")
    masked = {n: masker.masked_frame(n) for n in names}
    return _join_parity(spark, raw, masked, CHAIN_JOINS)


STAR_JOIN_COUNTS_SQL = """
SELECT 'lineitem_orders' AS join_name, count(*) AS raw_rows, count(*) AS masked_rows
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
UNION ALL SELECT 'orders_customer', count(*), count(*) FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
UNION ALL SELECT 'lineitem_part', count(*), count(*) FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
UNION ALL SELECT 'lineitem_supplier', count(*), count(*) FROM lineitem l JOIN supplier s ON l.l_suppkey = s.s_suppkey
UNION ALL SELECT 'customer_nation', count(*), count(*) FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
"""

CHAIN_JOIN_COUNTS_SQL = """
SELECT 'employee_business_entity' AS join_name, count(*) AS raw_rows, count(*) AS masked_rows
FROM employee e JOIN business_entity b ON e.business_entity_id = b.business_entity_id
UNION ALL SELECT 'sales_person_employee', count(*), count(*)
FROM sales_person p JOIN employee e ON p.business_entity_id = e.business_entity_id
UNION ALL SELECT 'retail_store_sales_person', count(*), count(*)
FROM retail_store s JOIN sales_person p ON s.sales_person_id = p.business_entity_id
UNION ALL SELECT 'history_employee', count(*), count(*)
FROM employee_department_history h JOIN employee e ON h.business_entity_id = e.business_entity_id
UNION ALL SELECT 'sales_order_sales_person', count(*), count(*)
FROM sales_order o JOIN sales_person p ON o.sales_person_id = p.business_entity_id
"""
