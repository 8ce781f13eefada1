"""Reports that size, check and audit a masking job.

Before masking: validate the policy and the foreign keys, resolve key chains,
profile orphans, domain sizes and hot values. After masking: referential
integrity, group-size parity and re-identification risks that masking leaves
(values identifiable by frequency, unique quasi-identifier combinations).
Every report is a Spark aggregation over the tables; only per-column or
per-link figures ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pallium.functions.keyed import quote, store_text
from pallium.jobs.common import DATA_TABLES, STANDARD_POLICY, database_masker, read_table, read_tables
from pallium.operators.maps import apply_map
from pallium.operators.masking import finish
from pallium.plans.database import run_concurrently
from pallium.plans.validate import rule_problems
from pallium.sources.links import OK, classify_links, graded_links, key_roots, links_from_table
from pallium.sources.policy import (KEEP, PSEUDONYM, PSEUDONYM_PER_TABLE, SHUFFLE, STABLE_SHUFFLE, Rule,
                                    rules_from_table)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Expected results over the raw tables.
MASK_RULES_SUMMARY_SQL = """
SELECT policy_name, table_name, anonymization, count(*) AS rules
FROM mask_rules GROUP BY policy_name, table_name, anonymization
"""

FK_ORPHAN_PROFILE_SQL = """
WITH child AS (
  SELECT 1 AS link_no, business_entity_id AS k FROM employee
  UNION ALL SELECT 2, business_entity_id FROM sales_person
  UNION ALL SELECT 3, business_entity_id FROM retail_store
  UNION ALL SELECT 4, sales_person_id FROM retail_store
  UNION ALL SELECT 5, business_entity_id FROM employee_department_history
  UNION ALL SELECT 6, shift_id FROM employee_department_history
  UNION ALL SELECT 8, sales_person_id FROM sales_order
  UNION ALL SELECT 9, customer_store_id FROM sales_order
  UNION ALL SELECT 10, special_offer_id FROM sales_order
), parent AS (
  SELECT 1 AS link_no, business_entity_id AS k FROM business_entity
  UNION ALL SELECT 2, business_entity_id FROM employee
  UNION ALL SELECT 3, business_entity_id FROM business_entity
  UNION ALL SELECT 4, business_entity_id FROM sales_person
  UNION ALL SELECT 5, business_entity_id FROM employee
  UNION ALL SELECT 6, shift_id FROM work_shift
  UNION ALL SELECT 8, business_entity_id FROM sales_person
  UNION ALL SELECT 9, business_entity_id FROM retail_store
  UNION ALL SELECT 10, special_offer_id FROM special_offer
), p AS (SELECT DISTINCT link_no, CAST(k AS BIGINT) AS k FROM parent)
SELECT c.link_no,
       count(*) AS child_rows,
       count(*) FILTER (WHERE c.k IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.k IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN c.k IS NOT NULL AND p.k IS NULL THEN c.k END) AS orphan_values
FROM child c LEFT JOIN p ON p.link_no = c.link_no AND p.k = CAST(c.k AS BIGINT)
GROUP BY c.link_no
"""

VALIDATE_FK_LINKS_SQL = """
WITH data_tables AS (
  SELECT * FROM (VALUES ('business_entity'), ('employee'), ('sales_person'), ('retail_store'),
                        ('employee_department_history'), ('work_shift'), ('special_offer'),
                        ('sales_order')) AS t(name)
), cols AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_name IN (SELECT name FROM data_tables)
), checks AS (
  SELECT link_no, referencing_table AS rt, referencing_column AS rc,
         referenced_table AS pt, referenced_column AS pc,
         (referencing_column LIKE '%,%' OR referenced_column LIKE '%,%') AS composite,
         (referencing_table NOT IN (SELECT name FROM data_tables)
          OR referenced_table NOT IN (SELECT name FROM data_tables)) AS unknown_table,
         (NOT EXISTS (SELECT 1 FROM cols WHERE table_name = referencing_table AND column_name = referencing_column)
          OR NOT EXISTS (SELECT 1 FROM cols WHERE table_name = referenced_table AND column_name = referenced_column))
           AS unknown_column
  FROM fk_links
)
SELECT c.link_no,
       CASE WHEN c.composite THEN 'composite'
            WHEN c.unknown_table THEN 'unknown_table'
            WHEN c.unknown_column THEN 'unknown_column'
            WHEN EXISTS (SELECT 1 FROM checks e WHERE e.link_no < c.link_no AND e.rt = c.rt AND e.rc = c.rc
                         AND e.pt = c.pt AND e.pc = c.pc) THEN 'repeated'
            WHEN EXISTS (SELECT 1 FROM checks e WHERE e.link_no < c.link_no AND e.rt = c.rt AND e.rc = c.rc
                         AND NOT e.composite AND NOT e.unknown_table AND NOT e.unknown_column) THEN 'conflict'
            ELSE 'ok' END AS status
FROM checks c
"""

FREQUENCY_LEAK_SQL = """
WITH vals AS (
  SELECT 'employee' AS table_name, 'business_entity_id' AS column_name, CAST(business_entity_id AS VARCHAR) AS v FROM employee
  UNION ALL SELECT 'business_entity', 'business_entity_id', CAST(business_entity_id AS VARCHAR) FROM business_entity
  UNION ALL SELECT 'employee', 'marital_status', marital_status FROM employee
  UNION ALL SELECT 'employee', 'gender', gender FROM employee
  UNION ALL SELECT 'sales_person', 'business_entity_id', CAST(business_entity_id AS VARCHAR) FROM sales_person
  UNION ALL SELECT 'sales_person', 'commission_pct', CAST(commission_pct AS VARCHAR) FROM sales_person
  UNION ALL SELECT 'retail_store', 'business_entity_id', CAST(business_entity_id AS VARCHAR) FROM retail_store
  UNION ALL SELECT 'retail_store', 'sales_person_id', CAST(sales_person_id AS VARCHAR) FROM retail_store
  UNION ALL SELECT 'work_shift', 'shift_id', CAST(shift_id AS VARCHAR) FROM work_shift
  UNION ALL SELECT 'work_shift', 'name', name FROM work_shift
  UNION ALL SELECT 'employee_department_history', 'business_entity_id', CAST(business_entity_id AS VARCHAR) FROM employee_department_history
  UNION ALL SELECT 'employee_department_history', 'shift_id', CAST(shift_id AS VARCHAR) FROM employee_department_history
  UNION ALL SELECT 'special_offer', 'category', category FROM special_offer
  UNION ALL SELECT 'special_offer', 'min_qty', CAST(min_qty AS VARCHAR) FROM special_offer
  UNION ALL SELECT 'sales_order', 'sales_order_id', CAST(sales_order_id AS VARCHAR) FROM sales_order
  UNION ALL SELECT 'sales_order', 'customer_store_id', CAST(customer_store_id AS VARCHAR) FROM sales_order
  UNION ALL SELECT 'sales_order', 'sales_person_id', CAST(sales_person_id AS VARCHAR) FROM sales_order
), counts AS (
  SELECT table_name, column_name, v, count(*) AS n FROM vals WHERE v IS NOT NULL GROUP BY ALL
), levels AS (
  SELECT table_name, column_name, n, count(*) AS values_with_n FROM counts GROUP BY ALL
)
SELECT c.table_name, c.column_name, count(*) AS distinct_values, sum(c.n) AS rows,
       (SELECT count(*) FROM levels l WHERE l.table_name = c.table_name
          AND l.column_name = c.column_name AND l.values_with_n = 1) AS unique_count_values
FROM counts c GROUP BY c.table_name, c.column_name
"""

GROUP_SIZE_PARITY_SQL = """
WITH kept AS (
  SELECT o.sales_person_id FROM sales_order o
  WHERE o.sales_person_id IN (SELECT business_entity_id FROM sales_person)
), per AS (SELECT sales_person_id, count(*) AS c FROM kept GROUP BY 1)
SELECT c AS orders_per_person, count(*) AS persons_raw, count(*) AS persons_masked
FROM per GROUP BY c
"""


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _key(c: Column, dtype: T.DataType) -> Column:
    return c.cast("long") if isinstance(dtype, _INTEGRAL) else c


def join_rows(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Row count of ``left JOIN right ON left_key = right_key``, without producing the joined rows.

    Each side is first reduced to one row per key with its count, so a hot key
    costs one row, not the product of its repeats.
    """
    lt = left.schema[left_key].dataType
    rt = right.schema[right_key].dataType
    lk = left.where(F.col(quote(left_key)).isNotNull()).groupBy(
        _key(F.col(quote(left_key)), lt).alias("k")).agg(F.count(F.lit(1)).alias("ln"))
    rk = right.where(F.col(quote(right_key)).isNotNull()).groupBy(
        _key(F.col(quote(right_key)), rt).alias("k")).agg(F.count(F.lit(1)).alias("rn"))
    return lk.join(rk, "k").agg(F.coalesce(F.sum(F.col("ln") * F.col("rn")), F.lit(0)).cast("long").alias("rows"))


def _standard(spark: SparkSession, data_dir: str):
    tables = read_tables(spark, data_dir)
    schemas = {t: df.schema for t, df in tables.items()}
    links = links_from_table(read_table(spark, data_dir, "fk_links"))
    return tables, schemas, links


def _schemas(spark: SparkSession, data_dir: str) -> dict[str, T.StructType]:
    return {t: df.schema for t, df in read_tables(spark, data_dir).items()}


def validate_fk_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each declared foreign key graded ok, composite, unknown_table, unknown_column, repeated or conflict."""
    return graded_links(read_table(spark, data_dir, "fk_links"), _schemas(spark, data_dir)).select("link_no", "status")


def validate_mask_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of every policy the masking jobs must refuse, with the reason. Reads no data table's rows."""
    return rule_problems(read_table(spark, data_dir, "mask_rules"), _schemas(spark, data_dir))


def resolve_fk_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root key column each foreign key reaches by following usable links, and the hops taken."""
    return key_roots(graded_links(read_table(spark, data_dir, "fk_links"), _schemas(spark, data_dir)))


def fk_orphan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable foreign key: child rows, NULL keys, orphan rows and distinct orphan keys."""
    tables, schemas, links = _standard(spark, data_dir)
    status = classify_links(links, schemas)
    frames = []
    for link in links:
        if status[link.link_no] != OK:
            continue
        child = tables[link.table]
        parent = tables[link.parent_table]
        ck = _key(F.col(quote(link.column)), schemas[link.table][link.column].dataType)
        pk = _key(F.col(quote(link.parent_column)), schemas[link.parent_table][link.parent_column].dataType)
        per_key = child.groupBy(ck.alias("k")).agg(F.count(F.lit(1)).alias("n"))
        known = parent.select(pk.alias("k")).where(F.col("k").isNotNull()).distinct() \
            .withColumn("known", F.lit(True))
        orphan = F.col("k").isNotNull() & F.col("known").isNull()
        frames.append(per_key.join(known, "k", "left").agg(
            F.lit(link.link_no).alias("link_no"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).cast("long").alias("orphan_values")))
    return union_all(frames)


def mask_rules_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules per policy, table and anonymization type, names exactly as stored."""
    return (read_table(spark, data_dir, "mask_rules")
            .groupBy("policy_name", "table_name", "anonymization")
            .agg(F.count(F.lit(1)).alias("rules")))


def policy_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy and data table: columns with one rule, none, several, or rules naming no column."""
    tables = read_tables(spark, data_dir)
    schema_rows = [(t, f.name) for t, df in tables.items() for f in df.schema.fields]
    columns = spark.createDataFrame(schema_rows, "table_name string, column_name string")
    rules = read_table(spark, data_dir, "mask_rules").where(F.col("table_name").isin(list(DATA_TABLES)))
    counts = rules.groupBy("policy_name", "table_name", "column_name").agg(F.count(F.lit(1)).alias("rules"))
    named = rules.select("policy_name", "table_name").distinct()
    expected = named.join(columns, "table_name")
    joined = expected.join(counts, ["policy_name", "table_name", "column_name"], "full_outer") \
        .join(columns.withColumn("exists", F.lit(True)), ["table_name", "column_name"], "left")
    n = F.coalesce(F.col("rules"), F.lit(0)).cast("long")
    status = (F.when(F.col("exists").isNull(), F.lit("no_such_column"))
              .when(n == 0, F.lit("unlisted")).when(n == 1, F.lit("covered"))
              .otherwise(F.lit("duplicate")))
    return joined.select("policy_name", "table_name", "column_name", status.alias("status"),
                         n.alias("rules"))


def _rules_of_kind(spark, data_dir, kinds) -> tuple[dict[str, DataFrame], list[Rule]]:
    tables = read_tables(spark, data_dir)
    rules = rules_from_table(read_table(spark, data_dir, "mask_rules"), STANDARD_POLICY)
    return tables, [r for r in rules if r.anonymization in kinds and r.table in tables
                    and r.column in tables[r.table].columns]


def frequency_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shuffled column: distinct values, rows, and values whose row count alone identifies them."""
    tables, rules = _rules_of_kind(spark, data_dir, (SHUFFLE, STABLE_SHUFFLE))
    frames = []
    for r in rules:
        c = F.col(quote(r.column))
        per_value = tables[r.table].where(c.isNotNull()).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("n"))
        per_count = per_value.groupBy("n").agg(F.count(F.lit(1)).alias("values_with_n"))
        frames.append(per_count.agg(
            F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
            F.coalesce(F.sum("values_with_n"), F.lit(0)).cast("long").alias("distinct_values"),
            F.coalesce(F.sum(F.col("n") * F.col("values_with_n")), F.lit(0)).cast("long").alias("rows"),
            F.count_if(F.col("values_with_n") == 1).cast("long").alias("unique_count_values")))
    return union_all(frames)


EXACT_BELOW = 1000

# Relative standard deviation asked of HyperLogLog: Spark rounds it to 2^13
# registers, an actual error of about 1.2%, so 5% is more than four deviations.
ESTIMATE_RSD = 0.015


def domain_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every column the policy maps, exact for small domains.

    One HyperLogLog pass per table sizes every column at once (within 5%); columns
    estimated below about a thousand values are then counted exactly, which is cheap
    because their domains are small.
    """
    tables, rules = _rules_of_kind(spark, data_dir, (PSEUDONYM, PSEUDONYM_PER_TABLE, SHUFFLE, STABLE_SHUFFLE))
    by_table: dict[str, list[str]] = {}
    for r in rules:
        cols = by_table.setdefault(r.table, [])
        if r.column not in cols:
            cols.append(r.column)
    estimates: dict[tuple[str, str], int] = {}
    for t, cols in by_table.items():
        row = tables[t].agg(*[F.approx_count_distinct(F.col(quote(c)), ESTIMATE_RSD).alias(f"c{i}")
                              for i, c in enumerate(cols)]).first()
        for i, c in enumerate(cols):
            estimates[(t, c)] = int(row[f"c{i}"])
        small = [c for c in cols if estimates[(t, c)] < EXACT_BELOW * 1.2]
        if small:
            exact = tables[t].agg(*[F.count_distinct(F.col(quote(c))).alias(f"c{i}")
                                    for i, c in enumerate(small)]).first()
            for i, c in enumerate(small):
                if exact[f"c{i}"] < EXACT_BELOW or estimates[(t, c)] < EXACT_BELOW:
                    estimates[(t, c)] = int(exact[f"c{i}"])
    rows = [(r.table, r.column, estimates[(r.table, r.column)]) for r in rules]
    return spark.createDataFrame(rows, "table_name string, column_name string, approx_distinct bigint")


HOT_SHARE = 0.02
CANDIDATE_SUPPORT = 0.01


def hot_values(df: DataFrame, column: str) -> DataFrame:
    """``value, share`` of the values that hold at least 2% of a column's non-null rows.

    A frequent-items sketch over those rows proposes at most 1/support candidates
    and misses none that common; only the candidates are then counted exactly.
    """
    values = df.select(F.col(quote(column)).alias("v")).where(F.col("v").isNotNull())
    candidates = values.stat.freqItems(["v"], CANDIDATE_SUPPORT).select(
        F.explode("v_freqItems").alias("v"), F.lit(True).alias("common"))
    counts = values.join(F.broadcast(candidates), "v", "left").groupBy(F.when(F.col("common"), F.col("v")).alias("v")) \
        .agg(F.count(F.lit(1)).alias("n"))
    # One row per candidate and one for all other values.
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.select(F.col("v").cast("string").alias("value"), share.alias("share")).where(
        F.col("value").isNotNull() & (F.col("share") >= HOT_SHARE))


def hot_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values holding at least 2% of a shuffled column's non-null rows, with their share."""
    tables, rules = _rules_of_kind(spark, data_dir, (SHUFFLE, STABLE_SHUFFLE))
    columns = dict.fromkeys((r.table, r.column) for r in rules)
    return union_all([hot_values(tables[t], c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                                      "value", "share") for t, c in columns])


def masked_group_size_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per sales person on raw and masked data: the distribution of group sizes is unchanged."""
    masker, _ = database_masker(spark, data_dir, "masked_group_size_parity")
    orders = masker.tables["sales_order"].select("sales_person_id")
    lookup = masker.stable_shuffle("sales_order", "sales_person_id")
    known = lookup.pairs.select(F.col("fromvalue").alias("sales_person_id"))
    raw = orders.join(known, "sales_person_id", "left_semi")
    masked = apply_map(orders, "sales_person_id", lookup.pairs, unmatched="drop", small=lookup.small)

    def sizes(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy("sales_person_id").agg(F.count(F.lit(1)).alias("orders_per_person"))
                .groupBy("orders_per_person").agg(F.count(F.lit(1)).alias(name)))

    return (sizes(raw, "persons_raw").join(sizes(masked, "persons_masked"), "orders_per_person", "full_outer")
            .select("orders_per_person", F.coalesce("persons_raw", F.lit(0)).alias("persons_raw"),
                    F.coalesce("persons_masked", F.lit(0)).alias("persons_masked")))


QUASI_IDENTIFIERS = ("birth_date", "gender", "marital_status")


def masked_quasi_identifier_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees unique by birth date, gender and marital status, before and after masking."""
    masker, _ = database_masker(spark, data_dir, "masked_quasi_identifier_uniqueness")
    masked = masker.masked_frame("employee")
    cols = list(QUASI_IDENTIFIERS)
    both = (masker.tables["employee"].select(F.lit("raw").alias("side"), *cols)
            .unionByName(masked.select(F.lit("masked").alias("side"), *cols)))
    groups = both.groupBy("side", *cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("side") == "masked", F.col("n"))), F.lit(0)).cast("long").alias("rows"),
        F.count_if((F.col("side") == "raw") & (F.col("n") == 1)).cast("long").alias("unique_raw"),
        F.count_if((F.col("side") == "masked") & (F.col("n") == 1)).cast("long").alias("unique_masked"))


def referential_integrity_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable foreign key: masked child rows, and those still pointing at their own parent's masked key.

    Each table is masked once, keeping its original key columns beside the masked
    ones in an audit copy written to the run folder (apart from published output);
    every link is then measured from those copies.
    """
    masker, folder = database_masker(spark, data_dir, "referential_integrity_after_masking")
    kept = {(r.table, r.column) for r in masker.rules if r.kept}
    links = [x for x in masker.usable if x.child in kept and x.parent in kept]
    keys: dict[str, list[str]] = {}
    for link in links:
        for t, c in (link.child, link.parent):
            if c not in keys.setdefault(t, []):
                keys[t].append(c)
    masker.prepare(list(keys))

    def audit_copy(table: str) -> tuple[str, str]:
        path = f"{folder}/audit/{table}"
        masked = finish(masker.mask(table, carry=keys[table]), keep_carried=True)
        masked.select(*[F.col(quote(c)) for c in keys[table]],
                      *[F.col(quote(f"__src_{c}")) for c in keys[table]]).write.parquet(path)
        return table, path

    copies = dict(run_concurrently([lambda t=t: audit_copy(t) for t in keys]))
    frames = []
    for link in links:
        child = spark.read.parquet(copies[link.table]).select(
            F.col(quote(link.column)).alias("masked"), F.col(quote(f"__src_{link.column}")).alias("orig"))
        parent = spark.read.parquet(copies[link.parent_table]).select(
            F.col(quote(link.parent_column)).alias("p_masked"),
            F.col(quote(f"__src_{link.parent_column}")).alias("p_orig")).distinct()
        present = child.where(F.col("masked").isNotNull())
        preserved = present.join(parent, (F.col("orig") == F.col("p_orig"))
                                 & (F.col("masked") == F.col("p_masked")), "left_semi")
        counts = (present.select(F.lit(1).alias("c"), F.lit(0).alias("p"))
                  .unionByName(preserved.select(F.lit(0).alias("c"), F.lit(1).alias("p"))))
        frames.append(counts.agg(F.lit(link.link_no).alias("link_no"),
                                 F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("child_rows"),
                                 F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("preserved_rows")))
    return union_all(frames)

HOT_VALUE_SQL = """
WITH vals AS (
  SELECT 'employee' AS table_name, 'business_entity_id' AS column_name, CAST(business_entity_id AS VARCHAR) AS v FROM employee
  UNION ALL SELECT 'business_entity', 'business_entity_id', CAST(business_entity_id AS VARCHAR) FROM business_entity
  UNION ALL SELECT 'employee', 'marital_status', marital_status FROM employee
  UNION ALL SELECT 'employee', 'gender', gender FROM employee
  UNION ALL SELECT 'sales_person', 'business_entity_id', CAST(business_entity_id AS VARCHAR) FROM sales_person
  UNION ALL SELECT 'sales_person', 'commission_pct', CAST(commission_pct AS VARCHAR) FROM sales_person
  UNION ALL SELECT 'retail_store', 'business_entity_id', CAST(business_entity_id AS VARCHAR) FROM retail_store
  UNION ALL SELECT 'retail_store', 'sales_person_id', CAST(sales_person_id AS VARCHAR) FROM retail_store
  UNION ALL SELECT 'work_shift', 'shift_id', CAST(shift_id AS VARCHAR) FROM work_shift
  UNION ALL SELECT 'work_shift', 'name', name FROM work_shift
  UNION ALL SELECT 'employee_department_history', 'business_entity_id', CAST(business_entity_id AS VARCHAR) FROM employee_department_history
  UNION ALL SELECT 'employee_department_history', 'shift_id', CAST(shift_id AS VARCHAR) FROM employee_department_history
  UNION ALL SELECT 'special_offer', 'category', category FROM special_offer
  UNION ALL SELECT 'special_offer', 'min_qty', CAST(min_qty AS VARCHAR) FROM special_offer
  UNION ALL SELECT 'sales_order', 'sales_order_id', CAST(sales_order_id AS VARCHAR) FROM sales_order
  UNION ALL SELECT 'sales_order', 'customer_store_id', CAST(customer_store_id AS VARCHAR) FROM sales_order
  UNION ALL SELECT 'sales_order', 'sales_person_id', CAST(sales_person_id AS VARCHAR) FROM sales_order
), counts AS (
  SELECT table_name, column_name, v, count(*) AS n,
         sum(count(*)) OVER (PARTITION BY table_name, column_name) AS total
  FROM vals WHERE v IS NOT NULL GROUP BY table_name, column_name, v
)
SELECT table_name, column_name, v AS value, n / total AS share FROM counts WHERE n / total >= 0.02
"""

POLICY_COVERAGE_SQL = """
WITH cols AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_name IN ('business_entity', 'employee', 'sales_person', 'retail_store',
                       'employee_department_history', 'work_shift', 'special_offer', 'sales_order')
), rules AS (
  SELECT policy_name, table_name, column_name, count(*) AS n FROM mask_rules
  WHERE table_name IN ('business_entity', 'employee', 'sales_person', 'retail_store',
                       'employee_department_history', 'work_shift', 'special_offer', 'sales_order')
  GROUP BY ALL
), named AS (SELECT DISTINCT policy_name, table_name FROM rules),
everything AS (
  SELECT n.policy_name, c.table_name, c.column_name FROM named n JOIN cols c USING (table_name)
  UNION SELECT policy_name, table_name, column_name FROM rules
)
SELECT a.policy_name, a.table_name, a.column_name,
       CASE WHEN c.column_name IS NULL THEN 'no_such_column'
            WHEN coalesce(r.n, 0) = 0 THEN 'unlisted'
            WHEN r.n = 1 THEN 'covered' ELSE 'duplicate' END AS status,
       CAST(coalesce(r.n, 0) AS BIGINT) AS rules
FROM everything a
LEFT JOIN rules r USING (policy_name, table_name, column_name)
LEFT JOIN cols c USING (table_name, column_name)
"""


def masked_value_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published column of policy ``standard``: rows whose non-null original survives masking.

    Kept columns retain everything by design; for every other rule a retained
    value is a leak worth knowing about (a shuffle's fixed point, a pseudonym that
    happens to equal its input, a default equal to the stored value). Each table
    is masked once, carrying its original columns beside the masked ones, and one
    aggregation counts, per column, rows whose original is not NULL and whose
    masked value equals it.
    """
    masker, _ = database_masker(spark, data_dir, "masked_value_retention_report")
    tables = [t for t in masker.policy_tables() if t in masker.tables]
    masker.prepare(tables)
    frames = []
    for t in tables:
        kept = [r for r in masker.rules_of(t) if r.kept]
        if not kept:
            continue
        m = masker.mask(t, carry=[r.column for r in kept])
        out = finish(m, keep_carried=True)
        same = [F.count_if(F.col(quote(f"__src_{r.column}")).isNotNull()
                           & (F.col(quote(r.column))
                              == F.col(quote(f"__src_{r.column}")).cast(out.schema[r.column].dataType))).alias(f"s{i}")
                for i, r in enumerate(kept)]
        counts = out.agg(F.count(F.lit(1)).alias("rows"), *same)
        pairs = F.array(*[F.struct(F.lit(r.column).alias("column_name"),
                                   F.lit(r.anonymization).alias("anonymization"),
                                   F.col(f"s{i}").alias("retained_rows")) for i, r in enumerate(kept)])
        frames.append(counts.select(F.lit(t).alias("table_name"), "rows", F.inline(pairs))
                      .select("table_name", "column_name", "anonymization", "rows",
                              F.col("retained_rows").cast("long")))
    return union_all(frames)


def linkable_values(rows: DataFrame, known: Sequence[str], hidden: Sequence[str]) -> DataFrame:
    """Per column of ``hidden``: distinct values, and how many of them matching on ``known`` reveals.

    A value is exposed if some combination of ``known`` values, NULLs included, has
    rows with this one value only: whoever holds the originals finds the
    combination in the masked copy and reads off the replacement.
    """
    rows = rows.select(*(F.col(quote(c)).alias(f"known{i}") for i, c in enumerate(known)),
                       *(F.col(quote(c)).alias(f"hidden{i}") for i, c in enumerate(hidden)))

    def by_column(df: DataFrame, value) -> DataFrame:
        return df.select(F.inline(F.array(*(F.struct(
            F.lit(c).alias("column_name"), store_text(value(f"hidden{i}"), rows.schema[f"hidden{i}"].dataType)
            .alias("value")) for i, c in enumerate(hidden)))))

    ranges = rows.groupBy(*(f"known{i}" for i in range(len(known)))).agg(
        *(F.struct(F.min(f"hidden{i}").alias("low"), F.max(f"hidden{i}").alias("high")).alias(f"hidden{i}")
          for i in range(len(hidden))))
    exposed = by_column(ranges, lambda h: F.when(F.col(f"{h}.low") == F.col(f"{h}.high"), F.col(f"{h}.low"))) \
        .where(F.col("value").isNotNull()).distinct().withColumn("exposed", F.lit(True))
    # A NULL for each column keeps columns without values in the report.
    empty = rows.sparkSession.createDataFrame([(c, None) for c in hidden], "column_name string, value string")
    counts = by_column(rows, F.col).union(empty).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(exposed, ["column_name", "value"], "left").groupBy("column_name").agg(
        F.count("value").alias("distinct_values"), F.count("exposed").alias("exposed_values"),
        F.coalesce(F.sum(F.when(F.col("exposed"), F.col("n"))), F.lit(0)).alias("exposed_rows"))


def linkable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked values that holders of the originals can recover by matching rows on the columns left unchanged."""
    masker, _ = database_masker(spark, data_dir, "linkable_value_report")
    mapped = (PSEUDONYM, PSEUDONYM_PER_TABLE, SHUFFLE, STABLE_SHUFFLE)
    hidden = {t: [r.column for r in masker.rules_of(t) if r.anonymization in mapped] for t in masker.policy_tables()}
    hidden = {t: columns for t, columns in hidden.items() if columns and t in masker.tables}
    masker.prepare(list(hidden))
    frames = []
    for t, columns in hidden.items():
        known = [r.column for r in masker.rules_of(t) if r.anonymization == KEEP]
        published = finish(masker.mask(t, carry=known + columns), keep_carried=True)
        originals = published.select(*(F.col(quote(f"__src_{c}")).alias(c) for c in known + columns))
        frames.append(linkable_values(originals, known, columns).select(F.lit(t).alias("table_name"), "*"))
    return union_all(frames)
