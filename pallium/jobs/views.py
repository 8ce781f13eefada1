"""Publishing masked copies of the operational database.

Each ``mask_<table>_view`` job masks one table under policy ``standard`` with
the foreign keys of ``fk_links`` followed one hop, writes the masked copy to the
run's output folder (the stored maps go to a separate map store) and returns the
written copy. Rows whose non-null shuffled key is missing from its parent's key
map are left out and counted. The database-wide jobs publish every table,
report NULLs left in NOT NULL columns, and set aside unmatched rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.jobs.common import database_masker
from pallium.operators.masking import not_null_violations, unmatched_rows
from pallium.plans.database import PublishResult

# Rows left out of each masked table: a non-null key absent from its parent column.
QUARANTINE_SQL = """
SELECT o.sales_order_id, o.revision_number,
       CASE WHEN s.business_entity_id IS NULL AND o.customer_store_id IS NOT NULL
                 AND p.business_entity_id IS NULL AND o.sales_person_id IS NOT NULL THEN 'both'
            WHEN s.business_entity_id IS NULL AND o.customer_store_id IS NOT NULL THEN 'customer_store_id'
            ELSE 'sales_person_id' END AS reason
FROM sales_order o
LEFT JOIN retail_store s ON o.customer_store_id = s.business_entity_id
LEFT JOIN sales_person p ON o.sales_person_id = p.business_entity_id
WHERE (o.customer_store_id IS NOT NULL AND s.business_entity_id IS NULL)
   OR (o.sales_person_id IS NOT NULL AND p.business_entity_id IS NULL)
"""

PUBLISHED_ROW_COUNTS_SQL = """
WITH kept AS (
  SELECT 'business_entity_masked' AS table_name, count(*) AS row_count,
         'business_entity_id,rowguid,modified_date' AS columns FROM business_entity
  UNION ALL
  SELECT 'employee_masked', count(*),
         'business_entity_id,organization_node,organization_level,birth_date,marital_status,gender,salaried_flag,vacation_hours,sick_leave_hours,current_flag,rowguid,modified_date'
  FROM employee e WHERE e.business_entity_id IN (SELECT business_entity_id FROM business_entity)
  UNION ALL
  SELECT 'sales_person_masked', count(*),
         'business_entity_id,territory_id,sales_quota,bonus,commission_pct,sales_ytd,modified_date'
  FROM sales_person p WHERE p.business_entity_id IN (SELECT business_entity_id FROM employee)
  UNION ALL
  SELECT 'retail_store_masked', count(*),
         'business_entity_id,name,sales_person_id,rowguid,modified_date'
  FROM retail_store s
  WHERE s.business_entity_id IN (SELECT business_entity_id FROM business_entity)
    AND (s.sales_person_id IS NULL OR s.sales_person_id IN (SELECT business_entity_id FROM sales_person))
  UNION ALL
  SELECT 'work_shift_masked', count(*), 'shift_id,name,start_time,end_time' FROM work_shift
  UNION ALL
  SELECT 'employee_department_history_masked', count(*),
         'business_entity_id,department_id,shift_id,start_date,end_date'
  FROM employee_department_history h
  WHERE h.business_entity_id IN (SELECT business_entity_id FROM employee)
    AND h.shift_id IN (SELECT shift_id FROM work_shift)
  UNION ALL
  SELECT 'special_offer_masked', count(*),
         'special_offer_id,discount_pct,category,start_date,min_qty,max_qty' FROM special_offer
  UNION ALL
  SELECT 'sales_order_masked', count(*),
         'sales_order_id,revision_number,order_date,ship_date,status,online_order_flag,customer_store_id,sales_person_id,special_offer_id,account_number,credit_card_approval_code,sub_total,tax_amt,freight,total_due,comment,rowguid,modified_date'
  FROM sales_order o
  WHERE (o.customer_store_id IS NULL OR o.customer_store_id IN (SELECT business_entity_id FROM retail_store))
    AND (o.sales_person_id IS NULL OR o.sales_person_id IN (SELECT business_entity_id FROM sales_person))
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, columns FROM kept
"""

LEFT_OUT_SQL = """
WITH kept AS (
  SELECT 'business_entity' AS table_name, count(*) AS input_rows, count(*) AS published_rows
  FROM business_entity
  UNION ALL
  SELECT 'employee', count(*),
         count(*) FILTER (WHERE business_entity_id IN (SELECT business_entity_id FROM business_entity))
  FROM employee
  UNION ALL
  SELECT 'sales_person', count(*),
         count(*) FILTER (WHERE business_entity_id IN (SELECT business_entity_id FROM employee))
  FROM sales_person
  UNION ALL
  SELECT 'retail_store', count(*),
         count(*) FILTER (WHERE business_entity_id IN (SELECT business_entity_id FROM business_entity)
                          AND (sales_person_id IS NULL
                               OR sales_person_id IN (SELECT business_entity_id FROM sales_person)))
  FROM retail_store
  UNION ALL
  SELECT 'work_shift', count(*), count(*) FROM work_shift
  UNION ALL
  SELECT 'employee_department_history', count(*),
         count(*) FILTER (WHERE business_entity_id IN (SELECT business_entity_id FROM employee)
                          AND shift_id IN (SELECT shift_id FROM work_shift))
  FROM employee_department_history
  UNION ALL
  SELECT 'special_offer', count(*), count(*) FROM special_offer
  UNION ALL
  SELECT 'sales_order', count(*),
         count(*) FILTER (WHERE (customer_store_id IS NULL
                                 OR customer_store_id IN (SELECT business_entity_id FROM retail_store))
                          AND (sales_person_id IS NULL
                               OR sales_person_id IN (SELECT business_entity_id FROM sales_person)))
  FROM sales_order
)
SELECT table_name, input_rows, published_rows, input_rows - published_rows AS left_out_rows FROM kept
"""

# NULLs left in NOT NULL columns of policy standard: random and default columns have
# none; every other kept column keeps the NULLs of the rows that are published.
NOT_NULL_VIOLATIONS_SQL = """
WITH
  k_business_entity AS (SELECT * FROM business_entity),
  k_employee AS (SELECT * FROM employee WHERE business_entity_id IN (SELECT business_entity_id FROM business_entity)),
  k_sales_person AS (SELECT * FROM sales_person WHERE business_entity_id IN (SELECT business_entity_id FROM employee)),
  k_retail_store AS (SELECT * FROM retail_store WHERE business_entity_id IN (SELECT business_entity_id FROM business_entity) AND (sales_person_id IS NULL OR sales_person_id IN (SELECT business_entity_id FROM sales_person))),
  k_work_shift AS (SELECT * FROM work_shift),
  k_employee_department_history AS (SELECT * FROM employee_department_history WHERE business_entity_id IN (SELECT business_entity_id FROM employee) AND shift_id IN (SELECT shift_id FROM work_shift)),
  k_special_offer AS (SELECT * FROM special_offer),
  k_sales_order AS (SELECT * FROM sales_order WHERE (customer_store_id IS NULL OR customer_store_id IN (SELECT business_entity_id FROM retail_store)) AND (sales_person_id IS NULL OR sales_person_id IN (SELECT business_entity_id FROM sales_person)))
SELECT 'business_entity', 'business_entity_id', count(*) FILTER (WHERE business_entity_id IS NULL) FROM k_business_entity
UNION ALL
SELECT 'business_entity' AS table_name, 'rowguid' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'business_entity', 'modified_date', count(*) FILTER (WHERE modified_date IS NULL) FROM k_business_entity
UNION ALL
SELECT 'employee', 'business_entity_id', count(*) FILTER (WHERE business_entity_id IS NULL) FROM k_employee
UNION ALL
SELECT 'employee' AS table_name, 'birth_date' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'employee', 'marital_status', count(*) FILTER (WHERE marital_status IS NULL) FROM k_employee
UNION ALL
SELECT 'employee', 'gender', count(*) FILTER (WHERE gender IS NULL) FROM k_employee
UNION ALL
SELECT 'employee', 'salaried_flag', count(*) FILTER (WHERE salaried_flag IS NULL) FROM k_employee
UNION ALL
SELECT 'employee' AS table_name, 'vacation_hours' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'employee', 'sick_leave_hours', count(*) FILTER (WHERE sick_leave_hours IS NULL) FROM k_employee
UNION ALL
SELECT 'employee' AS table_name, 'current_flag' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'employee' AS table_name, 'rowguid' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'employee' AS table_name, 'modified_date' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'sales_person', 'business_entity_id', count(*) FILTER (WHERE business_entity_id IS NULL) FROM k_sales_person
UNION ALL
SELECT 'sales_person', 'bonus', count(*) FILTER (WHERE bonus IS NULL) FROM k_sales_person
UNION ALL
SELECT 'sales_person', 'commission_pct', count(*) FILTER (WHERE commission_pct IS NULL) FROM k_sales_person
UNION ALL
SELECT 'sales_person' AS table_name, 'sales_ytd' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'sales_person', 'modified_date', count(*) FILTER (WHERE modified_date IS NULL) FROM k_sales_person
UNION ALL
SELECT 'retail_store', 'business_entity_id', count(*) FILTER (WHERE business_entity_id IS NULL) FROM k_retail_store
UNION ALL
SELECT 'retail_store' AS table_name, 'name' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'retail_store' AS table_name, 'rowguid' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'retail_store', 'modified_date', count(*) FILTER (WHERE modified_date IS NULL) FROM k_retail_store
UNION ALL
SELECT 'work_shift', 'shift_id', count(*) FILTER (WHERE shift_id IS NULL) FROM k_work_shift
UNION ALL
SELECT 'work_shift', 'name', count(*) FILTER (WHERE name IS NULL) FROM k_work_shift
UNION ALL
SELECT 'work_shift', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM k_work_shift
UNION ALL
SELECT 'work_shift' AS table_name, 'end_time' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'employee_department_history', 'business_entity_id', count(*) FILTER (WHERE business_entity_id IS NULL) FROM k_employee_department_history
UNION ALL
SELECT 'employee_department_history', 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM k_employee_department_history
UNION ALL
SELECT 'employee_department_history', 'shift_id', count(*) FILTER (WHERE shift_id IS NULL) FROM k_employee_department_history
UNION ALL
SELECT 'employee_department_history', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM k_employee_department_history
UNION ALL
SELECT 'special_offer' AS table_name, 'special_offer_id' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'special_offer', 'discount_pct', count(*) FILTER (WHERE discount_pct IS NULL) FROM k_special_offer
UNION ALL
SELECT 'special_offer', 'category', count(*) FILTER (WHERE category IS NULL) FROM k_special_offer
UNION ALL
SELECT 'special_offer', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM k_special_offer
UNION ALL
SELECT 'special_offer', 'min_qty', count(*) FILTER (WHERE min_qty IS NULL) FROM k_special_offer
UNION ALL
SELECT 'sales_order', 'sales_order_id', count(*) FILTER (WHERE sales_order_id IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order', 'revision_number', count(*) FILTER (WHERE revision_number IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order', 'status', count(*) FILTER (WHERE status IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order', 'online_order_flag', count(*) FILTER (WHERE online_order_flag IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order', 'special_offer_id', count(*) FILTER (WHERE special_offer_id IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order', 'account_number', count(*) FILTER (WHERE account_number IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order', 'sub_total', count(*) FILTER (WHERE sub_total IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order', 'tax_amt', count(*) FILTER (WHERE tax_amt IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order', 'freight', count(*) FILTER (WHERE freight IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order', 'total_due', count(*) FILTER (WHERE total_due IS NULL) FROM k_sales_order
UNION ALL
SELECT 'sales_order' AS table_name, 'rowguid' AS column_name, CAST(0 AS BIGINT) AS null_count
UNION ALL
SELECT 'sales_order', 'modified_date', count(*) FILTER (WHERE modified_date IS NULL) FROM k_sales_order
"""


def publish_view(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Mask and write one table under policy ``standard``; return the written copy."""
    masker, folder = database_masker(spark, data_dir, f"mask_{table}_view")
    result = masker.publish(table, f"{folder}/out")
    if result is None:
        raise ValueError(f"policy standard omits every column of {table}")
    return spark.read.parquet(result.path)


def mask_business_entity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """business_entity with its key shuffled by the map employee's key shares."""
    return publish_view(spark, data_dir, "business_entity")


def mask_employee_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """employee, one row per employee whose key is a business entity, columns in rule order."""
    return publish_view(spark, data_dir, "employee")


def mask_sales_person_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """sales_person with keys shuffled by the employee key map."""
    return publish_view(spark, data_dir, "sales_person")


def mask_retail_store_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """retail_store, the last table of the policy, published like every other."""
    return publish_view(spark, data_dir, "retail_store")


def mask_work_shift_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """work_shift with shift ids shuffled by the map history's shift ids share."""
    return publish_view(spark, data_dir, "work_shift")


def mask_department_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """employee_department_history, still joining masked work_shift and employees."""
    return publish_view(spark, data_dir, "employee_department_history")


def mask_special_offer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """special_offer, one row per offer."""
    return publish_view(spark, data_dir, "special_offer")


def mask_sales_order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order extract with keys shuffled through their parents' key maps."""
    return publish_view(spark, data_dir, "sales_order")


def manifest(spark: SparkSession, results: list[PublishResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.name, r.row_count, ",".join(r.columns), r.left_out, r.path) for r in results],
        "table_name string, row_count bigint, columns string, left_out bigint, path string")


def publish_masked_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write masked copies of every table policy ``standard`` keeps; return the manifest."""
    masker, folder = database_masker(spark, data_dir, "publish_masked_copies")
    return manifest(spark, masker.publish_all(f"{folder}/out")).select("table_name", "row_count", "columns")


def mask_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the whole database: build the shared maps once, then publish every table.

    Returns one row per published table with its row count, columns, rows left
    out for unmatched keys and the folder it was written to.
    """
    masker, folder = database_masker(spark, data_dir, "mask_database")
    masker.build_maps()
    return manifest(spark, masker.publish_all(f"{folder}/out"))


def masked_not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs left in masked output columns that policy ``standard`` declares NOT NULL."""
    masker, _ = database_masker(spark, data_dir, "masked_not_null_violations")
    frames = []
    for t in masker.policy_tables():
        out = masker.masked_frame(t)
        if out is not None:
            frames.append(not_null_violations(out, t, masker.rules_of(t)))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def quarantine_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose store or sales-person key has no entry in the parent's map.

    Written apart from the masked output, holding only the original order id,
    revision and the reason.
    """
    masker, folder = database_masker(spark, data_dir, "quarantine_unmatched_rows")
    masked = masker.mask("sales_order", carry=["sales_order_id", "revision_number"])
    path = f"{folder}/quarantine/sales_order"
    unmatched_rows(masked, ["sales_order_id", "revision_number"]).write.parquet(path)
    return spark.read.parquet(path)



def masking_left_out_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each table would lose to unmatched keys under policy ``standard``, without writing.

    A dry run of the masking joins: per table, the input rows, the rows that would
    be published, and those left out because a non-null shuffled key is missing
    from its parent's key map. Operators run it before publishing and alert when
    the left-out count grows.
    """
    masker, _ = database_masker(spark, data_dir, "masking_left_out_report")
    tables = [t for t in masker.policy_tables() if t in masker.tables]
    masker.prepare(tables)
    frames = []
    for t in tables:
        m = masker.mask(t)
        if m is None:
            continue
        flag = F.col("__pallium_orphan") if m.left_out is not None else F.lit(False)
        frames.append(m.frame.agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("input_rows"),
            F.count_if(~flag).alias("published_rows"), F.count_if(flag).alias("left_out_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
