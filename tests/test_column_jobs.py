"""What each rule type promises, row by row, on the small database."""

import pytest
from pyspark.sql import functions as F

from pallium.jobs import columns, maps

SECOND = "between timestamp_ntz'2000-01-01' and timestamp_ntz'2019-12-31 23:59:59'"

ROW_LAWS = [
    (columns.mask_random, "employee", "vacation_hours between 0 and 9999 and current_flag is not null "
     f"and cast(birth_date as timestamp_ntz) {SECOND} and length(organization_node) > 0"),
    (columns.replace_integer, "sales_order", "status between 0 and 254 and revision_number between 0 and 9999 "
     "and special_offer_id between 0 and 999999999 and customer_store_id between 0 and 9999999999999"),
    (columns.replace_decimal, "special_offer", "discount_pct >= 0 and discount_pct < 1 and min_qty >= 0 and max_qty >= 0"),
    (columns.replace_money, "sales_person", "sales_ytd between 0 and 1e11 and sales_quota between 0 and 1e11 "
     "and commission_pct >= 0 and commission_pct < 1e5"),
    (columns.replace_float, "employee", "vacation_hours >= 0 and vacation_hours < 1e9 and sick_leave_hours between 0 and 1e12"),
    (columns.replace_datetime, "employee", f"cast(birth_date as timestamp_ntz) {SECOND} and modified_date {SECOND} "
     "and hire_date rlike '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'"),
    (columns.replace_boolean, "employee", "salaried_flag is not null and current_flag is not null"),
    (columns.replace_uuid, "business_entity",
     "rowguid rlike '^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$'"),
]


@pytest.mark.parametrize("job, table, law", ROW_LAWS, ids=[job.__name__ for job, _, _ in ROW_LAWS])
def test_every_row_is_replaced_in_range(spark, sf0001, job, table, law):
    found = job(spark, sf0001).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.expr(law)).alias("right")).first()
    assert found.rows == found.right == spark.read.parquet(f"{sf0001}/{table}.parquet").count()


@pytest.mark.parametrize("job", [columns.mask_stable_shuffle_own, maps.map_permutation, maps.map_store_roundtrip],
                         ids=lambda job: job.__name__)
def test_shuffles_pair_a_domain_with_itself(spark, sf0001, job):
    pairs = [tuple(r) for r in job(spark, sf0001).select("fromvalue", "tovalue").collect()]
    assert pairs and len(pairs) == len(dict(pairs)) and {a for a, _ in pairs} == {b for _, b in pairs}


def test_pseudonyms_are_shared_within_their_scope(spark, sf0001):
    shared = columns.mask_pseudonym_global(spark, sf0001)
    assert shared.groupBy("fromvalue").agg(F.count_distinct("tovalue").alias("n")).where("n > 1").count() == 0
    assert shared.where(f"not (tovalue {SECOND})").count() == 0
    scoped = columns.mask_pseudonym_scoped(spark, sf0001)
    assert scoped.count() == scoped.select("fromvalue").distinct().count() == scoped.where(
        "tovalue rlike '^[a-zA-Z0-9,.!?:;-]{15}$'").count()


def test_foreign_keys_become_keys_of_the_parent(spark, sf0001):
    people = {r[0] for r in spark.read.parquet(f"{sf0001}/sales_person.parquet").select("business_entity_id").collect()}
    pairs = columns.mask_stable_shuffle_fk(spark, sf0001).collect()
    assert {r.tovalue for r in pairs} <= people and len({(r.fromvalue, r.tovalue) for r in pairs}) == len({r.fromvalue for r in pairs})
    entities = spark.read.parquet(f"{sf0001}/business_entity.parquet").select(F.col("business_entity_id").alias("masked_id"))
    stores = columns.mask_shuffle_fk(spark, sf0001)
    assert stores.join(entities, "masked_id", "left_anti").count() == 0
    assert stores.select("masked_id").distinct().count() == stores.count()
