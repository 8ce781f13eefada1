"""Jobs over the test database, checked against expected-result SQL or against the laws they promise."""

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pallium.jobs import columns, maps, reports, star, views


def duck(sf_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


CASES = [
    (star.masked_segment_revenue, star.SEGMENT_REVENUE_SQL),
    (star.masked_star_join_parity, star.STAR_JOIN_COUNTS_SQL),
    (star.mask_fk_chain_root, star.CHAIN_JOIN_COUNTS_SQL),
    (columns.mask_keep, columns.MASK_KEEP_SQL),
    (columns.mask_omit, columns.MASK_OMIT_SQL),
    (columns.mask_set_null, columns.MASK_SET_NULL_SQL),
    (columns.mask_default_configured, columns.MASK_DEFAULT_CONFIGURED_SQL),
    (columns.policy_column_projection, columns.POLICY_COLUMN_PROJECTION_SQL),
    (views.quarantine_unmatched_rows, views.QUARANTINE_SQL),
    (views.publish_masked_copies, views.PUBLISHED_ROW_COUNTS_SQL),
    (views.masking_left_out_report, views.LEFT_OUT_SQL),
    (views.masked_not_null_violations, views.NOT_NULL_VIOLATIONS_SQL),
    (reports.mask_rules_summary, reports.MASK_RULES_SUMMARY_SQL),
    (reports.validate_fk_links, reports.VALIDATE_FK_LINKS_SQL),
    (reports.fk_orphan_profile, reports.FK_ORPHAN_PROFILE_SQL),
    (reports.frequency_leak_report, reports.FREQUENCY_LEAK_SQL),
    (reports.hot_value_report, reports.HOT_VALUE_SQL),
    (reports.policy_coverage_report, reports.POLICY_COVERAGE_SQL),
    (reports.masked_group_size_parity, reports.GROUP_SIZE_PARITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert rows(job(spark, sf001).collect()) == rows(duck(sf001).sql(sql).fetchall())


@pytest.mark.parametrize("job,sql", CASES[:3] + CASES[8:12], ids=[c[0].__name__ for c in CASES[:3] + CASES[8:12]])
def test_matches_expected_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder beside the scale folders")
    assert rows(job(spark, odd).collect()) == rows(duck(odd).sql(sql).fetchall())


def test_segment_revenue_expected_value(spark, sf001):
    got = {r.c_mktsegment: (r.orders, r.revenue) for r in star.masked_segment_revenue(spark, sf001).collect()}
    assert got["AUTOMOBILE"] == (2932, decimal.Decimal("724777294.48"))


def test_employee_view_laws(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/employee.parquet")
    out = views.mask_employee_view(spark, sf001)
    assert out.columns == ["business_entity_id", "organization_node", "organization_level", "birth_date",
                           "marital_status", "gender", "salaried_flag", "vacation_hours", "sick_leave_hours",
                           "current_flag", "rowguid", "modified_date"]
    got = out.collect()
    assert len(got) == raw.count()
    assert len({r.business_entity_id for r in got}) == len(got)
    assert all(r.organization_level is None for r in got)
    assert all(dt.date(2000, 1, 1) <= r.birth_date <= dt.date(2019, 12, 31) for r in got)
    assert all(0 <= r.vacation_hours < 10000 for r in got)
    assert len({r.modified_date for r in got}) == 1
    assert all(len(r.rowguid) == 36 and r.rowguid[14] == "4" for r in got)
    raw_rows = raw.collect()
    for column in ("marital_status", "gender"):
        raw_counts = sorted(__import__("collections").Counter(getattr(r, column) for r in raw_rows if getattr(r, column) is not None).values())
        out_counts = sorted(__import__("collections").Counter(getattr(r, column) for r in got if getattr(r, column) is not None).values())
        assert raw_counts == out_counts
        assert sum(getattr(r, column) is None for r in raw_rows) == sum(getattr(r, column) is None for r in got)


def test_department_history_joins_masked_shift(spark, sf001):
    out = reports.referential_integrity_after_masking(spark, sf001)
    got = {r.link_no: (r.child_rows, r.preserved_rows) for r in out.collect()}
    assert got[1][0] == got[1][1] and got[6][0] == got[6][1]


def test_stable_maps_laws(spark, sf001):
    audit = {r.map_name: r for r in maps.map_uniqueness_check(spark, sf001).collect()}
    assert sum(n.startswith("perm:") for n in audit) == 7
    assert sum(n.startswith("global:") for n in audit) == 4
    assert sum(n.startswith("scoped:") for n in audit) == 4
    for name, r in audit.items():
        assert r.pairs == r.distinct_from
        if name.startswith("perm:"):
            assert r.is_permutation and r.distinct_to == r.pairs
    orders = spark.read.parquet(f"{sf001}/sales_order.parquet")
    assert audit["perm:sales_order.sales_order_id"].pairs == orders.select("sales_order_id").distinct().count()


def test_extend_global_keeps_first_batch(spark, sf001):
    out = maps.map_extend_global(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/sales_order.parquet")
    assert out.count() == orders.select("order_date").distinct().count()
    assert out.groupBy("fromvalue").count().where("count > 1").count() == 0
    first = orders.where(F.col("extracted_at") < F.to_timestamp_ntz(F.lit("2022-01-01 00:00:00")))
    batch1 = out.where("batch = 1").select("fromvalue").distinct().count()
    assert batch1 == first.select("order_date").distinct().count()


def test_grown_shuffles_permute_each_batch(spark, sf001):
    pairs = maps.grow_stored_shuffles(spark, sf001).collect()
    sides = {}
    for r in pairs:
        old, new = sides.setdefault((r.map_name, r.batch), ([], []))
        old.append(r.fromvalue)
        new.append(r.tovalue)
    assert {batch for _, batch in sides} == {1, 2}
    assert all(sorted(old) == sorted(new) and len(set(old)) == len(old) for old, new in sides.values())
    orders = spark.read.parquet(f"{sf001}/sales_order.parquet")
    assert sum(r.map_name == "perm:sales_order.sales_order_id" for r in pairs) == \
        orders.select("sales_order_id").distinct().count()


def test_rotation_changes_pairs_not_domains(spark, sf001):
    got = {r.map_name: r for r in maps.rotate_masking_key(spark, sf001).collect()}
    assert len(got) == 15 and all(r.same_from for r in got.values())
    assert got["perm:sales_order.sales_order_id"].changed_pairs > 0


def test_fixed_points_bounded(spark, sf001):
    for r in maps.permutation_fixed_points(spark, sf001).collect():
        assert 0 <= r.fixed_points <= min(12, r.domain_size)


def test_domain_estimates_within_tolerance(spark, sf001):
    est = {(r.table_name, r.column_name): r.approx_distinct
           for r in reports.domain_size_estimate(spark, sf001).collect()}
    for (t, c), e in est.items():
        exact = spark.read.parquet(f"{sf001}/{t}.parquet").select(c).where(F.col(c).isNotNull()).distinct().count()
        assert e == exact if exact < 1000 else abs(e - exact) <= 0.05 * exact


def test_validation_of_policies_and_links(spark, sf001):
    problems = {(r.policy_name, r.rule_no, r.problem) for r in reports.validate_mask_rules(spark, sf001).collect()}
    assert not any(p == "standard" for p, _, _ in problems)
    assert ("legacy", 4, "null_on_not_null") in problems
    status = {r.link_no: r.status for r in reports.validate_fk_links(spark, sf001).collect()}
    assert status[11] == "composite" and status[12] == "repeated" and status[7] == "unknown_table"
    roots = {(r.table_name, r.column_name): (r.root_table, r.hops)
             for r in reports.resolve_fk_roots(spark, sf001).collect()}
    assert roots[("sales_order", "sales_person_id")] == ("business_entity", 3)


def test_fresh_shuffles_keep_each_columns_multiset(spark, sf001):
    from collections import Counter
    offers = spark.read.parquet(f"{sf001}/special_offer.parquet").collect()
    masked = views.mask_special_offer_view(spark, sf001).collect()
    for column in ("category", "min_qty"):
        assert Counter(getattr(r, column) for r in masked) == Counter(getattr(r, column) for r in offers)
    people = spark.read.parquet(f"{sf001}/sales_person.parquet").collect()
    masked_people = views.mask_sales_person_view(spark, sf001).collect()
    assert Counter(r.commission_pct for r in masked_people) == Counter(r.commission_pct for r in people)
    shifts = spark.read.parquet(f"{sf001}/work_shift.parquet").collect()
    assert Counter(r.name for r in views.mask_work_shift_view(spark, sf001).collect()) == \
        Counter(r.name for r in shifts)


def test_value_retention_report(spark, sf001):
    got = {(r.table_name, r.column_name): r for r in reports.masked_value_retention_report(spark, sf001).collect()}
    orders = spark.read.parquet(f"{sf001}/sales_order.parquet")
    kept = views.mask_sales_order_view(spark, sf001).count()
    assert got[("sales_order", "status")].retained_rows == kept
    assert got[("sales_order", "comment")].retained_rows == orders.where("comment = 'masked'").count()
    assert got[("sales_order", "account_number")].retained_rows == 0
    assert all(0 <= r.retained_rows <= r.rows for r in got.values())


def test_hot_values_of_a_sparse_column(spark):
    df = spark.range(100000).selectExpr("CASE WHEN id < 40 THEN id % 20 WHEN id < 1000 THEN id END AS v",
                                        "CASE WHEN id < 50 THEN 'a' WHEN id < 1000 THEN string(id) END AS w",
                                        "int(NULL) AS none")
    assert reports.hot_values(df, "v").collect() == []
    assert [(r.value, r.share) for r in reports.hot_values(df, "w").collect()] == [("a", 0.05)]
    assert reports.hot_values(df, "none").collect() == []


def test_linkable_values(spark):
    df = spark.createDataFrame([(1, "x", 7, None), (1, "y", 7, None), (None, "x", 8, None), (None, None, 9, None)],
                               "k int, a string, b int, c date")
    got = {tuple(r) for r in reports.linkable_values(df, ["k"], ["a", "b", "c"]).collect()}
    assert got == {("a", 2, 1, 2), ("b", 3, 1, 2), ("c", 0, 0, 0)}
    assert {tuple(r) for r in reports.linkable_values(df.where("k = 1"), [], ["a", "b"]).collect()} == {
        ("a", 2, 0, 0), ("b", 1, 1, 2)}
    assert [tuple(r) for r in reports.linkable_values(df.limit(0), ["k"], ["a"]).collect()] == [("a", 0, 0, 0)]


def test_linkable_report_of_published_orders(spark, sf0001):
    got = {(r.table_name, r.column_name): r for r in reports.linkable_value_report(spark, sf0001).collect()}
    orders = spark.read.parquet(f"{sf0001}/sales_order.parquet")
    r = got[("sales_order", "sales_order_id")]
    assert 0 < r.exposed_values <= r.distinct_values <= orders.select("sales_order_id").distinct().count()
    assert all(r.exposed_values <= min(r.exposed_rows, r.distinct_values) for r in got.values())
