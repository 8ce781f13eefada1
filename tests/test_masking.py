import datetime as dt

import pytest
from pyspark.sql import functions as F

from pallium.config import MaskSettings
from pallium.operators.masking import MissingDefault, finish, mask_table, not_null_violations
from pallium.plans.database import DatabaseMasker
from pallium.plans.validate import PolicyRefused
from pallium.sources.links import CyclicLinks, ForeignKey
from pallium.sources.map_store import MapStore
from pallium.sources.policy import (DEFAULT, KEEP, OMIT, PSEUDONYM, PSEUDONYM_PER_TABLE, RANDOM,
                                    SET_NULL, SHUFFLE, STABLE_SHUFFLE, numbered, rule)

SETTINGS = MaskSettings(key="k", run_id="r", clock=dt.datetime(2024, 5, 6, 7, 8, 9))


@pytest.fixture()
def people(spark):
    # Made-up rows for the test, with a NULL, repeats and odd column names.
    return spark.createDataFrame(
        [(1, "a", "x", 5, 10), (2, "a", None, 6, 10), (3, "b", "y", None, 11), (3, "b", "y", None, 11)],
        "id long, `Group` string, `a.b` string, fromvalue int, n long")


def masker(spark, tables, rules, links=(), store_dir=None, **kw):
    import tempfile
    store = MapStore(spark, store_dir or tempfile.mkdtemp(prefix="maps-"))
    return DatabaseMasker(spark, tables, numbered(rules), list(links), SETTINGS, store, **kw)


def test_keep_omit_and_rule_order(spark, people):
    m = masker(spark, {"t": people}, [rule("t", "fromvalue", "int", KEEP), rule("t", "id", "bigint", KEEP),
                                      rule("t", "Group", "nvarchar(5)", OMIT)])
    out = m.masked_frame("t")
    assert out.columns == ["fromvalue", "id"]
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted(((r.fromvalue, r.id) for r in people.collect()), key=repr)


def test_all_omitted_table_has_no_output(spark, people):
    m = masker(spark, {"t": people}, [rule("t", "id", "bigint", OMIT)])
    assert m.mask("t") is None


def test_set_null_typed_and_refused_on_not_null(spark, people):
    m = masker(spark, {"t": people}, [rule("t", "fromvalue", "smallint", SET_NULL)])
    out = m.masked_frame("t")
    assert out.schema["fromvalue"].dataType.simpleString() == "smallint"
    assert all(r.fromvalue is None for r in out.collect())
    with pytest.raises(PolicyRefused):
        masker(spark, {"t": people}, [rule("t", "fromvalue", "int", SET_NULL, nullable="NOT NULL")])


def test_defaults_configured_clock_and_newid(spark, people):
    m = masker(spark, {"t": people}, [rule("t", "Group", "nvarchar(10)", DEFAULT, default="'masked'"),
                                      rule("t", "a.b", "datetime", DEFAULT, default="getdate()"),
                                      rule("t", "n", "uniqueidentifier", DEFAULT, default="newid()"),
                                      rule("t", "fromvalue", "int", DEFAULT, default="((0))")])
    rows = m.masked_frame("t").collect()
    assert {r.Group for r in rows} == {"masked"}
    assert {r["a.b"] for r in rows} == {SETTINGS.clock}
    assert {r.fromvalue for r in rows} == {0}
    assert all(len(r.n) == 36 for r in rows)


def test_catalog_default_and_missing_default(spark, people):
    with_default = people.withMetadata("fromvalue", {"CURRENT_DEFAULT": "42"})
    m = masker(spark, {"t": with_default}, [rule("t", "fromvalue", "int", DEFAULT)])
    assert {r.fromvalue for r in m.masked_frame("t").collect()} == {42}
    with pytest.raises(PolicyRefused):
        masker(spark, {"t": people}, [rule("t", "fromvalue", "int", DEFAULT)])
    with pytest.raises(MissingDefault):
        mask_table(people, "t", [rule("t", "fromvalue", "int", DEFAULT)], SETTINGS)


def test_random_replaces_nulls_and_depends_on_run_id(spark, people):
    rules = [rule("t", "id", "bigint", KEEP), rule("t", "fromvalue", "int", RANDOM)]
    a = finish(mask_table(people, "t", rules, SETTINGS)).collect()
    b = finish(mask_table(people, "t", rules, SETTINGS)).collect()
    c = finish(mask_table(people, "t", rules, MaskSettings("k", "other-run", SETTINGS.clock))).collect()
    assert all(r.fromvalue is not None and 0 <= r.fromvalue < 10**9 for r in a)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) != sorted(map(tuple, c))


def test_global_pseudonyms_share_by_exact_type_scoped_do_not(spark):
    t1 = spark.createDataFrame([(5, 5, 5)], "x int, y int, z bigint")
    rules = [rule("t", "x", "int", PSEUDONYM), rule("t", "y", "int", PSEUDONYM),
             rule("t", "z", "bigint", PSEUDONYM)]
    r = finish(mask_table(t1, "t", rules, SETTINGS)).first()
    assert r.x == r.y and r.z != r.x
    scoped = [rule("t", "x", "int", PSEUDONYM_PER_TABLE), rule("t", "y", "int", PSEUDONYM_PER_TABLE)]
    s = finish(mask_table(t1, "t", scoped, SETTINGS)).first()
    assert s.x != s.y


def test_shuffle_keeps_multiset_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, v string")
    m = masker(spark, {"t": df}, [rule("t", "id", "int", KEEP), rule("t", "v", "nchar(1)", SHUFFLE)])
    rows = {r.id: r.v for r in m.masked_frame("t").collect()}
    assert rows[4] is None and rows[1] == rows[2]
    assert sorted([rows[1], rows[2], rows[3]]) in (["a", "a", "b"], ["a", "b", "b"])


def test_stable_shuffle_shared_by_key_and_foreign_keys(spark):
    parent = spark.createDataFrame([(i,) for i in range(1, 51)], "pk long")
    child_a = spark.createDataFrame([(1, i % 50 + 1) for i in range(200)], "x int, fk long")
    child_b = spark.createDataFrame([(2, i % 7 + 1) for i in range(30)] + [(3, None)], "x int, fk2 long")
    links = [ForeignKey(1, "a", "fk", "p", "pk"), ForeignKey(2, "b", "fk2", "p", "pk")]
    m = masker(spark, {"p": parent, "a": child_a, "b": child_b},
               [rule("p", "pk", "bigint", STABLE_SHUFFLE), rule("a", "fk", "bigint", STABLE_SHUFFLE),
                rule("b", "fk2", "bigint", STABLE_SHUFFLE)], links)
    p, a, b = (m.masked_frame(t) for t in ("p", "a", "b"))
    assert a.join(p, a.fk == p.pk).count() == 200
    assert b.join(p, b.fk2 == p.pk).count() == 30
    assert b.where(F.col("fk2").isNull()).count() == 1
    assert len(m.store.names()) == 1


def test_leave_out_counts_orphans(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "pk int")
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,)], "fk int")
    m = masker(spark, {"p": parent, "c": child}, [rule("c", "fk", "int", STABLE_SHUFFLE)],
               [ForeignKey(1, "c", "fk", "p", "pk")])
    from pyspark.sql import Observation
    obs = Observation("o")
    rows = finish(m.mask("c"), obs).collect()
    assert len(rows) == 4 and obs.get["left_out"] == 1 and obs.get["rows"] == 5


def test_root_resolution_refuses_cycles(spark):
    a = spark.createDataFrame([(1, 1)], "x int, y int")
    links = [ForeignKey(1, "a", "x", "a", "y"), ForeignKey(2, "a", "y", "a", "x")]
    with pytest.raises(CyclicLinks):
        masker(spark, {"a": a}, [rule("a", "x", "int", STABLE_SHUFFLE)], links, resolve="root")


def test_not_null_violations(spark, people):
    rules = [rule("t", "Group", "nvarchar(5)", KEEP, nullable="NOT NULL"),
             rule("t", "a.b", "nvarchar(5)", KEEP, nullable="NOT NULL"),
             rule("t", "n", "bigint", KEEP, nullable="NULL")]
    out = finish(mask_table(people, "t", rules, SETTINGS))
    got = {r.column_name: r.null_count for r in not_null_violations(out, "t", rules).collect()}
    assert got == {"Group": 0, "a.b": 1}


def test_shuffle_on_a_faulty_link_is_refused(spark):
    from pallium.plans.database import FaultyLink
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    links = [ForeignKey(1, "a", "x, y", "b", "p, q")]
    with pytest.raises(FaultyLink):
        masker(spark, {"a": a}, [rule("a", "x", "int", STABLE_SHUFFLE)], links)
    links = [ForeignKey(1, "a", "x", "nowhere", "p")]
    with pytest.raises(FaultyLink):
        masker(spark, {"a": a}, [rule("a", "x", "int", SHUFFLE)], links)
    assert masker(spark, {"a": a}, [rule("a", "y", "int", SHUFFLE)], links).mask("a") is not None


def test_publish_writes_a_copy_and_view(spark, people, scratch):
    m = masker(spark, {"t": people}, [rule("t", "id", "bigint", KEEP), rule("t", "n", "bigint", RANDOM)])
    result = m.publish("t", scratch, view=True)
    assert result.row_count == 4 and result.left_out == 0 and result.columns == ["id", "n"]
    assert spark.table("t_masked").count() == 4


def test_null_keys_are_spread_over_partitions(spark, scratch):
    parent = spark.range(1, 301).withColumnRenamed("id", "pk")
    child = spark.range(0, 3000).selectExpr("id as row", "CASE WHEN id % 3 = 0 THEN NULL ELSE id % 300 + 1 END as fk")
    links = [ForeignKey(1, "c", "fk", "p", "pk")]
    rules = [rule("c", "row", "bigint", KEEP), rule("c", "fk", "bigint", STABLE_SHUFFLE)]
    small = finish(masker(spark, {"p": parent, "c": child}, rules, links, store_dir=scratch).mask("c")).collect()
    options = {"spark.pallium.broadcastMaxBytes": "0", "spark.sql.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.enabled": "false"}
    for k, v in options.items():
        spark.conf.set(k, v)
    try:
        out = finish(masker(spark, {"p": parent, "c": child}, rules, links, store_dir=scratch).mask("c"))
        nulls = out.where("fk is null").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in nulls) == 1000 and max(r["count"] for r in nulls) < 500
        assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, small), key=str)
    finally:
        for k in options:
            spark.conf.unset(k)


def test_random_draws_say_nothing_about_the_row(spark, scratch):
    rows = [(1, 5, "x"), (2, 6, "y"), (2, 6, "y"), (2, 6, "y")]
    rules = [rule("t", "id", "bigint", KEEP), rule("t", "n", "bigint", RANDOM)]
    spark.createDataFrame(rows, "id long, n long, secret string").coalesce(1).write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    first = finish(mask_table(df, "t", rules, SETTINGS)).orderBy("id", "n").collect()
    assert len({r.n for r in first}) == 4
    plan = finish(mask_table(df, "t", rules, SETTINGS))._jdf.queryExecution().executedPlan().toString()
    assert "secret" not in plan
    before = spark.createDataFrame([(1, 5)], "id long, n long")
    after = spark.createDataFrame([(1, 99)], "id long, n long")
    assert finish(mask_table(before, "t", rules, SETTINGS)).collect() == \
        finish(mask_table(after, "t", rules, SETTINGS)).collect()


def test_stored_shuffles_grow_with_their_domain(spark, scratch):
    links = [ForeignKey(1, "c", "fk", "p", "pk")]
    rules = [rule("c", "fk", "bigint", STABLE_SHUFFLE)]

    def pairs(last):
        parent = spark.range(1, last).withColumnRenamed("id", "pk")
        child = spark.range(1, last).withColumnRenamed("id", "fk")
        m = masker(spark, {"p": parent, "c": child}, rules, links, store_dir=scratch)
        assert finish(m.mask("c")).count() == last - 1
        return dict(m.stable_shuffle("c", "fk").pairs.collect())

    old, new = pairs(50), pairs(80)
    assert old.items() <= new.items() and set(new) == set(new.values()) == set(range(1, 80))


def test_uniform_shuffles_and_kept_counts(spark):
    t = spark.createDataFrame([("a",)] * 3 + [("b",)] * 2 + [("c",)], "g string")
    rules = [rule("t", "g", "nchar(1)", SHUFFLE)]

    def masked(run, **options):
        m = DatabaseMasker(spark, {"t": t}, rules, [], MaskSettings("k", run, SETTINGS.clock), None, **options)
        return sorted(r.g for r in finish(m.mask("t")).collect())

    original = sorted(r.g for r in t.collect())
    assert any(masked(f"run {i}") != original for i in range(6))
    assert all(masked(f"run {i}", keep_counts=[("t", "g")]) == original for i in range(3))


def test_hot_key_lookup_is_salted_and_exact(spark, scratch):
    # One key holds a third of the rows; the map is treated as too large to broadcast.
    from pallium.operators import masking
    parent = spark.range(1, 501).withColumnRenamed("id", "pk")
    child = spark.range(0, 6000).selectExpr("id as row", "CASE WHEN id % 3 = 0 THEN 7 ELSE id % 500 + 1 END as fk")
    links = [ForeignKey(1, "c", "fk", "p", "pk")]
    rules = [rule("p", "pk", "bigint", STABLE_SHUFFLE), rule("c", "row", "bigint", KEEP),
             rule("c", "fk", "bigint", STABLE_SHUFFLE)]
    spark.conf.set("spark.pallium.broadcastMaxBytes", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        m = masker(spark, {"p": parent, "c": child}, rules, links, store_dir=scratch)
        out = m.masked_frame("c")
        rows = out.collect()
        assert len(rows) == 6000 and len({r.row for r in rows}) == 6000
        assert 7 in masking.hot_keys(child, ["fk"])["fk"]
        pairs = dict(m.stable_shuffle("c", "fk").pairs.collect())
        raw = {r.row: r.fk for r in child.collect()}
        assert all(r.fk == pairs[raw[r.row]] for r in rows)
    finally:
        spark.conf.unset("spark.pallium.broadcastMaxBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_equal_rows_of_a_hot_key_part_and_maps_pass(spark, scratch):
    # A table with nothing but its key: only a row's place can tell its copies apart.
    from pallium.operators import masking
    spark.range(4000).selectExpr("7L as k").write.parquet(f"{scratch}/narrow")
    narrow = spark.read.parquet(f"{scratch}/narrow")
    assert narrow.select(masking.dealt(narrow).alias("part")).distinct().count() == masking.HOT_KEY_SPREAD
    spark.conf.set("spark.pallium.broadcastMaxBytes", "0")
    try:
        tagged = narrow.selectExpr("k", "map('a', 1) as tags")
        m = masker(spark, {"t": tagged}, [rule("t", "k", "bigint", SHUFFLE), rule("t", "tags", "xml", KEEP)])
        assert {(r.k, r.tags["a"]) for r in m.masked_frame("t").collect()} == {(7, 1)}
    finally:
        spark.conf.unset("spark.pallium.broadcastMaxBytes")


def test_only_so_many_maps_are_broadcast_at_once():
    from pallium.operators.masking import Lookup, within_broadcast_limit
    found = within_broadcast_limit({"a": Lookup(None, True, 60), "b": Lookup(None, True, 30), "c": Lookup(None, False, 10)}, 80)
    assert [found[c].small for c in "abc"] == [False, True, False]


def test_pseudonyms_tell_apart_what_the_declared_type_cannot_hold(spark):
    t = spark.createDataFrame([(1.2, 40000), (1.3, 40001), (5.0, 5)], "x double, y int")
    out = finish(mask_table(t, "t", [rule("t", "x", "int", PSEUDONYM), rule("t", "y", "smallint", PSEUDONYM)], SETTINGS)).collect()
    assert len({r.x for r in out}) == len({r.y for r in out}) == 3
    whole = finish(mask_table(t, "t", [rule("t", "x", "int", PSEUDONYM), rule("t", "y", "int", PSEUDONYM)], SETTINGS)).collect()
    assert whole[2].x == whole[2].y
