import pytest
from pyspark.sql import functions as F

from pallium.functions.declared import parse_declared
from pallium.functions.keyed import store_text
from pallium.operators.maps import apply_map, bulk_pairs, extend_map, pseudonym, typed_pairs
from pallium.sources.map_store import MapStore, global_name, perm_name, scoped_name


@pytest.fixture()
def child(spark):
    return spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None), (5, 9)], "row int, k int")


@pytest.fixture()
def parent_map(spark):
    return spark.createDataFrame([(1, 30), (2, 10), (3, 20)], "fromvalue int, tovalue int")


def test_unmatched_null(child, parent_map):
    out = {r.row: r.k for r in apply_map(child, "k", parent_map, unmatched="null").collect()}
    assert out == {1: 30, 2: 30, 3: 10, 4: None, 5: None}


def test_unmatched_leave_out_keeps_nulls(child, parent_map):
    out = {r.row: r.k for r in apply_map(child, "k", parent_map, unmatched="leave_out").collect()}
    assert out == {1: 30, 2: 30, 3: 10, 4: None}


def test_unmatched_drop_is_an_inner_join(child, parent_map):
    assert apply_map(child, "k", parent_map, unmatched="drop").count() == 3


def test_unmatched_error_fails_without_the_value(child, parent_map):
    with pytest.raises(Exception) as err:
        apply_map(child, "k", parent_map, unmatched="error").collect()
    assert "no map entry" in str(err.value) and " 9" not in str(err.value).split("no map entry")[1][:60]


def test_extend_keeps_existing_pairs(spark, scratch):
    store = MapStore(spark, scratch)
    declared = parse_declared("int")
    name = global_name("int")
    first = spark.createDataFrame([(1,), (2,)], "value int")
    second = spark.createDataFrame([(2,), (3,), (None,)], "value int")
    extend_map(store, name, first, declared, "key-a", 1)
    before = dict(store.read(name).select("fromvalue", "tovalue").collect())
    extend_map(store, name, second, declared, "key-b", 2)
    extend_map(store, name, second, declared, "key-b", 2)
    after = store.read(name).collect()
    assert len(after) == 3
    assert {r.fromvalue: r.tovalue for r in after if r.fromvalue in before} == before
    assert {r.fromvalue: r.batch for r in after} == {"1": 1, "2": 1, "3": 2}


def test_scoped_store_is_partitioned_by_scope(spark, scratch):
    store = MapStore(spark, scratch)
    declared = parse_declared("nvarchar(15)")
    vals = spark.createDataFrame([("x",), ("y",)], "value string")
    extend_map(store, scoped_name("t", "a.b"), vals, declared, "s1", 1)
    extend_map(store, scoped_name("u", "Group"), vals, declared, "s2", 1)
    scoped = store.read_scoped()
    assert {(r.tablename, r.columnname) for r in scoped.collect()} == {("t", "a.b"), ("u", "Group")}
    assert set(store.names()) == {"scoped:t.a.b", "scoped:u.Group"}


def test_uncommitted_attempts_are_ignored(spark, scratch):
    store = MapStore(spark, scratch)
    name = perm_name("t", "c")
    spark.createDataFrame([("1", "2")], "fromvalue string, tovalue string") \
        .write.parquet(f"{store.folder(name)}/attempt=000001-crashed")
    import os
    os.remove(f"{store.folder(name)}/attempt=000001-crashed/_SUCCESS")
    assert not store.has(name) and store.read(name) is None
    assert store.write_once(name, spark.createDataFrame([("1", "1")], "fromvalue string, tovalue string"))
    assert [tuple(r) for r in store.read(name).select("fromvalue", "tovalue").collect()] == [("1", "1")]


def test_bulk_map_one_pair_per_value(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "y bigint")
    pairs = bulk_pairs([(a, "x"), (b, "y")], parse_declared("int"), "salt").collect()
    assert sorted(p.fromvalue for p in pairs) == [1, 2, 3]


def test_typed_pairs_round_trip(spark):
    text = spark.createDataFrame([("2019-01-01 10:00:00.5", "2001-02-03 04:05:06")],
                                 "fromvalue string, tovalue string")
    row = typed_pairs(text, parse_declared("datetime").spark_type).first()
    assert str(row.fromvalue) == "2019-01-01 10:00:00.500000"


def test_compaction_keeps_pairs_and_batches(spark, scratch):
    store = MapStore(spark, scratch)
    declared = parse_declared("int")
    name = global_name("int")
    for batch, values in enumerate([[1, 2], [3], [4, 5]], start=1):
        extend_map(store, name, spark.createDataFrame([(v,) for v in values], "value int"), declared,
                   "salt", batch)
    before = sorted(map(tuple, store.read(name).collect()))
    assert len(store.attempts(name)) == 3
    assert store.compact(name) is not None
    assert len(store.attempts(name)) == 1
    assert sorted(map(tuple, store.read(name).collect())) == before
    extend_map(store, name, spark.createDataFrame([(5,), (6,)], "value int"), declared, "salt")
    after = sorted(map(tuple, store.read(name).collect()))
    assert len(after) == 6 and store.last_batch(name) == 4 and len(store.attempts(name)) == 2
    assert store.compact(name) is not None and sorted(map(tuple, store.read(name).collect())) == after


def test_pairs_added_after_compaction_are_read(spark, scratch):
    store, name = MapStore(spark, scratch), "global:int"
    for batch, value in ((1, "1"), (2, "2")):
        store.append(name, spark.createDataFrame([(value, "x" + value)], "fromvalue string, tovalue string"), batch)
    store.compact(name)
    store.append(name, spark.createDataFrame([("9", "x9")], "fromvalue string, tovalue string"), 1)
    assert sorted(r.fromvalue for r in store.read(name).collect()) == ["1", "2", "9"]


def test_scoped_map_of_a_table_with_a_schema_keeps_its_full_name(spark, scratch):
    store, name = MapStore(spark, scratch), scoped_name("HumanResources.Shift", "StartTime")
    values = spark.createDataFrame([("x",)], "value string")
    extend_map(store, name, values, parse_declared("nvarchar(15)"), "salt", 1)
    assert store.names() == [name] and store.read(name).count() == 1
    assert [(r.tablename, r.columnname) for r in store.read_scoped().collect()] == [("HumanResources.Shift", "StartTime")]


def test_stored_timestamps_keep_six_digits_of_a_fraction(spark):
    """Written from the plain cast, which takes a fraction of the time of a formatted date."""
    texts = ["2020-01-02 03:04:05", "2020-01-02 03:04:05.120000", "2020-01-02 03:04:05.000001", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    out = df.select(store_text(F.col("t"), df.schema["t"].dataType).alias("t"))
    assert [r.t for r in out.collect()] == texts
    assert "date_format" not in out._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("column,type_text", [("day", "datetime"), ("account", "nvarchar(15)")])
def test_map_computes_one_digest_per_value(spark, scratch, monkeypatch, column, type_text):
    """Right after a distinct, Spark computes a repeated expression as often as it is written."""
    declared, store, written = parse_declared(type_text), MapStore(spark, f"{scratch}/maps"), []
    rows = spark.range(40).selectExpr("timestamp_ntz '2024-01-01 00:00:00.5' + make_dt_interval(id % 20) as day",
                                      "concat('account ', id % 20) as account")
    monkeypatch.setattr(store, "append", lambda name, pairs, batch: written.append(pairs))
    extend_map(store, "scoped:t.c", rows.select(F.col(column).alias("value")), declared, "one-salt:")
    pairs, source = written[0], rows.schema[column].dataType
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("one-salt:") == 1
    plain = rows.select(store_text(F.col(column), source),
                        store_text(pseudonym(F.col(column), source, declared, "one-salt:"), declared.spark_type))
    assert sorted(pairs.collect()) == sorted(set(plain.collect())) and pairs.count() == 20
