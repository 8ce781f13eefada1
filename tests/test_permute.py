from pyspark.sql import Window
from pyspark.sql import functions as F

from pallium.functions.keyed import canonical_text, digest, draw
from pallium.operators.permute import domain, keyed_rank, permutation_map


def test_bucketed_rank_equals_global_sort(spark):
    values = spark.range(5000).select((F.col("id") * 7919 % 100003).alias("value")).distinct()
    got = {r.value: r.rank for r in keyed_rank(values, "salt").collect()}
    h = draw(digest("salt", canonical_text(F.col("value"), values.schema["value"].dataType)))
    brute = values.select("value", (F.row_number().over(
        Window.orderBy(h, F.col("value").cast("string"))) - 1).alias("rank"))
    assert got == {r.value: r.rank for r in brute.collect()}


def test_permutation_is_one_to_one_onto_the_domain(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c",), ("C",), ("c ",)], "v string")
    pairs = permutation_map(domain(df, "v"), "salt").collect()
    froms = [p.fromvalue for p in pairs]
    tos = [p.tovalue for p in pairs]
    assert sorted(froms) == sorted(tos) == sorted(["a", "b", "c", "C", "c "])


def test_empty_null_and_single_domains(spark):
    empty = spark.createDataFrame([], "v string")
    assert permutation_map(domain(empty, "v"), "s").count() == 0
    nulls = spark.createDataFrame([(None,), (None,)], "v string")
    assert permutation_map(domain(nulls, "v"), "s").count() == 0
    one = spark.createDataFrame([(7,), (7,)], "v int")
    assert [tuple(r) for r in permutation_map(domain(one, "v"), "s").collect()] == [(7, 7)]


def test_salt_decides_the_permutation(spark):
    df = spark.range(200).withColumnRenamed("id", "v")
    a = dict(permutation_map(domain(df, "v"), "one").collect())
    b = dict(permutation_map(domain(df, "v"), "one").collect())
    c = dict(permutation_map(domain(df, "v"), "two").collect())
    assert a == b and a != c


def test_classes_keep_the_multiset(spark):
    from pallium.operators.permute import domain_by_count
    rows = [("a",)] * 3 + [("b",)] * 3 + [("c",)] * 2 + [("d",)] * 2 + [("e",)] + [(None,)]
    df = spark.createDataFrame(rows, "v string")
    for salt in ("one", "two", "three"):
        pairs = dict(permutation_map(domain_by_count(df, "v"), salt).collect())
        assert sorted(pairs) == sorted(pairs.values()) == ["a", "b", "c", "d", "e"]
        assert pairs["e"] == "e"
        assert {pairs["a"], pairs["b"]} == {"a", "b"} and {pairs["c"], pairs["d"]} == {"c", "d"}
        masked = sorted(pairs[v] for (v,) in rows if v is not None)
        assert masked == sorted(v for (v,) in rows if v is not None)


def test_large_class_spreads_over_buckets(spark):
    from pallium.operators.permute import domain_by_count
    df = spark.range(3000).selectExpr("id % 1000 as v")
    pairs = dict(permutation_map(domain_by_count(df, "v"), "s").collect())
    assert sorted(pairs) == sorted(pairs.values()) == list(range(1000))
    assert sum(a != b for a, b in pairs.items()) > 900


def test_checkpointed_and_recomputed_domains_agree(spark):
    df = spark.range(300).selectExpr("id % 120 as v")
    a = dict(permutation_map(domain(df, "v"), "s", checkpoint=True).collect())
    b = dict(permutation_map(domain(df, "v"), "s", checkpoint=False).collect())
    assert a == b


def test_only_values_and_draws_move_when_a_domain_is_ranked(spark):
    plan = permutation_map(spark.range(9).select(F.col("id").alias("value")), "s", checkpoint=False)._jdf.queryExecution()
    windows = [line for line in plan.optimizedPlan().toString().splitlines() if "row_number()" in line]
    assert len(windows) == 2 and all("value#" in line and "_t#" not in line and "_c#" not in line for line in windows)
