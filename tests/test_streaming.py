import os
from pallium.operators.upsert import latest_versions, merge_into
from pallium.sources.versioned import VersionedTable


def land(df, path):
    df.write.parquet(path)


def test_batch_without_news_leaves_the_replica_unwritten(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(rows, "id int, version int, text string")

    target = VersionedTable(spark, f"{tmp_path}/replica")
    first = merge_into(target, batch((1, 1, "a"), (2, 2, "b"), (None, 1, "n")), "id", "version")
    assert merge_into(target, batch((1, 1, "other"), (2, 1, "old"), (None, 1, "n")), "id", "version") == first
    assert target.versions() == [first]
    assert merge_into(target, batch((1, 2, "new"), (3, 1, "c")), "id", "version") > first
    assert {tuple(r) for r in target.current().collect()} == {(1, 2, "new"), (2, 2, "b"), (3, 1, "c"), (None, 1, "n")}


def test_merging_moves_and_sorts_rows_once(spark):
    stored = spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], "id int, version int, text string")
    batch = spark.createDataFrame([(1, 2, "new"), (1, 2, "new"), (2, 2, "late"), (3, 1, "c")], stored.schema)
    merged = latest_versions(stored, batch, "id", "version")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == plan.count("Exchange ") == 1
    assert sorted(map(tuple, merged.collect())) == [(1, 2, "new"), (2, 2, "b"), (3, 1, "c")]
