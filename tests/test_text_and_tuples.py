"""Keys of several columns and text that a database compares loosely; all rows are made up here."""

import datetime as dt

from pyspark.sql import functions as F

from pallium.config import MaskSettings
from pallium.functions.declared import parse_declared
from pallium.jobs import columns, published
from pallium.operators.collation import collated_pseudonym, collated_shuffle, shuffle_collated
from pallium.sources.map_store import MapStore

SETTINGS = MaskSettings("key a", "run", dt.datetime(2024, 1, 1))


def test_pairs_are_masked_as_one_key(spark, scratch):
    parent = spark.range(60).selectExpr("id % 12 as a", "concat('s, ', id div 12) as b")
    child = spark.range(300).selectExpr("case when id % 50 = 3 then null else id % 12 end as x", "concat('s, ', id % 60 div 12) as y", "id")
    store = MapStore(spark, f"{scratch}/maps")
    found = published.mask_composite_link(parent, ["a", "b"], child, ["x", "y"], store, "p", SETTINGS, f"{scratch}/one").collect()
    pairs = {(r.a, r.b): (r.masked_a, r.masked_b) for r in found}
    assert len(pairs) == 60 and set(pairs) == set(pairs.values()) and sum(k != v for k, v in pairs.items()) > 40
    masked = {r.id: (r.x, r.y) for r in spark.read.parquet(f"{scratch}/one/child_masked").collect()}
    assert all(masked[r.id] == ((None, None) if r.x is None else pairs[r.x, r.y]) for r in child.collect())
    assert sum(r.masked_rows for r in found) == 294
    more = parent.union(spark.createDataFrame([(99, "new"), (98, "new")], "a long, b string"))
    again = published.mask_composite_link(more, ["a", "b"], child, ["x", "y"], store, "p", SETTINGS, f"{scratch}/two").collect()
    assert pairs.items() < {(r.a, r.b): (r.masked_a, r.masked_b) for r in again}.items()


def test_spellings_of_one_value_get_one_replacement(spark):
    texts = ["Day", "day ", "DAY", " day", "Night", "évening", "Evening", "Straße", None]
    df = spark.createDataFrame([(t, t) for t in texts], "was string, now string")
    found = shuffle_collated(df, "now", collated_shuffle(df.select(F.col("was").alias("value")), "salt"))
    to = {r.was: r.now for r in found.collect()}
    assert to["Day"] == to["day "] == to["DAY"] and to[None] is None
    different = [to[t] for t in ("Day", " day", "Night", "évening", "Evening", "Straße")]
    assert len(set(different)) == 6 and set(different) <= set(texts)
    drawn = df.select("was", collated_pseudonym(F.col("was"), parse_declared("nvarchar(15)"), "salt").alias("now"))
    to = {r.was: r.now for r in drawn.collect()}
    assert to["Day"] == to["day "] != to[" day"] and len(to["Day"]) == 15


def test_policy_text_columns(spark, sf0001):
    found = columns.mask_collated_text(spark, sf0001)
    assert found.select("table_name", "column_name").distinct().count() == 5
    assert found.where("tovalue is null").count() == 0
    form = F.lower(F.rtrim("fromvalue"))
    assert found.groupBy("table_name", "column_name", form).agg(F.count_distinct("tovalue").alias("n")).where("n > 1").count() == 0
