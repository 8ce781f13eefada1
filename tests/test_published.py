"""Jobs on published copies and their store: a new key, forgotten people, extracts, late parents, lasting names.

All tables are small ones made up here.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pallium.config import MaskSettings
from pallium.jobs import deliveries, extracts, published
from pallium.plans.database import DatabaseMasker
from pallium.sources import files
from pallium.sources.links import CyclicLinks, ForeignKey
from pallium.sources.map_store import MapStore
from pallium.sources.policy import KEEP, PSEUDONYM_PER_TABLE, RANDOM, STABLE_SHUFFLE, numbered, rule

SETTINGS = MaskSettings("key a", "run", dt.datetime(2024, 1, 1))
LINKS = [ForeignKey(1, "orders", "seller", "people", "id"), ForeignKey(2, "orders", "shop", "shops", "id"),
         ForeignKey(3, "shops", "seller", "people", "id")]
RULES = numbered([
    rule("people", "id", "bigint", STABLE_SHUFFLE), rule("people", "name", "nvarchar(20)", PSEUDONYM_PER_TABLE),
    rule("shops", "id", "bigint", STABLE_SHUFFLE), rule("shops", "seller", "bigint", STABLE_SHUFFLE),
    rule("orders", "no", "bigint", STABLE_SHUFFLE), rule("orders", "seller", "bigint", STABLE_SHUFFLE),
    rule("orders", "shop", "bigint", STABLE_SHUFFLE), rule("orders", "total", "int", KEEP), rule("orders", "guid", "uniqueidentifier", RANDOM)])


@pytest.fixture()
def tables(spark, scratch):
    """30 people, 20 shops and 200 orders, some twice, some without or with unknown sellers, as files."""
    frames = {
        "people": spark.range(1, 31).selectExpr("id", "concat('name ', id % 25) as name"),
        "shops": spark.range(100, 120).selectExpr("id", "id % 30 + 1 as seller"),
        "orders": spark.range(0, 210).selectExpr(
            "id % 200 as no", "case when id % 50 = 7 then null when id % 50 = 9 then 999 else id % 200 % 30 + 1 end as seller",
            "id % 200 % 20 + 100 as shop", "cast(id % 200 as int) as total", "'' as guid")}
    for name, df in frames.items():
        df.write.parquet(f"{scratch}/in/{name}")
    return {name: spark.read.parquet(f"{scratch}/in/{name}") for name in frames}


def masker(spark, tables, root, **options):
    return DatabaseMasker(spark, tables, RULES, LINKS, SETTINGS, MapStore(spark, root), **options)


def stored_values(spark, root):
    """Every original value in any file below the store's folder."""
    found = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(root)
    return {r.fromvalue for r in found.collect()}


def test_rekeying_moves_store_and_copy(spark, tables, scratch):
    few = tables | {"orders": tables["orders"].where("no < 120")}
    masker(spark, few, f"{scratch}/maps").build_maps()
    old = masker(spark, tables, f"{scratch}/maps")
    old.build_maps()
    old.publish("orders", published.copies_of(old.store, f"{scratch}/copies"))
    before = spark.read.parquet(f"{scratch}/copies/generation=000000/orders_masked").toPandas()
    found = published.rekey_copy(old, "orders", ["no", "seller"], f"{scratch}/copies", "key b").toPandas()
    live = MapStore(spark, f"{scratch}/maps")
    after = spark.read.parquet(f"{published.copies_of(live, f'{scratch}/copies')}/orders_masked").toPandas()
    assert live.generation == 1 and set(live.names()) >= {"perm:orders.no", "perm:people.id", "scoped:people.name"}
    assert not files.exists(spark, f"{scratch}/copies/generation=000000/orders_masked")
    assert not MapStore(spark, f"{scratch}/maps", 0).names()
    for column in ("no", "seller"):
        keys = found[found.column_name == column].set_index("old_value")
        assert keys.new_value.is_unique and (keys.new_value != keys.index).any()
        assert sorted(before[column].dropna().map(keys.new_value)) == sorted(after[column].dropna())
        assert (before[column].value_counts().sort_index() == keys.row_count.sort_index()).all()
    assert sorted(before.total) == sorted(after.total)


def test_new_key_redraws_stored_maps_without_reading_the_tables(spark, tables, scratch, monkeypatch):
    old = masker(spark, tables, f"{scratch}/maps")
    old.build_maps()
    new = old.rekeyed("key b")

    def unread(*_):
        raise AssertionError("the domain was sought again")

    monkeypatch.setattr("pallium.plans.database.domain", unread)
    new.prepare(["people", "shops", "orders"])
    monkeypatch.undo()
    fresh = DatabaseMasker(spark, tables, RULES, LINKS, SETTINGS.with_key("key b"), MapStore(spark, f"{scratch}/fresh"))
    fresh.build_maps()
    for name in ("scoped:people.name", "perm:people.id"):
        assert set(new.store.read(name).collect()) == set(fresh.store.read(name).collect())


def test_forgotten_people_leave_every_file_of_the_store(spark, tables, scratch):
    m = masker(spark, tables, f"{scratch}/maps")
    m.build_maps()
    names = dict(m.store.read("scoped:people.name").select("fromvalue", "tovalue").collect())
    gone = tables["people"].where("id in (3, 4, 29)")
    options = {"key": "id", "references": ["seller"]}
    found = {r.map_name: r for r in published.forget(m, gone, f"{scratch}/copies", **options).collect()}
    # Names repeat after 25 people: number 28 still has the name of number 3, but 4 and 29 shared theirs.
    assert found["perm:people.id"].pairs_removed == 3 and found["scoped:people.name"].pairs_removed == 1
    assert found["perm:shops.id"].pairs_removed == found["perm:orders.no"].pairs_removed == 0
    assert "name 4" not in stored_values(spark, f"{scratch}/maps")
    store = MapStore(spark, f"{scratch}/maps")
    left = dict(store.read("scoped:people.name").select("fromvalue", "tovalue").collect())
    assert left.items() < names.items()
    people = dict(store.read("perm:people.id").select("fromvalue", "tovalue").collect())
    assert set(people) == set(people.values()) == {str(i) for i in range(1, 31)} - {"3", "4", "29"}
    copy = published.copies_of(store, f"{scratch}/copies")
    assert spark.read.parquet(f"{copy}/people_masked").count() == 27
    again = published.forget(masker(spark, tables, f"{scratch}/maps"), gone, f"{scratch}/copies", **options).collect()
    assert {r.pairs_removed for r in again} == {0}


def test_extracts_keep_their_joins_and_have_keys_of_their_own(spark, tables, scratch):
    chosen = tables["orders"].withColumn(extracts.GROUP, F.col("total") % 2)
    found = {(r["group"], r.table_name): r for r in extracts.masked_extracts(
        tables, RULES, LINKS, "orders", chosen, SETTINGS, f"{scratch}/private", f"{scratch}/out").collect()}
    assert found[0, "orders"].row_count + found[1, "orders"].row_count == 210
    assert sum(found[g, "orders"].dangling_keys for g in (0, 1)) == tables["orders"].where("seller = 999").count()
    keys = []
    for group in (0, 1):
        own = chosen.where(F.col(extracts.GROUP) == group)
        copy = {t: spark.read.parquet(f"{scratch}/out/{group}/{t}_masked") for t in tables}
        assert copy["shops"].count() == found[group, "shops"].row_count == own.select("shop").distinct().count()
        for child, column, parent, key in (("orders", "seller", "people", "id"), ("orders", "shop", "shops", "id")):
            raw = own.join(tables[parent], own[column] == tables[parent][key]).count()
            assert copy[child].join(copy[parent], copy[child][column] == copy[parent][key]).count() == raw
        shops = copy["shops"]
        assert shops.join(copy["people"], shops.seller == copy["people"].id).count() == shops.count()
        keys.append([r.no for r in copy["orders"].orderBy("total").select("no").collect()])
    assert keys[0] != keys[1]


def test_extracts_refuse_circles(tables):
    circle = [*LINKS, ForeignKey(4, "people", "id", "orders", "no")]
    with pytest.raises(CyclicLinks):
        extracts.children_first(circle, tables)


def test_waiting_orders_are_delivered_once_their_parents_come(spark, tables, scratch):
    def load(n):
        early = n == 1
        came = {"people": tables["people"].where(f"id <= 20 = {early}"), "shops": tables["shops"],
                "orders": tables["orders"].where(f"no < 100 = {early}")}
        deliveries.deliver(masker(spark, came, f"{scratch}/maps"), "orders", n, f"{scratch}/copy", f"{scratch}/waiting")
        return sorted(map(tuple, deliveries.delivered(spark, f"{scratch}/copy").collect()), key=str)

    first = load(1)
    assert len(first) == tables["orders"].where("no < 100 and (seller <= 20 or seller is null)").count()
    second = load(2)
    assert set(first) < set(second) and len(second) == tables["orders"].where("seller is null or seller <= 30").count()
    assert {r.seller for r in deliveries.waiting(spark, f"{scratch}/waiting").collect()} == {999}
    assert load(2) == second
    # Every row has a GUID of its own, equal rows too.
    assert len({r[4] for r in second}) == len(second)


def test_catalog_names_are_read_by_another_session(spark, tables, scratch):
    full = {f"shop.{t}": df for t, df in tables.items()}
    rules = numbered(rule(f"shop.{r.table}", r.column, r.datatype, r.anonymization) for r in RULES)
    links = [ForeignKey(x.link_no, f"shop.{x.table}", x.column, f"shop.{x.parent_table}", x.parent_column) for x in LINKS]
    m = DatabaseMasker(spark, full, rules, links, SETTINGS, MapStore(spark, f"{scratch}/maps"))
    spark.sql(f"CREATE DATABASE shop_copies LOCATION '{scratch}/db'")
    try:
        for n in (1, 2):
            found = {r.source_name: r for r in published.publish_to_catalog(m, "shop_copies", f"{scratch}/out{n}").collect()}
            table = spark.newSession().table("shop_copies.vw_shop_orders_Anonymized")
            assert found["shop.orders"].row_count == table.count() == 205
            assert found["shop.orders"].columns == "no,seller,shop,total,guid" and f"out{n}" in table.inputFiles()[0]
    finally:
        spark.sql("DROP DATABASE shop_copies CASCADE")


def test_rows_without_parent_are_found_by_their_parents_maps_alone(spark, tables, scratch):
    own = masker(spark, tables, f"{scratch}/maps")
    own.prepare(["orders"])
    found = own.without_parent("orders", tables["orders"])
    assert found.columns == tables["orders"].columns
    assert {r.seller for r in found.collect()} == {999}
    # Sellers and shops are looked up, order numbers aren't.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2
