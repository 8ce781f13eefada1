from pallium.jobs.discovery import discover_key_links, key_links


def test_key_links_by_coverage_and_size(spark):
    tables = {
        "big": spark.range(100).selectExpr("id AS k", "'t' AS text"),
        "small": spark.range(20).selectExpr("int(id) AS k", "int(id % 2) AS half"),
        "twin": spark.range(20).selectExpr("id AS k"),
        # 19 of 20 rows are among the 20 small keys; the NULL doesn't count.
        "child": spark.range(21).selectExpr("CASE WHEN id < 19 THEN 3 WHEN id = 19 THEN 50 END AS few",
                                            "CASE WHEN id < 18 THEN 3 ELSE 50 END AS more", "int(NULL) AS none",
                                            "id + 1000 AS far"),
    }
    got = {tuple(r) for r in key_links(tables).collect()}
    assert {r for r in got if r[0] == "child"} == {
        ("child", "few", "small", "k", 20, 19, 2, 20), ("child", "few", "twin", "k", 20, 19, 2, 20),
        ("child", "more", "big", "k", 21, 21, 2, 100)}
    assert ("small", "half", "twin", "k", 20, 20, 2, 20) in got
    assert ("small", "k", "twin", "k", 20, 20, 20, 20) in got
    assert key_links({t: df.limit(0) for t, df in tables.items()}).collect() == []


def test_sales_tables_link_as_they_join(spark, sf0001):
    got = {tuple(r)[:4] for r in discover_key_links(spark, sf0001).collect()}
    assert ("lineitem", "l_orderkey", "orders", "o_orderkey") in got
    assert ("nation", "n_regionkey", "region", "r_regionkey") in got
