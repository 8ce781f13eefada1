"""What the jobs over pseudonym maps and shuffles promise, held against the raw tables."""

from collections import Counter

from pallium.jobs import maps, reports


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_applying_a_map_keeps_rows_and_swaps_keys_one_to_one(spark, sf0001):
    masked = maps.map_apply(spark, sf0001)
    orders = table(spark, sf0001, "sales_order").select("sales_order_id", "revision_number", "sales_person_id")
    people = {r[0] for r in table(spark, sf0001, "sales_person").select("business_entity_id").collect()}
    before, after = (Counter(tuple(r) for r in df.collect()) for df in (orders, masked))
    assert before.total() == after.total()
    new = {row[:2]: row[2] for row in after}
    pairs = {(person, new[order, revision]) for order, revision, person in before}
    known = {(a, b) for a, b in pairs if a in people}
    assert known and all(b in people for _, b in known)
    assert len({a for a, _ in known}) == len({b for _, b in known}) == len(known)
    assert all(b is None for a, b in pairs if a not in people)


def test_a_bulk_map_holds_each_value_of_all_columns_once(spark, sf0001):
    sources = [r[0] for name, column in maps.DATETIME_COLUMNS
               for r in table(spark, sf0001, name).select(column).distinct().collect()]
    got = [r.fromvalue for r in maps.map_bulk(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and {str(v) for v in got} == {str(v) for v in sources if v is not None}


def test_merged_pseudonyms_are_about_as_many_as_chance_merges(spark, sf0001):
    found = maps.pseudonym_collision_report(spark, sf0001).collect()
    assert found
    for r in found:
        assert r.merged == r.distinct_from - r.distinct_to >= 0
        assert abs(r.merged - r.expected_merged) <= 6 * r.expected_merged**0.5 + 6


def test_unique_employees_are_counted_before_masking(spark, sf0001):
    found = reports.masked_quasi_identifier_uniqueness(spark, sf0001).first()
    people = Counter(map(tuple, table(spark, sf0001, "employee").select(*reports.QUASI_IDENTIFIERS).collect()))
    assert found.rows == people.total() and found.unique_raw == sum(n == 1 for n in people.values())
    assert 0 <= found.unique_masked <= found.rows
