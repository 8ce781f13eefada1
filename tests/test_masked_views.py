"""Masked copies of single tables keep their rows, and their keys stay keys of the parent."""

from collections import Counter

import pytest

from pallium.jobs import columns, views


def values(spark, folder, name, column):
    return [r[0] for r in spark.read.parquet(f"{folder}/{name}.parquet").select(column).collect()]


@pytest.mark.parametrize("job, table, key, parent, parent_key", [
    (views.mask_business_entity_view, "business_entity", "business_entity_id", "business_entity", "business_entity_id"),
    (views.mask_retail_store_view, "retail_store", "business_entity_id", "business_entity", "business_entity_id"),
    (views.mask_department_history_view, "employee_department_history", "shift_id", "work_shift", "shift_id"),
], ids=["business_entity", "retail_store", "department_history"])
def test_masked_keys_are_keys_of_the_parent(spark, sf0001, job, table, key, parent, parent_key):
    masked = [r[0] for r in job(spark, sf0001).select(key).collect()]
    raw = values(spark, sf0001, table, key)
    assert masked and set(masked) <= set(values(spark, sf0001, parent, parent_key))
    # Equal keys stay equal and different ones different, so the sizes of groups stay.
    assert sorted(Counter(masked).values()) == sorted(Counter(raw).values())


def test_a_shuffled_column_keeps_its_values(spark, sf0001):
    masked = [r.gender for r in columns.mask_shuffle_own(spark, sf0001).select("gender").collect()]
    raw = values(spark, sf0001, "employee", "gender")
    assert set(masked) == set(raw) and masked.count(None) == raw.count(None)
    assert sorted(Counter(masked).values()) == sorted(Counter(raw).values())
