"""Plan shapes: no Python in the row path, no single-task step over a domain, pruned scans, hidden salts."""

import contextlib
import datetime as dt
import io
import re

from pallium.config import MaskSettings
from pallium.jobs import columns
from pallium.jobs.common import database_masker
from pallium.operators.permute import domain, permutation_map


def plan_of(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_masked_table_has_no_python_and_gathers_only_bucket_counts(spark, sf001):
    masker, _ = database_masker(spark, sf001, "plan_check",
                                settings=MaskSettings("k", "r", dt.datetime(2024, 1, 1)))
    for table in ("sales_order", "employee", "retail_store"):
        text = plan_of(masker.masked_frame(table), "simple")
        assert "PythonUDF" not in text and "EvalPython" not in text
        lines = text.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert re.search(r"HashAggregate\(keys=\[([^\]]*, )?_b", lines[i + 1]), table


def test_permutation_gathers_only_bucket_counts(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/sales_order.parquet")
    text = plan_of(permutation_map(domain(orders, "sales_order_id"), "salt"), "simple")
    lines = text.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(singles) == 2
    for i in singles:
        assert re.search(r"HashAggregate\(keys=\[([^\]]*, )?_b", lines[i + 1])


def test_omitted_columns_are_not_read(spark, sf001):
    text = plan_of(columns.policy_column_projection(spark, sf001))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("demographics" not in line for line in read)
    assert "name" in read[0]


def test_salts_are_redacted(spark, sf001):
    masker, _ = database_masker(spark, sf001, "plan_check")
    text = plan_of(masker.masked_frame("sales_order"), "extended")
    assert "pallium-salt-" not in text or not re.search(r"pallium-salt-[0-9a-f]{64}", text)
