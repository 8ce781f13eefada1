import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pallium.functions.declared import parse_declared
from pallium.functions.keyed import derive_salt, digest
from pallium.functions.replace import STRING_ALPHABET, replacement


def draws(spark, type_text, n=400, salt="s"):
    df = spark.range(n).select(F.col("id"))
    d = digest(derive_salt("k", "test", salt), F.col("id").cast("string"))
    return [r.v for r in df.select(replacement(parse_declared(type_text), d).alias("v")).collect()]


@pytest.mark.parametrize("type_text,upper", [("tinyint", 255), ("smallint", 10**4), ("int", 10**9),
                                             ("bigint", 10**13)])
def test_integers_in_range(spark, type_text, upper):
    values = draws(spark, type_text)
    assert all(0 <= v < upper for v in values)
    assert len(set(values)) > 1


@pytest.mark.parametrize("type_text,p,s", [("decimal(4,4)", 4, 4), ("numeric(9,2)", 9, 2),
                                           ("decimal(38,6)", 38, 6), ("money", 19, 4),
                                           ("smallmoney", 10, 4), ("decimal(5,0)", 5, 0)])
def test_decimals_fill_precision_without_overflow(spark, type_text, p, s):
    declared = parse_declared(type_text)
    values = draws(spark, type_text)
    bound = Decimal(10) ** (declared.int_digits)
    assert all(v is not None and Decimal(0) <= v < bound for v in values)
    assert all(-v.as_tuple().exponent == s or s == 0 for v in values)


def test_floats(spark):
    assert all(0 <= v < 10**9 for v in draws(spark, "float"))
    assert all(0 <= v < 10**12 for v in draws(spark, "real"))


def test_dates_times(spark):
    lo, hi = dt.datetime(2000, 1, 1), dt.datetime(2019, 12, 31, 23, 59, 59)
    assert all(lo <= v <= hi and v.microsecond == 0 for v in draws(spark, "datetime"))
    assert all(lo.date() <= v <= hi.date() for v in draws(spark, "date"))
    times = draws(spark, "time(7)")
    assert all(len(t) == 8 and t[2] == ":" and t[5] == ":" for t in times)


def test_bits_are_fair(spark):
    values = draws(spark, "bit", n=4000)
    share = sum(values) / len(values)
    assert abs(share - 0.5) < 4 / len(values) ** 0.5


@pytest.mark.parametrize("type_text,n", [("nvarchar(15)", 15), ("nchar(1)", 1), ("nvarchar(50)", 50),
                                         ("nvarchar(max)", 4000)])
def test_text_exact_length_and_alphabet(spark, type_text, n):
    values = draws(spark, type_text, n=30)
    assert all(len(v) == n and set(v) <= set(STRING_ALPHABET) for v in values)
    assert len(STRING_ALPHABET) == 69 and " " not in STRING_ALPHABET and "_" not in STRING_ALPHABET


def test_binary_uuid_hierarchy(spark):
    assert all(len(v) == 16 for v in draws(spark, "varbinary(16)", n=20))
    assert all(len(v) == 8000 for v in draws(spark, "varbinary(max)", n=5))
    for g in draws(spark, "uniqueidentifier"):
        parts = g.split("-")
        assert [len(x) for x in parts] == [8, 4, 4, 4, 12] and g == g.lower()
        assert parts[2][0] == "4" and parts[3][0] in "89ab"
    for h in draws(spark, "hierarchyid"):
        assert len(h) <= 5 and int.from_bytes(h, "big") < 100000


def test_null_digest_gives_null(spark):
    df = spark.createDataFrame([(None,)], "v string")
    d = digest("salt", F.col("v"))
    for t in ("int", "nvarchar(15)", "nvarchar(max)", "money", "bit", "uniqueidentifier", "varbinary(4)"):
        assert df.select(replacement(parse_declared(t), d).alias("x")).first().x is None, t


def test_same_salt_same_values_other_salt_new_values(spark):
    assert draws(spark, "int", salt="a") == draws(spark, "int", salt="a")
    assert draws(spark, "int", salt="a") != draws(spark, "int", salt="b")


def test_short_text_computes_its_digest_outside_of_conditions(spark):
    """Spark computes a repeated digest once only outside of conditions; NULL still gives NULL for every type."""
    d = F.sha2(F.col("x"), 256)
    kinds = ["nvarchar(15)", "nvarchar(50)", "uniqueidentifier", "money", "datetime", "date", "time(7)", "float", "bit", "int",
             "varbinary(8)", "varbinary(max)", "hierarchyid"]
    df = spark.createDataFrame([(None,), ("a",)], "x string").select(
        *[replacement(parse_declared(k), d).alias(f"c{i}") for i, k in enumerate(kinds)])
    empty, full = sorted(df.collect(), key=lambda r: r.c0 is not None)
    assert all(v is None for v in empty) and all(v is not None for v in full)
    assert "CASE WHEN" not in df.select("c0")._jdf.queryExecution().optimizedPlan().toString()
