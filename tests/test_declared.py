from pyspark.sql import types as T

from pallium.functions.declared import parse_declared, replacement_space


def test_integer_widths():
    assert parse_declared("tinyint").upper == 255
    assert parse_declared("tinyint").spark_type == T.ShortType()
    assert parse_declared("smallint").upper == 10**4
    assert parse_declared("int").upper == 10**9
    assert parse_declared("bigint").upper == 10**13


def test_decimal_and_money():
    d = parse_declared("decimal(38,6)")
    assert (d.precision, d.scale, d.int_digits) == (38, 6, 32)
    assert parse_declared("numeric(9,2)").spark_type == T.DecimalType(9, 2)
    m = parse_declared("money")
    assert m.spark_type == T.DecimalType(19, 4) and m.int_digits == 11
    s = parse_declared("smallmoney")
    assert s.spark_type == T.DecimalType(10, 4) and s.int_digits == 5


def test_types_without_generator():
    for text in ("decimal", "decimal(5)", "XML(SurveySchema)", "geography", "xml"):
        assert not parse_declared(text).has_generator, text


def test_strings_binary_and_aliases():
    assert parse_declared("nvarchar(max)").length == 4000
    assert parse_declared("varbinary(max)").length == 8000
    assert parse_declared("nchar(1)").length == 1
    assert parse_declared("NameStyle(bit)").family == "bit"
    assert parse_declared("time(7)").family == "time"
    assert parse_declared("datetime").spark_type == T.TimestampNTZType()


def test_replacement_spaces():
    assert replacement_space(parse_declared("bit")) == 2
    assert replacement_space(parse_declared("date")) == 7305
    assert replacement_space(parse_declared("datetime")) == 631152000
    assert replacement_space(parse_declared("time(7)")) == 86400
    assert replacement_space(parse_declared("money")) == 10.0**15
    assert replacement_space(parse_declared("smallmoney")) == 10.0**9
    assert replacement_space(parse_declared("nvarchar(15)")) == 69.0**15
