import os

import pytest

from pallium.sources.policy import PolicyFileError, read_policy_files

HEADER = "TABLE_NAME\tCOLUMN_NAME\tDATATYPE\tNULLABLE\tANONYMIZATION\tDEFAULT VALUE"


def write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write("\r\n".join([HEADER, *lines]) + "\r\n")
    return path


def test_reads_fields_by_position(spark, scratch):
    path = write(scratch, "standard.tsv", [
        "emp\tid\tbigint\tNOT NULL\tNone\t",
        'emp\tpay\t"decimal(19,4)"\tNULL\tRandom\t',
        "emp\tnote\tnvarchar(5)\tNULL\tNone \tNULL",
        "emp\twhen\tdatetime\tNOT NULL\tDefault value\tgetdate()",
    ])
    rows = read_policy_files(spark, [path]).orderBy("rule_no").collect()
    assert [r.rule_no for r in rows] == [1, 2, 3, 4]
    assert rows[0].policy_name == "standard" and rows[0].default_value is None
    assert rows[1].datatype == "decimal(19,4)"
    assert rows[2].anonymization == "None " and rows[2].default_value == "NULL"
    assert rows[3].default_value == "getdate()"


@pytest.mark.parametrize("bad", ["emp\tid\tbigint\tNOT NULL\tNone", "emp\tid\tbigint\tNOT NULL\tNone\t\textra"])
def test_wrong_field_count_fails_naming_the_line(spark, scratch, bad):
    # The value "secret-7" is made up for the test; it must not appear in the error.
    path = write(scratch, "p.tsv", ["emp\tid\tbigint\tNOT NULL\tNone\t", bad.replace("id", "secret-7")])
    with pytest.raises(PolicyFileError) as err:
        read_policy_files(spark, [path])
    assert "line 2" in str(err.value) and "secret-7" not in str(err.value)


def test_a_blank_line_fails_under_its_own_number(spark, scratch):
    rule = "emp\tid\tbigint\tNOT NULL\tNone\t"
    path = write(scratch, "gaps.tsv", [rule, "", rule, *[""] * 25])
    with pytest.raises(PolicyFileError) as err:
        read_policy_files(spark, [path])
    assert "gaps line 2," in str(err.value) and "line 3," not in str(err.value) and "line 28" in str(err.value)
