from pyspark.sql import types as T

from pallium.plans.validate import policy_problems, rule_problems
from pallium.sources.links import ForeignKey, classify_links, graded_links, key_roots, parents, resolve_root
from pallium.sources.policy import Rule

SCHEMAS = {
    "emp": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                         T.StructField("boss", T.LongType())]),
    "dept": T.StructType([T.StructField("id", T.LongType()), T.StructField("head", T.LongType())]),
}


def r(no, table, column, datatype, nullable, kind, default=None):
    return Rule(table, column, datatype, nullable, kind, default, no, "p")


def test_every_refusal(spark):
    rules = [r(1, "emp", "id", "bigint", "NOT NULL", "randomfromset"),
             r(2, "emp", "name", "nvarchar(5)", "NOT NULL", "Set Null"),
             r(3, "emp", "name", "nvarchar(5)", "NOT NULL", "Default value", "NULL"),
             r(4, "emp", "boss", "bigint", "NULL", "Default value"),
             r(5, "dept", "head", "XML(x)", "NULL", "Random"),
             r(6, "dept", "id", "decimal", "NULL", "RandomPseudonym"),
             r(7, "emp", "missing", "int", "NULL", "None"),
             r(8, "emp", "id", "bigint", "NULL", "None "),
             r(9, "dept", "head", "bigint", "NULL", "Omit")]
    got = {(p.rule.rule_no, p.problem) for p in policy_problems(rules, SCHEMAS)}
    assert got == {(1, "unknown_type"), (2, "null_on_not_null"), (3, "null_default_on_not_null"),
                   (3, "duplicate_column"), (4, "missing_default"), (5, "no_generator"),
                   (6, "no_generator"), (7, "unknown_column"), (8, "unknown_type"),
                   (8, "duplicate_column"), (9, "duplicate_column")}
    table = spark.createDataFrame(
        [(x.policy, x.rule_no, x.table, x.column, x.datatype, x.nullable, x.anonymization, x.default) for x in rules],
        "policy_name string, rule_no int, table_name string, column_name string, datatype string, "
        "nullable string, anonymization string, default_value string")
    found = rule_problems(table.union(table), SCHEMAS).collect()
    assert len(found) == len(got) and {(x.rule_no, x.problem) for x in found} == got


def test_valid_policy_has_no_problems():
    rules = [r(1, "emp", "id", "bigint", "NOT NULL", "RandomPseudonymFromSet"),
             r(2, "emp", "name", "nvarchar(5)", "NULL", "Set Null"),
             r(3, "dept", "id", "bigint", "NOT NULL", "Default value", "newid()")]
    assert policy_problems(rules, SCHEMAS) == []


LINK_TABLE = ("link_no int, referencing_table string, referencing_column string, "
              "referenced_table string, referenced_column string")


def link_table(spark, links):
    return spark.createDataFrame([(x.link_no, *x.child, *x.parent) for x in links], LINK_TABLE)


def test_link_classification_order(spark):
    links = [ForeignKey(1, "emp", "boss", "emp", "id"),
             ForeignKey(2, "emp", "boss, name", "emp", "id, name"),
             ForeignKey(3, "emp", "boss", "office", "id"),
             ForeignKey(4, "emp", "nope", "emp", "id"),
             ForeignKey(5, "emp", "boss", "emp", "id"),
             ForeignKey(6, "emp", "boss", "dept", "id"),
             ForeignKey(7, "dept", "head", "emp", "id")]
    assert classify_links(links, SCHEMAS) == {1: "ok", 2: "composite", 3: "unknown_table",
                                              4: "unknown_column", 5: "repeated", 6: "conflict", 7: "ok"}
    assert {x.link_no: x.status for x in graded_links(link_table(spark, links), SCHEMAS).collect()} == \
        classify_links(links, SCHEMAS)


def test_key_roots_of_chains_and_cycles(spark):
    links = [ForeignKey(1, "c", "x", "b", "y"), ForeignKey(2, "b", "y", "a", "z"), ForeignKey(3, "d", "v", "e", "w"),
             ForeignKey(4, "e", "w", "d", "v"), ForeignKey(5, "f", "u", "d", "v")]
    graded = link_table(spark, links).selectExpr("*", "'ok' AS status")
    assert {tuple(x) for x in key_roots(graded).collect()} == {
        ("c", "x", "a", "z", 2), ("b", "y", "a", "z", 1), ("d", "v", None, None, None),
        ("e", "w", None, None, None), ("f", "u", None, None, None)}


def test_root_resolution_counts_hops():
    links = [ForeignKey(1, "c", "x", "b", "y"), ForeignKey(2, "b", "y", "a", "z")]
    assert resolve_root(("c", "x"), parents(links)) == (("a", "z"), 2)
    assert resolve_root(("a", "z"), parents(links)) == (("a", "z"), 0)
