"""Masking policies.

A policy is an ordered list of rules, one per column: the table, the column, its
declared type and nullability, the anonymization to apply and an optional default
expression. Rule order is output column order. Policies arrive as a table
(``policy_name, rule_no, table_name, column_name, datatype, nullable,
anonymization, default_value``) or as tab-separated files with a header, read by
:func:`read_policy_files`. A policy is job configuration: it is small and is
held on the driver, never the data it describes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pallium.functions.declared import DeclaredType, parse_declared

# The nine anonymization types, spelled exactly as rules must name them.
KEEP = "None"
OMIT = "Omit"
DEFAULT = "Default value"
SET_NULL = "Set Null"
RANDOM = "Random"
PSEUDONYM = "RandomPseudonym"
PSEUDONYM_PER_TABLE = "RandomPseudonymPerTable"
SHUFFLE = "RandomFromSet"
STABLE_SHUFFLE = "RandomPseudonymFromSet"
ANONYMIZATIONS = (KEEP, OMIT, DEFAULT, SET_NULL, RANDOM, PSEUDONYM, PSEUDONYM_PER_TABLE,
                  SHUFFLE, STABLE_SHUFFLE)

POLICY_FILE_HEADER = ("TABLE_NAME", "COLUMN_NAME", "DATATYPE", "NULLABLE", "ANONYMIZATION",
                      "DEFAULT VALUE")


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    datatype: str
    nullable: str
    anonymization: str
    default: str | None = None
    rule_no: int = 0
    policy: str = ""

    @property
    def not_null(self) -> bool:
        return (self.nullable or "").strip().upper().startswith("NOT")

    @property
    def declared(self) -> DeclaredType:
        return parse_declared(self.datatype)

    @property
    def kept(self) -> bool:
        return self.anonymization != OMIT


def rule(table: str, column: str, datatype: str, anonymization: str, *, nullable: str = "NULL",
         default: str | None = None, rule_no: int = 0, policy: str = "") -> Rule:
    """Shorthand for building a rule in code."""
    return Rule(table, column, datatype, nullable, anonymization, default, rule_no, policy)


def numbered(rules: Iterable[Rule]) -> list[Rule]:
    """Give rules built in code consecutive rule numbers."""
    out = []
    for i, r in enumerate(rules, start=1):
        out.append(Rule(r.table, r.column, r.datatype, r.nullable, r.anonymization, r.default,
                        i, r.policy))
    return out


def rules_from_table(rules: DataFrame, policy_name: str) -> list[Rule]:
    """The rules of one policy, in rule order."""
    rows = (rules.where(F.col("policy_name") == policy_name)
            .select("policy_name", "rule_no", "table_name", "column_name", "datatype", "nullable",
                    "anonymization", "default_value")
            .dropDuplicates(["policy_name", "rule_no"])
            .orderBy("rule_no").collect())
    return [Rule(r.table_name, r.column_name, r.datatype, r.nullable, r.anonymization,
                 r.default_value, int(r.rule_no), r.policy_name) for r in rows]


class PolicyFileError(ValueError):
    """A policy file has malformed lines."""


def read_policy_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read tab-separated policy files into the rule table layout.

    Each file has the header line of :data:`POLICY_FILE_HEADER`, fields are read by
    position, a field may be double-quoted, an empty default is NULL and the text
    ``NULL`` stays text. The policy name is the file name without extension;
    ``rule_no`` is the line number after the header, from 1. A line with other
    than six fields fails the read, naming only line numbers.
    """
    fields = ", ".join(f"f{i} string" for i in range(6)) + ", _bad string"
    options = {"sep": "\t", "columnNameOfCorruptRecord": "_bad"}
    frames = []
    for path in paths:
        name = os.path.splitext(os.path.basename(path.rstrip("/")))[0]
        # Read as text, since the CSV reader skips blank lines and so shifts the numbers after them.
        lines = spark.read.text(path).withColumn("_seq", F.monotonically_increasing_id()).select(
            "value", (F.row_number().over(Window.orderBy("_seq")) - 1).alias("rule_no"))
        frames.append(lines.where(F.col("rule_no") > 0).select(
            F.lit(name).alias("policy_name"), "rule_no", (F.trim("value") == "").alias("blank"),
            F.from_csv("value", fields, options).alias("row")).select("policy_name", "rule_no", "blank", "row.*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out = out.cache()
    bad = out.where(F.col("_bad").isNotNull() | F.col("blank")).select("policy_name", "rule_no") \
        .orderBy("policy_name", "rule_no").collect()
    if bad:
        where = ", ".join(f"{r.policy_name} line {r.rule_no}" for r in bad)
        out.unpersist()
        raise PolicyFileError(f"policy lines without exactly six fields: {where}")
    return out.select(
        "policy_name", "rule_no", F.col("f0").alias("table_name"), F.col("f1").alias("column_name"),
        F.col("f2").alias("datatype"), F.col("f3").alias("nullable"),
        F.col("f4").alias("anonymization"), F.col("f5").alias("default_value"))
