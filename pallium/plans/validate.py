"""Checks run on a policy before any data is read.

:func:`policy_problems` lists every rule a masking job must refuse, using only
table schemas. :func:`check_policy` raises :class:`PolicyRefused` when there is
any, so a bad policy never starts reading or writing data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pallium.functions.declared import parse_declared
from pallium.sources.links import has_column
from pallium.sources.policy import (ANONYMIZATIONS, DEFAULT, PSEUDONYM, PSEUDONYM_PER_TABLE,
                                    RANDOM, SET_NULL, Rule)
from pallium.operators.masking import catalog_default

PROBLEMS = ("unknown_type", "null_on_not_null", "null_default_on_not_null", "missing_default",
            "no_generator", "duplicate_column", "unknown_column")


@dataclass(frozen=True)
class Problem:
    rule: Rule
    problem: str


class PolicyRefused(ValueError):
    def __init__(self, problems: Sequence[Problem]):
        self.problems = list(problems)
        text = "; ".join(f"rule {p.rule.rule_no} ({p.rule.table}.{p.rule.column}): {p.problem}"
                         for p in self.problems)
        super().__init__(f"policy refused: {text}")


def policy_problems(rules: Sequence[Rule], schemas: Mapping[str, T.StructType]) -> list[Problem]:
    """Every (rule, problem) of a policy, in rule order."""
    out: list[Problem] = []
    seen: set[tuple[str, str, str]] = set()
    for r in sorted(rules, key=lambda x: (x.policy, x.rule_no)):
        kind = r.anonymization
        schema = schemas.get(r.table)
        field = None
        if schema is not None and r.column in schema.fieldNames():
            field = schema[r.column]
        if kind not in ANONYMIZATIONS:
            out.append(Problem(r, "unknown_type"))
        if kind == SET_NULL and r.not_null:
            out.append(Problem(r, "null_on_not_null"))
        if kind == DEFAULT and r.not_null and r.default == "NULL":
            out.append(Problem(r, "null_default_on_not_null"))
        if kind == DEFAULT and r.default is None and (field is None or catalog_default(field) is None):
            out.append(Problem(r, "missing_default"))
        if kind in (RANDOM, PSEUDONYM, PSEUDONYM_PER_TABLE) and not r.declared.has_generator:
            out.append(Problem(r, "no_generator"))
        scope = (r.policy, r.table, r.column)
        if scope in seen:
            out.append(Problem(r, "duplicate_column"))
        seen.add(scope)
        if field is None:
            out.append(Problem(r, "unknown_column"))
    return out


def check_policy(rules: Sequence[Rule], schemas: Mapping[str, T.StructType]) -> None:
    problems = policy_problems(rules, schemas)
    if problems:
        raise PolicyRefused(problems)


def rule_problems(rules: DataFrame, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """One row per (rule, problem) of a rule table with any number of policies, as :func:`policy_problems` finds them."""
    has_generator = F.udf(lambda text: parse_declared(text).has_generator, "boolean")
    columns = {t: s.fieldNames() for t, s in schemas.items()}
    with_default = {t: [f.name for f in s if catalog_default(f) is not None] for t, s in schemas.items()}
    kind, default = F.coalesce("anonymization", F.lit("")), F.col("default_value")
    not_null = F.coalesce(F.col("nullable").rlike(r"(?i)^\s*NOT"), F.lit(False))
    earlier = Window.partitionBy("policy_name", "table_name", "column_name").orderBy("rule_no")

    def exists(among: Mapping[str, Sequence[str]]):
        return F.coalesce(has_column(among, "table_name", "column_name"), F.lit(False))

    found = {
        "unknown_type": ~kind.isin(*ANONYMIZATIONS),
        "null_on_not_null": (kind == SET_NULL) & not_null,
        "null_default_on_not_null": (kind == DEFAULT) & not_null & (default == "NULL"),
        "missing_default": (kind == DEFAULT) & default.isNull() & ~exists(with_default),
        "no_generator": kind.isin(RANDOM, PSEUDONYM, PSEUDONYM_PER_TABLE) & ~F.col("generated"),
        "duplicate_column": F.col("place") > 1,
        "unknown_column": ~exists(columns),
    }
    return (rules.dropDuplicates(["policy_name", "rule_no"])
            .withColumn("generated", has_generator("datatype")).withColumn("place", F.row_number().over(earlier))
            .select("policy_name", "rule_no", "table_name", "column_name",
                    F.explode(F.array(*(F.when(test, name) for name, test in found.items()))).alias("problem"))
            .where(F.col("problem").isNotNull()))
