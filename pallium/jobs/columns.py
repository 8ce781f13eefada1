"""Column masking jobs: each applies one kind of rule to columns of the database.

These jobs take a database folder (see :mod:`pallium.jobs.common`) and return
row-level output keyed by a source column, so the effect of one rule type can be
inspected on real tables: pass-through, omission, nulls, defaults, random
values of every declared type, pseudonyms and shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.config import MaskSettings, settings_from_session
from pallium.functions.declared import parse_declared
from pallium.functions.keyed import quote
from pallium.jobs.common import map_store_for, read_table, read_tables
from pallium.jobs.reports import union_all
from pallium.operators.collation import collated_pseudonym, collated_shuffle, shuffle_collated
from pallium.operators.maps import apply_map, pseudonym
from pallium.operators.masking import project_policy_columns
from pallium.plans.database import DatabaseMasker, global_salt, perm_salt, scoped_salt
from pallium.sources.links import links_from_table
from pallium.sources.policy import (DEFAULT, KEEP, OMIT, PSEUDONYM_PER_TABLE, RANDOM, SET_NULL, SHUFFLE,
                                    STABLE_SHUFFLE, Rule, numbered, rule, rules_from_table)

# Expected results of the deterministic column jobs, over the raw tables.
MASK_KEEP_SQL = "SELECT business_entity_id, territory_id FROM sales_person"
MASK_OMIT_SQL = "SELECT business_entity_id FROM employee"
MASK_SET_NULL_SQL = ("SELECT business_entity_id, CAST(NULL AS SMALLINT) AS organization_level "
                     "FROM employee")
MASK_DEFAULT_CONFIGURED_SQL = ("SELECT sales_order_id, revision_number, 'masked' AS comment "
                               "FROM sales_order")
POLICY_COLUMN_PROJECTION_SQL = ("SELECT business_entity_id, name, sales_person_id, rowguid, "
                                "modified_date FROM retail_store")


def mask_columns(spark: SparkSession, df: DataFrame, table: str, rules: Sequence[Rule], *,
                 tables: dict[str, DataFrame] | None = None, links=(), job: str = "mask_columns",
                 settings: MaskSettings | None = None, unmatched: str = "leave_out") -> DataFrame:
    """Mask one table under rules given in code; other tables serve as shuffle domains."""
    all_tables = dict(tables or {})
    all_tables[table] = df
    store, _ = map_store_for(spark, job)
    masker = DatabaseMasker(spark, all_tables, numbered(rules), links,
                            settings or settings_from_session(spark), store, unmatched=unmatched)
    out = masker.masked_frame(table)
    if out is None:
        raise ValueError(f"every column of {table} is omitted")
    return out


def _employee_rules(**kinds: tuple[str, str]) -> list[Rule]:
    out = [rule("employee", "business_entity_id", "bigint", KEEP, nullable="NOT NULL")]
    out += [rule("employee", c, t, k) for c, (t, k) in kinds.items()]
    return out


def mask_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """``None`` passes a column through exactly as stored, NULLs included."""
    df = read_table(spark, data_dir, "sales_person")
    return mask_columns(spark, df, "sales_person", [
        rule("sales_person", "business_entity_id", "bigint", KEEP, nullable="NOT NULL"),
        rule("sales_person", "territory_id", "int", KEEP),
    ], job="mask_keep")


def mask_omit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Omit`` removes columns; a table with every column omitted has no output at all."""
    employee = read_table(spark, data_dir, "employee")
    work_shift = read_table(spark, data_dir, "work_shift")
    rules = [rule("employee", "business_entity_id", "bigint", KEEP, nullable="NOT NULL")]
    rules += [rule("employee", c, "nvarchar(50)", OMIT) for c in employee.columns
              if c != "business_entity_id"]
    rules += [rule("work_shift", c, "nvarchar(50)", OMIT) for c in work_shift.columns]
    store, _ = map_store_for(spark, "mask_omit")
    masker = DatabaseMasker(spark, {"employee": employee, "work_shift": work_shift},
                            numbered(rules), [], settings_from_session(spark), store)
    if masker.mask("work_shift") is not None:
        raise AssertionError("a table with every column omitted must have no output")
    return masker.masked_frame("employee")


def mask_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Set Null`` gives NULL of the declared type; refused on NOT NULL columns."""
    df = read_table(spark, data_dir, "employee")
    return mask_columns(spark, df, "employee", [
        rule("employee", "business_entity_id", "bigint", KEEP, nullable="NOT NULL"),
        rule("employee", "organization_level", "smallint", SET_NULL, nullable="NULL"),
    ], job="mask_set_null")


def mask_default_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Default value`` with a configured expression replaces every value, NULLs included."""
    df = read_table(spark, data_dir, "sales_order")
    return mask_columns(spark, df, "sales_order", [
        rule("sales_order", "sales_order_id", "bigint", KEEP, nullable="NOT NULL"),
        rule("sales_order", "revision_number", "smallint", KEEP, nullable="NOT NULL"),
        rule("sales_order", "comment", "nvarchar(max)", DEFAULT, default="'masked'"),
    ], job="mask_default_configured")


def mask_default_catalog(spark: SparkSession, employee: DataFrame) -> DataFrame:
    """``Default value`` with no configured default uses the schema's declared defaults.

    ``employee`` must carry ``CURRENT_DEFAULT`` metadata on the defaulted columns;
    a missing one refuses the job before any row is read.
    """
    return mask_columns(spark, employee, "employee", [
        rule("employee", "business_entity_id", "bigint", KEEP, nullable="NOT NULL"),
        rule("employee", "vacation_hours", "smallint", DEFAULT, nullable="NOT NULL"),
        rule("employee", "current_flag", "bit", DEFAULT, nullable="NOT NULL"),
        rule("employee", "modified_date", "datetime", DEFAULT, nullable="NOT NULL"),
    ], job="mask_default_catalog")


def mask_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Random`` draws a fresh value per row of each column's declared type."""
    df = read_table(spark, data_dir, "employee")
    return mask_columns(spark, df, "employee", _employee_rules(
        birth_date=("date", RANDOM), vacation_hours=("smallint", RANDOM),
        current_flag=("bit", RANDOM), organization_node=("hierarchyid", RANDOM)), job="mask_random")


def _pseudonym_pairs(spark, data_dir, columns, declared_text, salt_of) -> DataFrame:
    declared = parse_declared(declared_text)
    frames = []
    tables = read_tables(spark, data_dir, sorted({t for t, _ in columns}))
    for t, c in columns:
        df = tables[t]
        col = F.col(quote(c))
        frames.append(df.where(col.isNotNull()).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), col.alias("fromvalue")).distinct()
            .select("table_name", "column_name", "fromvalue",
                    pseudonym(F.col("fromvalue"), df.schema[c].dataType, declared,
                              salt_of(t, c)).alias("tovalue")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def mask_pseudonym_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """``RandomPseudonym``: one replacement per value shared by every datetime column."""
    key = settings_from_session(spark).key
    columns = [("sales_order", "order_date"), ("sales_order", "ship_date"),
               ("special_offer", "start_date"), ("sales_person", "modified_date")]
    return _pseudonym_pairs(spark, data_dir, columns, "datetime",
                            lambda t, c: global_salt(key, "datetime"))


def mask_pseudonym_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """``RandomPseudonymPerTable``: replacements consistent within one table column only."""
    key = settings_from_session(spark).key
    pairs = _pseudonym_pairs(spark, data_dir, [("sales_order", "account_number")], "nvarchar(15)",
                             lambda t, c: scoped_salt(key, t, c))
    return pairs.select("fromvalue", "tovalue")


def mask_shuffle_own(spark: SparkSession, data_dir: str) -> DataFrame:
    """``RandomFromSet`` without a foreign key: a fresh permutation of the column's own values."""
    df = read_table(spark, data_dir, "employee")
    return mask_columns(spark, df, "employee", _employee_rules(gender=("nchar(1)", SHUFFLE)),
                        job="mask_shuffle_own")


def mask_shuffle_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """``RandomFromSet`` on a foreign key: a fresh permutation of all the parent's keys."""
    tables = read_tables(spark, data_dir, ["retail_store", "business_entity"])
    links = links_from_table(read_table(spark, data_dir, "fk_links"))
    store, _ = map_store_for(spark, "mask_shuffle_fk")
    masker = DatabaseMasker(spark, tables, numbered([
        rule("retail_store", "business_entity_id", "bigint", SHUFFLE, nullable="NOT NULL")]),
        links, settings_from_session(spark), store)
    lookup = masker.fresh_shuffle("retail_store", "business_entity_id")
    keys = tables["retail_store"].select("business_entity_id",
                                         F.col("business_entity_id").alias("masked_id"))
    return apply_map(keys, "masked_id", lookup.pairs, unmatched="leave_out")


def mask_stable_shuffle_own(spark: SparkSession, data_dir: str) -> DataFrame:
    """``RandomPseudonymFromSet`` without a foreign key: the stored map of the column's values."""
    tables = read_tables(spark, data_dir, ["sales_order"])
    store, _ = map_store_for(spark, "mask_stable_shuffle_own")
    masker = DatabaseMasker(spark, tables, numbered([
        rule("sales_order", "sales_order_id", "bigint", STABLE_SHUFFLE, nullable="NOT NULL")]),
        [], settings_from_session(spark), store)
    return masker.stable_shuffle("sales_order", "sales_order_id").pairs


def mask_stable_shuffle_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every foreign key to sales_person goes through one stored shuffle of the parent's keys."""
    tables = read_tables(spark, data_dir, ["sales_order", "retail_store", "sales_person"])
    links = links_from_table(read_table(spark, data_dir, "fk_links"))
    store, _ = map_store_for(spark, "mask_stable_shuffle_fk")
    masker = DatabaseMasker(spark, tables, numbered([
        rule("sales_order", "sales_person_id", "bigint", STABLE_SHUFFLE),
        rule("retail_store", "sales_person_id", "bigint", STABLE_SHUFFLE)]),
        links, settings_from_session(spark), store)
    frames = []
    for t in ("sales_order", "retail_store"):
        lookup = masker.stable_shuffle(t, "sales_person_id")
        values = tables[t].select(F.col("sales_person_id").alias("fromvalue")) \
            .where(F.col("fromvalue").isNotNull()).distinct()
        frames.append(values.join(lookup.pairs, "fromvalue")
                      .select(F.lit(t).alias("table_name"), "fromvalue", "tovalue"))
    return frames[0].unionByName(frames[1])


def _replace(spark, data_dir, table, key, key_type, columns, job) -> DataFrame:
    df = read_table(spark, data_dir, table)
    rules = [rule(table, key, key_type, KEEP, nullable="NOT NULL")]
    rules += [rule(table, c, t, RANDOM) for c, t in columns]
    return mask_columns(spark, df, table, rules, job=job)


def replace_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers in [0, N) by declared width: tinyint 255, smallint 10^4, int 10^9, bigint 10^13."""
    return _replace(spark, data_dir, "sales_order", "sales_order_id", "bigint",
                    [("status", "tinyint"), ("revision_number", "smallint"),
                     ("special_offer_id", "int"), ("customer_store_id", "bigint")], "replace_integer")


def replace_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimals uniform in [0, 10^(p-s)) at scale s, never past their precision."""
    return _replace(spark, data_dir, "special_offer", "special_offer_id", "int",
                    [("discount_pct", "decimal(4,4)"), ("min_qty", "numeric(9,2)"),
                     ("max_qty", "decimal(38,6)")], "replace_decimal")


def replace_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in [0, 10^11) and smallmoney in [0, 10^5), four decimals."""
    return _replace(spark, data_dir, "sales_person", "business_entity_id", "bigint",
                    [("sales_ytd", "money"), ("sales_quota", "money"),
                     ("commission_pct", "smallmoney")], "replace_money")


def replace_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """float gives a double in [0, 10^9); real a float in [0, 10^12)."""
    return _replace(spark, data_dir, "employee", "business_entity_id", "bigint",
                    [("vacation_hours", "float"), ("sick_leave_hours", "real")], "replace_float")


def replace_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole second of 2000-2019 as a date, a timestamp or an ``HH:mm:ss`` time."""
    return _replace(spark, data_dir, "employee", "business_entity_id", "bigint",
                    [("birth_date", "date"), ("modified_date", "datetime"), ("hire_date", "time(7)")],
                    "replace_datetime")


def replace_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fair coin per row for bit columns."""
    return _replace(spark, data_dir, "employee", "business_entity_id", "bigint",
                    [("salaried_flag", "bit"), ("current_flag", "bit")], "replace_boolean")


def replace_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """New version-4 GUIDs, lower-case."""
    return _replace(spark, data_dir, "business_entity", "business_entity_id", "bigint",
                    [("rowguid", "uniqueidentifier")], "replace_uuid")


def replace_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short opaque byte strings for hierarchy ids."""
    return _replace(spark, data_dir, "employee", "business_entity_id", "bigint",
                    [("organization_node", "hierarchyid")], "replace_hierarchy")


def replace_random(spark: SparkSession, df: DataFrame, table: str, key: str, key_type: str,
                   columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Random replacement of ``columns`` (name, declared type) of any frame, keyed by ``key``."""
    rules = [rule(table, key, key_type, KEEP, nullable="NOT NULL")]
    rules += [rule(table, c, t, RANDOM) for c, t in columns]
    return mask_columns(spark, df, table, rules, job=f"replace_{table}")


def policy_column_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """retail_store with only the columns policy ``standard`` keeps, in rule order, unchanged."""
    rules = rules_from_table(read_table(spark, data_dir, "mask_rules"), "standard")
    return project_policy_columns(read_table(spark, data_dir, "retail_store"), rules, "retail_store")


def mask_collated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replacements of every text column that policy ``standard`` shuffles or gives per-column pseudonyms.

    Texts that differ in case or trailing blanks alone count as one value, as in the
    source database. One row per column and spelling.
    """
    key, parts = settings_from_session(spark).key, []
    for r in rules_from_table(read_table(spark, data_dir, "mask_rules"), "standard"):
        if r.declared.family != "string" or r.anonymization not in (SHUFFLE, STABLE_SHUFFLE, PSEUDONYM_PER_TABLE):
            continue
        c = F.col(quote(r.column))
        values = read_table(spark, data_dir, r.table).where(c.isNotNull()).select(c.alias("value")).distinct()
        spellings = values.select(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                                  F.col("value").alias("fromvalue"), F.col("value").alias("tovalue"))
        if r.anonymization == PSEUDONYM_PER_TABLE:
            parts.append(spellings.withColumn("tovalue", collated_pseudonym(
                F.col("tovalue"), r.declared, scoped_salt(key, r.table, r.column))))
        else:
            parts.append(shuffle_collated(spellings, "tovalue", collated_shuffle(values, perm_salt(key, (r.table, r.column)))))
    return union_all(parts)
