"""Declared foreign keys.

A link says that ``table.column`` holds keys of ``parent_table.parent_column``.
Links decide which map a shuffled key column shares with its parent, so that
masked children still join masked parents. Declared link lists are often dirty:
composite keys written as one comma list, repeats, links to tables that do not
exist, and columns given two parents. :func:`classify_links` grades every link
from table schemas alone; only links graded ``ok`` are ever followed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OK = "ok"


@dataclass(frozen=True)
class ForeignKey:
    link_no: int
    table: str
    column: str
    parent_table: str
    parent_column: str

    @property
    def child(self) -> tuple[str, str]:
        return (self.table, self.column)

    @property
    def parent(self) -> tuple[str, str]:
        return (self.parent_table, self.parent_column)


def links_from_table(links: DataFrame) -> list[ForeignKey]:
    rows = (links.select("link_no", "referencing_table", "referencing_column", "referenced_table",
                         "referenced_column").dropDuplicates(["link_no"]).orderBy("link_no").collect())
    return [ForeignKey(int(r.link_no), r.referencing_table, r.referencing_column,
                       r.referenced_table, r.referenced_column) for r in rows]


def classify_links(links: Sequence[ForeignKey],
                   schemas: Mapping[str, T.StructType]) -> dict[int, str]:
    """Status of each link: composite, unknown_table, unknown_column, repeated, conflict or ok.

    The first status that applies wins, checked in that order, links in link_no order.
    """
    status: dict[int, str] = {}
    seen: set[tuple[str, str, str, str]] = set()
    usable_parent: dict[tuple[str, str], tuple[str, str]] = {}
    for link in sorted(links, key=lambda x: x.link_no):
        fields = (link.table, link.column, link.parent_table, link.parent_column)
        if "," in link.column or "," in link.parent_column:
            s = "composite"
        elif link.table not in schemas or link.parent_table not in schemas:
            s = "unknown_table"
        elif (link.column not in schemas[link.table].fieldNames()
              or link.parent_column not in schemas[link.parent_table].fieldNames()):
            s = "unknown_column"
        elif fields in seen:
            s = "repeated"
        elif link.child in usable_parent and usable_parent[link.child] != link.parent:
            s = "conflict"
        else:
            s = OK
            usable_parent.setdefault(link.child, link.parent)
        seen.add(fields)
        status[link.link_no] = s
    return status


def parents(usable: Sequence[ForeignKey]) -> dict[tuple[str, str], tuple[str, str]]:
    """One-hop parent of each referencing column."""
    out: dict[tuple[str, str], tuple[str, str]] = {}
    for link in usable:
        out.setdefault(link.child, link.parent)
    return out


class CyclicLinks(ValueError):
    """Following links from a column comes back to a column already visited."""


def resolve_root(column: tuple[str, str],
                 parent_of: Mapping[tuple[str, str], tuple[str, str]]) -> tuple[tuple[str, str], int]:
    """Follow links from ``column`` to the column that references nothing.

    Returns the root and the number of links followed; raises :class:`CyclicLinks`
    when a chain revisits a column.
    """
    seen = {column}
    current, hops = column, 0
    while current in parent_of:
        current = parent_of[current]
        hops += 1
        if current in seen:
            raise CyclicLinks(f"foreign keys from {column[0]}.{column[1]} form a cycle")
        seen.add(current)
    return current, hops


def has_column(columns: Mapping[str, Sequence[str]], table: str, column: str) -> Column:
    """Whether the column named by two text columns exists in ``columns``; NULL if its table doesn't."""
    known = F.create_map(*(x for t, names in columns.items() for x in (F.lit(t), F.array(*map(F.lit, names)))))
    return F.array_contains(F.try_element_at(known, F.col(table)), F.coalesce(F.col(column), F.lit("")))


def graded_links(links: DataFrame, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """``links`` with a ``status`` each, by the rules of :func:`classify_links`, for link tables of any size.

    Of the links that name existing columns, the first from a column is the usable one.
    """
    columns = {t: s.fieldNames() for t, s in schemas.items()}
    child = ["referencing_table", "referencing_column"]
    parent = ["referenced_table", "referenced_column"]
    child_known, parent_known = has_column(columns, *child), has_column(columns, *parent)
    fault = (F.when(F.col(child[1]).contains(",") | F.col(parent[1]).contains(","), "composite")
             .when(child_known.isNull() | parent_known.isNull(), "unknown_table")
             .when(~child_known | ~parent_known, "unknown_column"))

    def place(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy("link_no"))

    return (links.dropDuplicates(["link_no"]).withColumn("fault", fault)
            .withColumn("repeat", place("fault", *child, *parent)).withColumn("choice", place("fault", *child))
            .withColumn("status", F.coalesce("fault", F.when(F.col("repeat") > 1, "repeated")
                                             .when(F.col("choice") > 1, "conflict").otherwise(OK)))
            .drop("fault", "repeat", "choice"))


KEY_ROOTS_SQL = """
WITH RECURSIVE walk(child, reached, passed) AS (
  SELECT child, parent, array(child) FROM {steps}
  UNION ALL
  SELECT w.child, s.parent, array_append(w.passed, w.reached)
  FROM walk w JOIN {steps} s ON s.child = w.reached
  WHERE NOT array_contains(w.passed, w.reached)
), ends AS (
  SELECT child, max_by(struct(reached, passed), size(passed)) AS last FROM walk GROUP BY child
)
SELECT child.t AS table_name, child.c AS column_name,
       if(cyclic, NULL, last.reached.t) AS root_table, if(cyclic, NULL, last.reached.c) AS root_column,
       if(cyclic, NULL, size(last.passed)) AS hops
FROM (SELECT *, array_contains(last.passed, last.reached) AS cyclic FROM ends)
"""


def key_roots(graded: DataFrame) -> DataFrame:
    """The root and the number of links to it of each column with a usable link; NULL if its chain is a cycle."""
    steps = graded.where(F.col("status") == OK).select(
        F.struct(F.col("referencing_table").alias("t"), F.col("referencing_column").alias("c")).alias("child"),
        F.struct(F.col("referenced_table").alias("t"), F.col("referenced_column").alias("c")).alias("parent"))
    return graded.sparkSession.sql(KEY_ROOTS_SQL, steps=steps)
