"""Shared setup of the masking jobs over an operational database folder.

A database folder holds one Parquet file per table (``<name>.parquet``), plus
the policy table ``mask_rules`` and the foreign-key table ``fk_links``. Each job
takes the folder as an argument.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pallium.config import MaskSettings, run_folder, settings_from_session
from pallium.plans.database import DatabaseMasker
from pallium.sources.links import links_from_table
from pallium.sources.map_store import MapStore
from pallium.sources.policy import rules_from_table

# The eight tables of the operational HR and sales database.
DATA_TABLES = ("business_entity", "employee", "sales_person", "retail_store",
               "employee_department_history", "work_shift", "special_offer", "sales_order")

STANDARD_POLICY = "standard"

# Shuffled columns whose masked copies must hold every value as often as the originals do.
KEEP_COUNTS = (("special_offer", "category"), ("special_offer", "min_qty"),
               ("sales_person", "commission_pct"), ("work_shift", "name"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str,
                names: Sequence[str] = DATA_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def map_store_for(spark: SparkSession, job: str) -> tuple[MapStore, str]:
    """The map store (``spark.pallium.mapStore`` if set, else one per run) and the run folder."""
    folder = run_folder(spark, job)
    root = spark.conf.get("spark.pallium.mapStore", None) or f"{folder}/maps"
    return MapStore(spark, root), folder


def database_masker(spark: SparkSession, data_dir: str, job: str, *,
                    policy: str = STANDARD_POLICY, settings: MaskSettings | None = None,
                    store: MapStore | None = None, resolve: str = "one_hop",
                    unmatched: str = "leave_out",
                    tables: dict[str, DataFrame] | None = None) -> tuple[DatabaseMasker, str]:
    """A masker of the database folder under one policy of its ``mask_rules``, and its run folder."""
    settings = settings or settings_from_session(spark)
    folder = run_folder(spark, job)
    if store is None:
        root = spark.conf.get("spark.pallium.mapStore", None) or f"{folder}/maps"
        store = MapStore(spark, root)
    tables = tables or read_tables(spark, data_dir)
    rules = rules_from_table(read_table(spark, data_dir, "mask_rules"), policy)
    links = links_from_table(read_table(spark, data_dir, "fk_links"))
    masker = DatabaseMasker(spark, tables, rules, links, settings, store, resolve=resolve,
                            unmatched=unmatched, keep_counts=KEEP_COUNTS)
    return masker, folder
