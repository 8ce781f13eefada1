"""Delivering masked orders load by load, while orders with unknown parents wait.

A load's masked rows are a folder of their own that never changes. Rows whose store
or sales person hasn't arrived yet wait, unmasked, in a quarantine beside the map
store; each load leaves the next state of it. The first load by which all parents
of a row are known delivers the row.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.jobs.reports import union_all
from pallium.operators.masking import finish
from pallium.plans.database import DatabaseMasker
from pallium.sources import files

_LOAD = r"load-(\d+)-"


def _loads(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each load whose write into ``root`` committed."""
    found = {}
    for sub in files.subfolders(spark, root):
        if files.committed(spark, f"{root}/{sub}"):
            found.setdefault(int(re.match(_LOAD, sub).group(1)), f"{root}/{sub}")
    return found


def _write(rows: DataFrame, root: str, load: int) -> None:
    """Write a load's rows into a new folder, so that one left by a stopped job is no hindrance."""
    rows.write.parquet(files.made(f"{root}/load-{load}-{uuid.uuid4().hex[:12]}"))


def delivered(spark: SparkSession, copy: str) -> DataFrame:
    """All delivered rows with ``load``, the load that brought them."""
    rows = spark.read.parquet(*_loads(spark, copy).values())
    return rows.select("*", F.regexp_extract("_metadata.file_path", _LOAD, 1).cast("int").alias("load"))


def waiting(spark: SparkSession, quarantine: str, before: int | None = None) -> DataFrame | None:
    """The rows that wait after the last load, or after the last one earlier than load ``before``."""
    done = {n: path for n, path in _loads(spark, quarantine).items() if before is None or n < before}
    return spark.read.parquet(done[max(done)]) if done else None


def deliver(masker: DatabaseMasker, table: str, load: int, copy: str, quarantine: str) -> None:
    """Mask a load of ``table`` into ``copy``, together with the rows that waited for it.

    ``masker`` holds the tables as this load brought them; its stored maps grow by
    what is new and keep every pair. A load that was delivered is left alone. One
    that stopped half-way starts from the same waiting rows again.
    """
    spark = masker.spark
    if load in _loads(spark, copy):
        return
    masker.prepare([table])
    rows = [df for df in (masker.tables[table], waiting(spark, quarantine, load)) if df is not None]
    if load not in _loads(spark, quarantine):
        _write(union_all([masker.without_parent(table, df) for df in rows]), quarantine, load)
    # Masked apart, each row is known by its place in its own file, also if another one is equal.
    _write(union_all([finish(masker.mask(table, df)) for df in rows]), copy, load)
    files.remove_made(spark, [path for n, path in _loads(spark, quarantine).items() if n < load])
