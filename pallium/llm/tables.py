"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pallium.config import run_folder

# The six characters that separate words and may surround a line.
BLANKS = " \t\n\x0b\f\r"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing ``df`` again, also when the
    executor that wrote them is gone.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_on_id(left: DataFrame, right: DataFrame, left_id: str, right_id: str, how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` by ids, where null is an id like any other; ``right_id`` is left out."""
    key = unused(left, "__id")
    return left.join(right.withColumnRenamed(right_id, key), F.col(f"`{left_id}`").eqNullSafe(F.col(key)), how).drop(key)


def id_fold(doc_id: Column, folds: int) -> Column:
    """The held-out fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def crc32(data: bytes) -> int:
    return zlib.crc32(data) & 0xFFFFFFFF
