"""A table kept as committed versions, for merging batch after batch.

Plain Parquet cannot be rewritten in place while it is read, so every merge
writes the next ``version=<n>`` folder and the table's current state is the
newest version whose write committed (Spark's ``_SUCCESS`` marker). A merge
interrupted by a crash leaves an uncommitted folder that readers ignore, and
running it again produces the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pallium.sources import files


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for sub in files.subfolders(self.spark, self.root):
            if sub.startswith("version=") and files.committed(self.spark, f"{self.root}/{sub}"):
                out.append(int(sub.split("=", 1)[1]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        v = self.versions()
        if not v:
            return None
        return self.spark.read.parquet(f"{self.root}/version={v[-1]:08d}")

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version; returns its number."""
        taken = [int(s.split("=", 1)[1]) for s in files.subfolders(self.spark, self.root)
                 if s.startswith("version=")]
        n = max(taken, default=0) + 1
        df.write.mode("errorifexists").parquet(files.made(f"{self.root}/version={n:08d}"))
        return n
