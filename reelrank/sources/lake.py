"""Lake tables: Parquet folders under one root, optionally registered in a catalog database.

Writes replace the whole table (or only the touched partitions), so every job
can be rerun into the same destination. A written table is read back before
it is returned, which cuts the lineage and lets the caller reuse the result
without recomputing it.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.config import checkpoint_root, lake_root


class Lake:
    """A folder of Parquet tables under ``root`` (the session's lake root by default)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or lake_root(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        cluster_by: list[str] | None = None,
        cluster_partitions: int | None = None,
    ) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the table as written.

        Fails before touching anything when ``df`` reads the table it would replace.

        ``cluster_by`` range-partitions and sorts the rows on those columns so
        each file covers a narrow key range and Parquet row-group statistics
        let point lookups skip most of the data.
        """
        target = urlparse(self.path(name)).path.rstrip("/") + "/"
        if any(urlparse(f).path.startswith(target) for f in df.inputFiles()):
            raise ValueError(f"{self.path(name)} cannot be replaced by a result that reads it; use replace_from_self")
        if cluster_by:
            if cluster_partitions:
                df = df.repartitionByRange(cluster_partitions, *cluster_by)
            else:
                df = df.repartitionByRange(*cluster_by)
            df = df.sortWithinPartitions(*cluster_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def write_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> DataFrame:
        """Replace only the partitions of table ``name`` that ``df`` has rows for, and return the table."""
        parts = df.repartition(*partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        parts.partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_parts(self, df: DataFrame, name: str, column: str, expected: list[str]) -> dict[str, DataFrame]:
        """Write ``df`` once, partitioned by ``column``, and return each expected part as its own table.

        Each value's folder (``name/column=value``) holds exactly that part, so
        readers open one part without filtering the others; a part with no
        rows is an empty table of the same columns.
        """
        written = self.write(df, name, partition_by=[column])
        present = {r[0] for r in written.select(column).distinct().collect()}
        empty = written.where(F.lit(False)).drop(column)
        return {
            v: self.spark.read.parquet(f"{self.path(name)}/{column}={v}") if v in present else empty for v in expected
        }

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def replace_from_self(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite ``name`` with a result that was computed from ``name`` itself.

        The result is first checkpointed to the shared checkpoint folder, which
        cuts its lineage to the files about to be replaced.
        """
        checkpoint_root(self.spark)
        return self.write(df.checkpoint(eager=True), name)

    def register_as(self, name: str, table: str, database: str) -> str:
        """Declare ``database.table`` over the folder of lake table ``name``, also after the folder has moved."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        qualified = f"{database}.{table}"
        location = self.path(name).replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {qualified}")
        return qualified
