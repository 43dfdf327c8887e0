"""Intermediate tables of one operator call in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.session import fresh_work_path


class Scratch:
    """Writes intermediate rows as tables and removes them once the result is written.

    Unlike a checkpoint, a table has a known size, so plans over many rounds
    keep a sound estimate, and compressed columns take a fraction of the space.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.folder = fresh_work_path(spark, name)
        self.tables = 0

    def keep(self, rows: DataFrame) -> DataFrame:
        """The same rows, read from a table of this call."""
        self.tables += 1
        return self._written(rows, f"{self.folder}/{self.tables}")

    def finish(self, rows: DataFrame) -> DataFrame:
        """The result, read from a table of its own; the intermediate tables are gone afterwards."""
        result = self._written(rows, fresh_work_path(self.spark, self.name))
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    def _written(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
