"""Intermediate tables of one run, in the folder that all executors share.

A written table cuts the lineage: when an executor is lost, later steps read the
files again instead of repeating the work that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.session import new_work_dir


class Scratch:
    """A fresh folder for the intermediate tables of one run of a job."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self._written: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table once and return it as read back from its files."""
        path = f"{self.root}/{name}-{len(self._written)}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._written[name])
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
