"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import new_work_dir


class WorkFolder:
    """A fresh folder for the intermediate tables of one run.

    Writing a step's result cuts its lineage: an executor that is lost later
    costs no earlier step, because the table is read from shared storage.
    Tables that the final result does not need can be dropped on the way.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_work_dir(spark, name)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return the stored table."""
        if name in self._made:
            raise ValueError(f"{name!r} is already stored")
        self._made.add(name)
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run stored and that nothing reads any more."""
        self._made.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
