"""Intermediate tables of a job, written to the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from saleslake.session import checkpoint_dir


class Scratch:
    """Parquet tables of one run, under a new folder in ``spark.checkpoint.dir``.

    Writing a table and reading it back cuts the lineage: a lost executor costs
    the tasks it was running, never the steps before.  ``drop`` removes a table
    that this run wrote once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        self.root = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
