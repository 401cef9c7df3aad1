"""Intermediate tables of a corpus job, written as Parquet to the session's shared folder.

A written table cuts the lineage, keeps only the columns a later step reads, and survives
the loss of executors. ``spark.checkpoint.dir`` names the folder on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import output_dir


class Workspace:
    """A folder of its own for one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = output_dir(spark, job)
        self._made: dict[str, str] = {}

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return a DataFrame that reads it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._made[name] = path
        # Nothing reads the shuffles behind a written table again. Spark deletes their files once the
        # driver's garbage collector has found them, which may otherwise be long after the job.
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run has written and no later step reads."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def result(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and delete every other table of this run: nothing else is read again."""
        others = list(self._made)
        stored = self.stored(df, name)
        self.drop(*others)
        return stored
