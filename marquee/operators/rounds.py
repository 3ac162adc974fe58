"""Tables that a job with many steps keeps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Rounds:
    """Keeps tables of one run in a new folder of the shared one, each only as long as later steps read it.

    A step starts from files, so plans stay short and a lost executor repeats
    at most one step.  The shuffle files behind a table go as soon as it is
    written: however many steps a job takes, the disk holds those of one.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.dir, self.paths = spark, run_dir(spark, job), []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        path = f"{self.dir}/{len(self.paths)}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def mark(self) -> int:
        """The number of the table kept last, for ``drop``."""
        return len(self.paths) - 1

    def drop(self, number: int) -> None:
        """Delete a table that this object wrote and no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths[number])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
