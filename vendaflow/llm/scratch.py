"""Tables that live for one run, in the shared folder beside the checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vendaflow.session import checkpoint_dir


class Scratch:
    """Writes intermediate results as Parquet and removes them at the end.

    Reading a written table back cuts the lineage: a lost executor costs a
    reread, not a recomputation.  The folder is new for every run, lies in the
    folder that all executors share, and only this object's own folder is
    removed.  What a caller returns must not depend on these tables."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
        self._count = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        files.delete(path, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as a table read from storage."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
