"""Intermediate tables of one operator, and lasting ids for the rows of a stored table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import new_run_folder


class Scratch:
    """Tables that an operator stores on its way, under the shared root.

    ``finish`` stores the operator's result and removes all earlier tables of this object, so a
    chain of operators holds the intermediates of only one of them at a time.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []

    def store(self, table: DataFrame, label: str) -> DataFrame:
        folder = new_run_folder(self.spark, label)
        self.folders.append(folder)
        table.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def finish(self, result: DataFrame, label: str) -> DataFrame:
        own = len(self.folders)
        stored = self.store(result, label)
        for folder in self.folders[:own]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.folders = self.folders[own:]
        return stored


def with_row_ids(docs: DataFrame, scratch: Scratch, name: str = "row_id") -> DataFrame:
    """Add a number that stays with its row wherever the table is read again.

    Rows of a table as read from files are told apart by their file and place in it, which takes no
    copy.  Any other table is numbered in a stored copy.
    """
    place = F.xxhash64("_metadata.file_path").bitwiseXOR(F.col("_metadata.row_index"))
    try:
        return docs.select("*", place.alias(name))
    except AnalysisException:
        return scratch.store(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")
