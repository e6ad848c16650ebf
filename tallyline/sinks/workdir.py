"""Shared working folders for intermediate results.

Jobs that must materialise data (stream checkpoints, generated inputs, staged
results) write under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach. The library
never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


# The folders that ``stored`` wrote in this run, by the DataFrame that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; raises if the session has none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage every executor can reach")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/tallyline/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table in the session's shared folder and read back.

    Later steps neither repeat the work nor depend on the executors that did
    it, and Spark knows the table's size when it plans them.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned in this run, once nothing that is still to be computed reads them."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
