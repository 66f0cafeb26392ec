"""Exactly-once tables written from ``foreachBatch``, one folder per micro-batch.

Spark may run a micro-batch again after a failure. Every write here goes to a folder named
after the batch id (``epoch=<id>``) and replaces it, so a replayed batch rewrites the same rows
instead of adding them. A folder counts only once its ``_SUCCESS`` marker exists, so a batch
that died half-way is never read.

The table is the union of all committed batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a committed folder under ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("epoch="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def epoch_path(root: str, epoch: int) -> str:
    """The folder of batch ``epoch`` under ``root``."""
    return f"{root.rstrip('/')}/epoch={epoch}"


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write ``df`` as batch ``epoch``'s folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(epoch_path(root, epoch))


def read_log(spark: SparkSession, root: str, schema) -> DataFrame:
    """The union of the committed batch folders."""
    epochs = committed_epochs(spark, root)
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[epoch_path(root, e) for e in epochs])
