"""Versioned result tables: each run writes a new version, readers take the newest complete one.

A job's output folder holds ``version=<n>`` subfolders. A run writes the next version and
Spark marks it complete with ``_SUCCESS`` when the write commits. A run stopped half-way
leaves an incomplete version that readers skip, so rerunning the job replaces the result
without duplicates, and no earlier output is deleted in the process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root``; returns the version's folder."""
    spark = df.sparkSession
    existing = _versions(spark, root)
    target = f"{root.rstrip('/')}/version={(existing[-1] + 1) if existing else 0}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version under ``root``."""
    done = [v for v in _versions(spark, root) if _complete(spark, f"{root.rstrip('/')}/version={v}")]
    if not done:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/version={done[-1]}")


def _complete(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return bool(marker.getFileSystem(conf).exists(marker))

