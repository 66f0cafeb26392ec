"""Reuse of an intermediate result across many passes.

Operators that read their input in a loop (one pass per narrowing round) would otherwise run
the whole upstream plan - scans, deduplication shuffles, aggregations - in every round. They
write the intermediate once as a Parquet table below the shared folder named by
``spark.checkpoint.dir`` and read it back: the lineage is cut, the data survives the loss of an
executor, and later passes scan only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankforge.session import run_folder


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back, lineage cut."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
