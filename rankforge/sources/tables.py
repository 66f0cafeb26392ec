"""Declared schemas of the reserve network's tables and a column-pruned reader.

Reading with a declared schema keeps jobs from depending on schema inference and lets the
Parquet scan read only the requested columns (``ReadSchema`` in the plan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SPARSE_VECTOR = T.StructType(
    [
        T.StructField("size", T.IntegerType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "reserves": _schema(
        ("reserve_id", T.LongType()),
        ("reserve_name", T.StringType()),
        ("region", T.StringType()),
        ("capacity", T.IntegerType()),
        ("opened_on", T.DateType()),
    ),
    "pandas": _schema(
        ("panda_id", T.LongType()),
        ("reserve_id", T.LongType()),
        ("name", T.StringType()),
        ("sex", T.StringType()),
        ("born_on", T.DateType()),
        ("registered_at", T.TimestampType()),
    ),
    "panda_scores": _schema(
        ("score_id", T.LongType()),
        ("panda_id", T.LongType()),
        ("surveyed_at", T.TimestampType()),
        ("calmness", T.DoubleType()),
        ("playfulness", T.DoubleType()),
        ("coat_softness", T.DoubleType()),
        ("appetite", T.DoubleType()),
        ("weight_kg", T.FloatType()),
        ("bamboo_g", T.LongType()),
        ("keeper_rating", T.IntegerType()),
        ("girth_cm", T.StringType()),
        ("height_cm", T.StringType()),
        ("is_sleeping", T.BooleanType()),
    ),
    "attribute_readings": _schema(
        ("reading_id", T.LongType()),
        ("panda_id", T.LongType()),
        ("attribute", T.StringType()),
        ("value", T.DoubleType()),
        ("source", T.StringType()),
        ("read_at", T.TimestampType()),
        ("ingested_at", T.TimestampType()),
    ),
    "score_tallies": _schema(
        ("tally_id", T.LongType()),
        ("batch_id", T.LongType()),
        ("attribute", T.StringType()),
        ("value", T.DoubleType()),
        ("freq", T.LongType()),
        ("reported_at", T.TimestampType()),
    ),
    "keeper_notes": _schema(
        ("note_id", T.LongType()),
        ("panda_id", T.LongType()),
        ("keeper_code", T.StringType()),
        ("written_at", T.TimestampType()),
        ("lang", T.StringType()),
        ("body", T.StringType()),
    ),
    "note_labels": _schema(
        ("note_id", T.LongType()),
        ("mood", T.IntegerType()),
        ("labeller", T.StringType()),
        ("labelled_at", T.TimestampType()),
    ),
    "trait_vectors": _schema(
        ("vector_id", T.LongType()),
        ("panda_id", T.LongType()),
        ("label", T.DoubleType()),
        ("features", _SPARSE_VECTOR),
    ),
    "adoption_requests": _schema(
        ("request_id", T.LongType()),
        ("panda_id", T.LongType()),
        ("applicant_ref", T.StringType()),
        ("applied_on", T.StringType()),
        ("submitted_at", T.TimestampType()),
        ("channel", T.StringType()),
        ("status", T.StringType()),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below the folder ``root`` (one Parquet file or folder each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema, keeping only ``columns``."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def stream_table(spark: SparkSession, root: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Read table ``name`` as a stream of the files arriving in or below the folder ``root``.

    The table may be a file ``<name>.parquet``, a folder of that name with part files, or several
    of either with something after the name (``readings.parquet.0001``, ...). Files are picked up
    in arrival order, as many per micro-batch as make up ``batch_bytes``, so that many small files
    don't cost a batch each; the schema is the declared one, so the stream never infers it. A table of
    which there is nothing yet is an error.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    files = f"{table_path(root, name)}*"
    spark.read.schema(SCHEMAS[name]).parquet(files)  # fails if nothing is there
    return spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes).parquet(files)
