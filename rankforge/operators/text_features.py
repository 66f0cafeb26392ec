"""Text features: tokens, hashed term counts and sparse feature rows.

Term hashing is Spark ML's ``HashingTF``: the index of a token is the 32-bit MurmurHash3
(x86 variant, seed 42) of its UTF-8 bytes, taken non-negative modulo the feature count, and
colliding tokens add up. It runs in the JVM; vectors stay sparse throughout.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.linalg import VectorUDT

from rankforge.functions.text import tokenize

DEFAULT_FEATURES = 262_144


class NoteTokenizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: lower-case text and split it at single white-space characters.

    Same tokens as ``pyspark.ml.feature.Tokenizer``, but a null text gives an empty list.
    """

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), tokenize(F.col(self.getInputCol())))


def tokens_of(df: DataFrame, text: str = "body", out: str = "tokens") -> DataFrame:
    """``df`` plus ``out``, the token array of ``text``."""
    return NoteTokenizer(inputCol=text, outputCol=out).transform(df)


def hashed_counts(df: DataFrame, tokens: str = "tokens", out: str = "tf", num_features: int = DEFAULT_FEATURES) -> DataFrame:
    """``df`` plus ``out``, a sparse vector of per-bucket token counts."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features).transform(df)


def sparse_parts(col: str, dtype: T.DataType) -> tuple[Column, Column, Column]:
    """(size, indices, values) of a vector column, an ML vector or a struct<size, indices, values>.

    Dense ML vectors get indices 0..n-1. Nothing is densified.
    """
    if isinstance(dtype, VectorUDT):
        u = F.unwrap_udt(F.col(col))
        dense = u["type"] == 1
        size = F.when(dense, F.size(u["values"])).otherwise(u["size"])
        indices = F.when(dense, F.sequence(F.lit(0), F.size(u["values"]) - 1)).otherwise(u["indices"])
        return size, indices, u["values"]
    if isinstance(dtype, T.StructType):
        c = F.col(col)
        return c["size"], c["indices"], c["values"]
    raise ValueError(f"column {col} is {dtype.simpleString()}, not a vector")


def active_indices(col: str, dtype: T.DataType) -> Column:
    """array<int> of the indices whose stored value is non-zero, in stored order."""
    _, indices, values = sparse_parts(col, dtype)
    pairs = F.arrays_zip(indices.alias("i"), values.alias("v"))
    return F.transform(F.filter(pairs, lambda p: p["v"] != 0), lambda p: p["i"])


def vector_entries(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """(keep..., bucket int, tf double): one row per stored entry of a vector column."""
    dtype = df.schema[col].dataType
    _, indices, values = sparse_parts(col, dtype)
    pairs = F.arrays_zip(indices.alias("bucket"), values.alias("tf"))
    return df.select(*keep, F.inline(pairs))


def vector_struct(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """(keep..., size, indices, values) of a vector column, as plain columns."""
    size, indices, values = sparse_parts(col, df.schema[col].dataType)
    return df.select(*keep, size.alias("size"), indices.alias("indices"), values.alias("values"))
