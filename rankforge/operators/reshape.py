"""Reshaping wide measure tables into long (row, column, value) cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.functions.numeric import as_double, is_measure_type


def measure_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """The named columns, or every numeric (non-boolean) column in table order when none are named."""
    if columns is None:
        return [f.name for f in df.schema.fields if is_measure_type(f.dataType)]
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {', '.join(missing)}")
    return list(columns)


def converted_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column converted to double (see :func:`rankforge.functions.numeric.as_double`).

    Types are checked here, on the driver, before any data is read.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return [as_double(c, types[c]).alias(c) for c in columns]


def to_cells(
    df: DataFrame,
    columns: Sequence[str],
    *,
    carry: Sequence[str] = (),
    convert: bool = True,
    keep_nulls: bool = False,
    nulls: str = "skip",
) -> DataFrame:
    """Long cells ``(carry..., col_index int, value double)``, one per row and column.

    ``col_index`` is the 0-based position in ``columns``. Null cells are dropped unless
    ``keep_nulls``; with ``nulls="error"`` a null cell fails the job instead.
    """
    if nulls not in ("skip", "error"):
        raise ValueError("nulls must be 'skip' or 'error'")
    if convert:
        values = converted_columns(df, columns)
    else:
        types = {f.name: f.dataType for f in df.schema.fields}
        for c in columns:
            if not isinstance(types[c], T.DoubleType):
                raise ValueError(f"column {c} is {types[c].simpleString()}, not double")
        values = [F.col(c) for c in columns]
    if nulls == "error":
        values = [
            F.when(v.isNull(), F.raise_error(F.lit(f"column {c}: null cell")).cast("double")).otherwise(v)
            for c, v in zip(columns, values)
        ]
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("col_index"), v.cast("double").alias("value"))
            for i, v in enumerate(values)
        ]
    )
    long = df.select(*carry, F.inline(cells))
    if not keep_nulls:
        long = long.where(F.col("value").isNotNull())
    return long


def name_of_index(columns: Sequence[str], index: Column) -> Column:
    """The column name for a 0-based ``col_index`` column."""
    return F.element_at(F.array(*[F.lit(c) for c in columns]), index + 1)


def unpivot_columns(df: DataFrame, columns: Sequence[str], *, row_id: str) -> DataFrame:
    """(row_id, col_index, value) for double columns, cells copied exactly (NaN, -0.0 kept)."""
    return to_cells(df, columns, carry=[row_id], convert=False)


def unpivot_coerced(df: DataFrame, columns: Sequence[str], *, row_id: str) -> DataFrame:
    """(row_id, col_index, value) for mixed numeric and numeric-text columns, converted to double."""
    return to_cells(df, columns, carry=[row_id], convert=True)


def scan_measures(df: DataFrame, columns: Sequence[str], *, carry: Sequence[str] = ()) -> DataFrame:
    """The ``carry`` columns plus each measure converted to a double column of the same name."""
    return df.select(*carry, *converted_columns(df, columns))
