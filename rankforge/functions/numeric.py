"""Numeric coercion of measure columns to double, with the library's conversion rules.

- doubles are kept as they are (NaN, infinities and -0.0 included);
- floats go through their shortest decimal text, so ``0.1f`` becomes ``0.1`` and not
  ``0.10000000149011612``;
- integers and decimals are cast (exact up to 2^53, nearest double above);
- text is trimmed of white space and must read as a decimal or exponent number written with
  ASCII digits; anything else fails the job, naming the column;
- booleans are refused, because casting them would silently turn them into 1.0 and 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal or exponent number in ASCII digits, with an optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The white-space characters trimmed from text: space, tab, newline, vertical tab, form feed,
# carriage return.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def trim_space(col: Column) -> Column:
    """Remove white space at both ends of a string column."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_number_text(col: Column) -> Column:
    """True where trimmed text is a decimal or exponent number; null where the text is null."""
    return trim_space(col).rlike(NUMBER_PATTERN)


def is_measure_type(dtype: T.DataType) -> bool:
    """Whether a column of this type is a numeric measure (booleans and text are not)."""
    return isinstance(dtype, NUMERIC_TYPES)


def as_double(name: str, dtype: T.DataType) -> Column:
    """The column ``name`` of type ``dtype`` converted to double by the rules above."""
    col = F.col(name)
    if isinstance(dtype, T.DoubleType):
        return col
    if isinstance(dtype, T.FloatType):
        return col.cast("string").cast("double")
    if isinstance(dtype, NUMERIC_TYPES):
        return col.cast("double")
    if isinstance(dtype, T.StringType):
        text = trim_space(col)
        return (
            F.when(col.isNull(), F.lit(None).cast("double"))
            .when(text.rlike(NUMBER_PATTERN), text.cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit(f"column {name}: not a number: "), col)).cast("double"))
        )
    if isinstance(dtype, T.BooleanType):
        raise ValueError(f"column {name} is boolean, not a measure")
    raise ValueError(f"column {name} has type {dtype.simpleString()}, not a measure")


def zero_normalized(col: Column) -> Column:
    """Map -0.0 to 0.0 so that both zeros compare, group and print as one value."""
    return F.when(col == 0, F.lit(0.0)).otherwise(col)


def whole_part(dividend: Column, divisor: int) -> Column:
    """Quotient of whole numbers without its fraction, exact at any size."""
    return F.call_function("div", dividend, F.lit(divisor))


def is_nan(col: Column) -> Column:
    """True where a double column is NaN."""
    return F.isnan(col)
