"""Normalization of grouping keys that arrive with inconsistent spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankforge.functions.numeric import trim_space


def normalize_name(col: Column) -> Column:
    """Trim white space and lower-case, so ``' Heart_Rate'`` and ``heart_rate`` are one key."""
    return F.lower(trim_space(col))
