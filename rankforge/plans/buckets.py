"""Order-preserving value buckets.

Several exact operators split one key's ordered values into contiguous ranges so that no task
has to hold a whole key. A magnitude bucket is computed from the value alone, so every pass puts
a row in the same bucket without sampling the data. Buckets affect only the balance of the work,
never the answer: equal values share a bucket, and bucket order is value order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.plans.reuse import materialize

# Mantissa bits of a magnitude bucket: each power-of-two range of values is cut into 2^16
# equal parts.
MAGNITUDE_BITS = 16
# Mantissa bits of the coarse buckets used for offsets: 2^4 parts per power of two, so a key has
# at most a few tens of thousands of coarse buckets and a coarse bucket 2^12 fine ones.
COARSE_BITS = 4
# Mantissa bits of a value's place, the finest bucket: it holds two neighbouring doubles at most.
PLACE_BITS = 51
# A range with too many distinct values is cut into up to 2^6 smaller ones.
SPLIT_BITS = 6
# Offset keeping binary exponents (-1074 .. 1023) positive.
_EXPONENT_OFFSET = 1100


def with_magnitude_bucket(df: DataFrame, value: str = "value", out: str = "bucket", bits: int = MAGNITUDE_BITS) -> DataFrame:
    """``df`` plus ``out``, a bigint bucket computed from ``value`` alone and ordered like it.

    The bucket is the binary exponent of ``|value|`` followed by the top ``bits`` bits of its
    mantissa, negated for negative values; zero, the infinities and NaN get buckets of their
    own at the right places (NaN last). Equal values share a bucket and a larger value never
    gets a smaller bucket, so the buckets cut the sorted values into contiguous ranges without
    sampling the data first. The exponent estimate from ``log2`` is corrected with exact
    divisions by powers of two, so rounding in ``log2`` cannot break the order. Each step is
    its own projection, so the logarithm and powers are computed once per row.
    """
    scale = 1 << bits
    v = F.col(value)
    top = (2 * _EXPONENT_OFFSET + 10) * scale
    special = F.isnan(v) | (F.abs(v) == float("inf")) | (v == 0)
    step = df.withColumn("_a", F.when(~special, F.abs(v)))
    step = step.withColumn("_e0", F.floor(F.log2("_a")).cast("int"))
    step = step.withColumn("_m0", F.col("_a") / F.pow(F.lit(2.0), F.col("_e0")))
    step = step.withColumn(
        "_e", F.when(F.col("_m0") >= 2, F.col("_e0") + 1).when(F.col("_m0") < 1, F.col("_e0") - 1).otherwise(F.col("_e0"))
    )
    step = step.withColumn("_m", F.col("_a") / F.pow(F.lit(2.0), F.col("_e")))
    mag = (F.col("_e").cast("long") + _EXPONENT_OFFSET) * scale + F.floor((F.col("_m") - 1) * scale).cast("long")
    bucket = (
        F.when(F.isnan(v), F.lit(top + 2))
        .when(v == float("inf"), F.lit(top + 1))
        .when(v == float("-inf"), F.lit(-(top + 1)))
        .when(v == 0, F.lit(0))
        .when(v > 0, mag)
        .otherwise(-mag)
        .cast("long")
    )
    # Never null, so joins on the bucket infer no not-null filter to push down to the raw rows.
    return step.withColumn(out, F.coalesce(bucket, F.lit(0).cast("long"))).drop("_a", "_e0", "_m0", "_e", "_m")


def with_split_ranges(freq: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """Rows (keys..., value, freq) of distinct values plus ``bucket``, a range of at most ``most`` of them.

    Every key starts with coarse magnitude buckets. Ranges with more than ``most`` values are cut
    into narrower ones until none is left, so values that lie close together spread over many ranges
    as well. A range is named after its lower end, which keeps ranges of any width in value order.
    Each round counts only the ranges cut in the one before, and reports no more of them than there
    are rows divided by ``most``.
    """

    def lower_end(shift: int) -> Column:
        return F.shiftleft(F.shiftright("place", shift), shift)

    rows = materialize(with_magnitude_bucket(freq, out="place", bits=PLACE_BITS), "value_places")
    shift = PLACE_BITS - COARSE_BITS
    ranged = rows.withColumns({"bucket": lower_end(shift), "cut": F.lit(True)})
    while shift > 0:
        counts = ranged.where("cut").groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("values"))
        full = materialize(counts.where(F.col("values") > most).select(*keys, "bucket", F.lit(True).alias("full")), "full_ranges")
        if full.isEmpty():
            break
        shift = max(0, shift - SPLIT_BITS)
        ranged = ranged.drop("cut").join(full, [*keys, "bucket"], "left").withColumn("cut", F.col("full").isNotNull())
        ranged = ranged.withColumn("bucket", F.when(F.col("cut"), lower_end(shift)).otherwise(F.col("bucket"))).drop("full")
    return ranged.drop("place", "cut")
