"""Near-duplicate groups by SimHash fingerprints, linked through one-wildcard segment variants.

Fingerprints of 64 bits are cut into a few segments, so that two fingerprints within the wanted
distance have a segment that differs in at most one bit. Leaving out each bit of each segment in
turn gives variants that such fingerprints share: an equality join on them finds every candidate,
and the whole distance is verified in the join.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.llm.batches import add_columns
from rankforge.llm.components import connected_components
from rankforge.plans.reuse import materialize

_SEED = 42
_EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, as a signed 64-bit number.

    Words are cut at ASCII white space, A-Z in lower case. A text with fewer words than
    ``shingle`` has one shingle of them all; a null text or one without words gives zero.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:count].tolist(), ends[-count:].tolist())
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], np.uint64)
    blocks = np.arange(0, count, 255)  # a byte counts to 255 at most
    ones = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _EACH_BYTE, blocks)
        ones[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (bigint); a column of that name is replaced."""

    def setup():
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    return add_columns(docs, [text], [T.StructField("fingerprint", T.LongType())], setup)


def _segments(distance: int) -> list[list[int]]:
    """Bit positions of the fewest segments of which one differs in at most one bit."""
    count = distance // 2 + 1
    return [list(map(int, bits)) for bits in np.array_split(np.arange(64), count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs (src, dst), src > dst, of ``node`` ids whose fingerprints differ in few bits.

    ``prints`` has distinct rows (node, fingerprint), each fingerprint once. A pair that shares
    several variants is kept under the first one only. The variants are many times the rows of
    ``prints``, more than Spark expects from their size, so their join must not be a broadcast.
    """
    segments = _segments(distance)
    masks = [_signed(sum(1 << b for b in bits)) for bits in segments]
    variants = [
        F.struct(
            F.lit(number).alias("segment"),
            F.lit(_signed(1 << bit)).alias("hole"),
            F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits if b != bit)))).alias("rest"),
        )
        for number, bits in enumerate(segments)
        for bit in bits
    ]
    index = prints.select("node", "fingerprint", F.explode(F.array(*variants)).alias("v")).select(
        "node", "fingerprint", "v.*"
    )
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))

    def within(number: int) -> Column:
        return differing.bitwiseAND(F.lit(masks[number]))

    first = F.lit(False)
    for number, bits in enumerate(segments):
        here = F.col("a.segment") == number
        for earlier in range(number):
            here &= F.bit_count(within(earlier)) > 1
        lowest = F.lit(_signed(1 << bits[0]))
        here &= (within(number) == F.col("a.hole")) | ((within(number) == 0) & (F.col("a.hole") == lowest))
        first |= here
    same = (F.col("a.hole") == F.col("b.hole")) & (F.col("a.rest") == F.col("b.rest"))
    near = (F.col("a.node") > F.col("b.node")) & (F.bit_count(differing) <= distance) & first
    return a.hint("merge").join(b.hint("merge"), same & near).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One row per document: (id, fingerprint, component_id).

    Documents belong together when a chain of fingerprints, each at most ``distance`` bits from
    the next, joins them; ``component_id`` is the smallest id of the group. Copies share a
    fingerprint and are linked once, not in pairs. Rows that repeat an id keep their own
    fingerprints; a row without an id takes part in no group and has a null ``component_id``.
    """
    rows = add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle)
    rows = materialize(rows.drop("text"), "fingerprints")
    prints = rows.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    # an id that stands for several fingerprints (repeated ids) links them by itself
    components = connected_components(link_fingerprints(prints, distance))
    named = prints.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    known = rows.join(named, "fingerprint", "left")
    return known.select(
        F.col("doc_id").alias(doc_id),
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_per_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest id stays.

    Rows without an id stay; of rows that repeat the smallest id all stay.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle, distance)
    later = groups.filter(F.col("component_id") < F.col(doc_id)).select(F.col(doc_id).alias("later_id")).distinct()
    return docs.join(later, docs[doc_id] == later["later_id"], "left_anti")
