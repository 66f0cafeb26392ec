"""First-arrival deduplication and latest-state tables.

Readings can be re-sent (same id, later arrival) or written twice. :func:`first_arrivals`
keeps, per id, the row that arrived first. Copies are rare, so a map-side partial aggregation
would sort every input task only to drop a few rows; instead the rows are routed by id in one
shuffle and reduced there, so each id's copies meet in one task and the sort runs in parallel
after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrivals(
    df: DataFrame,
    key: str,
    arrival: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the smallest ``arrival``, restricted to ``columns``.

    Rows equal in ``key`` and ``arrival`` must be identical copies, so the choice among them
    does not matter.
    """
    columns = list(df.columns if columns is None else columns)
    carried = [c for c in columns if c != key]
    if arrival not in carried:
        carried_with_arrival = [*carried, arrival]
    else:
        carried_with_arrival = carried
    first = F.min_by(F.struct(*carried_with_arrival), F.col(arrival)).alias("_first")
    # Routing by the id satisfies the aggregation's clustering: no second exchange.
    out = df.repartition(key).groupBy(key).agg(first).select(key, *[F.col(f"_first.{c}").alias(c) for c in carried])
    return out.select(*columns)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row that is largest in ``order`` (compared left to right).

    Applying it to a table already reduced this way together with new rows gives the same
    result as applying it once to all rows, so it serves as an idempotent upsert.
    """
    keys = list(keys)
    order = list(order)
    payload = [c for c in columns if c not in keys and c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_latest")
    out = df.groupBy(*keys).agg(latest)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *payload]]).select(*keys, *columns)


def upsert_latest(
    current: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Merge ``updates`` into the ``current`` state table: a row replaces the current one only if newer."""
    cols = [*keys, *[c for c in columns if c not in keys]]
    merged = current.select(*cols).unionByName(updates.select(*cols))
    return latest_per_key(merged, keys, order, [c for c in cols if c not in keys])
