"""Run a text function over a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Characters of text handed to a function at once; one longer text makes a slice of its own.
SLICE_CHARS = 4_000_000


def slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut ``texts`` into consecutive [start, end) ranges of at most ``limit`` characters."""
    start = total = 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(texts):
        yield start, len(texts)


def add_columns(
    df: DataFrame,
    inputs: Sequence[str],
    fields: Sequence[T.StructField],
    setup: Callable[[], Callable[..., Sequence]],
) -> DataFrame:
    """``df`` with ``fields`` computed from the columns ``inputs``, row by row in order.

    ``setup`` runs once per task and returns a function from one list per input column to one
    list per field. The first input is the text that bounds the slices. Columns of ``df`` that
    have a field's name (in any case) are replaced; all others are kept as they are.
    """
    new = {f.name.lower() for f in fields}
    names = [f.name.lower() for f in df.schema.fields]
    kept = [i for i, name in enumerate(names) if name not in new]
    at = [names.index(name.lower()) for name in inputs]
    schema = T.StructType([df.schema.fields[i] for i in kept] + list(fields))
    kinds = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in at]
            for start, end in slices(columns[0]):
                found = compute(*(c[start:end] for c in columns))
                part = batch.slice(start, end - start)
                arrays = [part.column(i) for i in kept]
                arrays += [pa.array(values, kind) for values, kind in zip(found, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)
