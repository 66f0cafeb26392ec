"""Cut out every long string that an earlier document has, byte by byte.

A string of ``length`` bytes has an anchor: of its short grams the one with the smallest hash.
Neighbouring strings share an anchor, so a text falls into runs of strings, one to some dozen
bytes. Runs that equal a run of an earlier document are settled by their hashes. Where
runs with one anchor differ, their strings are sorted as suffixes (see :mod:`suffixes`) and equal
ones are found side by side. Only hashes and such short stretches are shuffled by content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.llm.batches import add_columns, slices
from rankforge.llm.suffixes import PrefixHashes, equal_suffixes, mixed

#: Bytes of the grams that anchors are chosen from.
GRAM = 20
_SLICE = 400_000
#: Runs or bytes a task gathers before it sends them on.
_FLUSH = 1_000_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return values if span == width else np.minimum(values[: span - width], values[width - span :])


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text number, start, number of strings, anchor hash, run hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(sizes - length + 1, 0)
    if not counts.sum():
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), counts)
    places = np.arange(len(owner)) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
    hashes = PrefixHashes(data)
    anchors = _least(mixed(hashes.rolling(GRAM)), length - GRAM + 1)[places]
    heads = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]))))
    strings = np.diff(np.concatenate((heads, [len(owner)])))
    starts = places[heads]
    whole = mixed(hashes.of(starts, strings + (length - 1)) + strings.astype(np.uint64))
    return owner[heads], starts - begins[owner[heads]], strings, anchors[heads], whole


def _by_bucket(buckets: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(buckets, kind="stable")
    cuts = np.searchsorted(buckets[order], np.arange(count + 1))
    for bucket in np.flatnonzero(np.diff(cuts)):
        yield int(bucket), order[cuts[bucket] : cuts[bucket + 1]]


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], k) for i, k in enumerate(kinds)], names=names)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as differences, byte by byte: where neighbours are close, shuffles compress it to little."""
    return np.diff(numbers, prepend=np.int64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(rows: list[dict], name: str) -> np.ndarray:
    parts = [np.frombuffer(row[name], np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel().cumsum() for row in rows]
    return np.concatenate(parts)


def _encoded(text: str | None) -> bytes:
    return text.encode("utf-8", "replace") if text else b""


def _send_runs(length: int, buckets: int):
    """Task function: (id, text) to (bucket, anchors, runs, ids) with packed arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                anchors, runs, ids = (np.concatenate(x) for x in zip(*held))
                held.clear()
                rows = [
                    (bucket, (anchors[at] >> np.uint64(32)).astype(np.uint32).tobytes(), runs[at].tobytes(), _packed(ids[at]))
                    for bucket, at in _by_bucket(anchors % np.uint64(buckets), buckets)
                ]
                yield _batch(rows, ["bucket", "anchors", "runs", "ids"], [pa.int32(), pa.binary(), pa.binary(), pa.binary()])

        for batch in batches:
            ids, texts = np.array(batch.column(0).to_pylist(), np.int64), batch.column(1).to_pylist()
            for start, end in slices(texts, _SLICE):
                owner, _, _, anchors, runs = anchored_runs([_encoded(t) for t in texts[start:end]], length)
                held.append((anchors, runs, ids[start:end][owner]))
                if sum(len(h[0]) for h in held) >= _FLUSH:
                    yield from flush()
        yield from flush()

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of one bucket at a time; the input is sorted by bucket."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["bucket"] != row["bucket"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def _joined(rows: list[dict], name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(row[name] for row in rows), kind)


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: of each bucket, the runs an earlier document has and the ones to look into."""
    for rows in _groups(batches):
        anchors, runs, ids = _joined(rows, "anchors", np.uint32), _joined(rows, "runs", np.uint64), _unpacked(rows, "ids")
        order = np.lexsort((ids, runs, anchors))
        anchors, runs, ids = anchors[order], runs[order], ids[order]
        new_anchor = np.concatenate(([True], anchors[1:] != anchors[:-1]))
        new_run = new_anchor | np.concatenate(([True], runs[1:] != runs[:-1]))
        earliest = ids[np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
        kinds = np.add.reduceat(new_run.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        covered = ids > earliest
        told = np.flatnonzero(covered | (kinds > 1))
        told = told[np.lexsort((runs[told], ids[told]))]
        if not len(told):
            continue
        cuts = np.flatnonzero(np.concatenate(([True], ids[told][1:] != ids[told][:-1])))
        parts = [(ids[told[a]], told[a:b]) for a, b in zip(cuts, [*cuts[1:], len(told)])]
        out = [(int(i), runs[at[covered[at]]].tobytes(), runs[at[~covered[at]]].tobytes()) for i, at in parts]
        yield _batch(out, ["id", "covered", "open"], [pa.int64(), pa.binary(), pa.binary()])


def _send_stretches(length: int, buckets: int):
    """Task function: the text of every run to look into, packed by the bucket of its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes, int, int]]] = {}
        total = 0

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                rows = []
                for bucket, parts in held.items():
                    data, ids, starts = zip(*parts)
                    sizes = [len(d) for d in data]
                    rows.append((bucket, b"".join(data), *(_packed(np.array(x, np.int64)) for x in (sizes, ids, starts))))
                held.clear()
                yield _batch(rows, ["bucket", "data", "sizes", "ids", "starts"], [pa.int32(), *[pa.binary()] * 4])

        for batch in batches:
            ids, texts, opened = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for start, end in slices(texts, _SLICE):
                data = [_encoded(t) for t in texts[start:end]]
                owner, begins, strings, anchors, runs = anchored_runs(data, length)
                bounds = np.searchsorted(owner, np.arange(len(data) + 1))
                for i, parts in enumerate(opened[start:end]):
                    a, b = bounds[i], bounds[i + 1]
                    wanted = np.frombuffer(b"".join(parts or ()), np.uint64)
                    for at in (a + np.flatnonzero(np.isin(runs[a:b], wanted))).tolist() if len(wanted) else ():
                        first = int(begins[at])
                        stretch = data[i][first : first + int(strings[at]) + length - 1]
                        held.setdefault(int(anchors[at] % np.uint64(buckets)), []).append((stretch, ids[start + i], first))
                        total += len(stretch)
                if total >= 16 * _FLUSH:
                    yield from flush()
                    total = 0
        yield from flush()

    return run


def _settle_stretches(length: int):
    """Task function: (id, start, end) of the strings in each bucket that an earlier document has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            data = _joined(rows, "data", np.uint8)
            sizes, ids, begins = (_unpacked(rows, n) for n in ("sizes", "ids", "starts"))
            counts = sizes - length + 1
            owner = np.repeat(np.arange(len(sizes)), counts)
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            order, new = equal_suffixes(data, (np.cumsum(sizes) - sizes)[owner] + inner, length)
            holders = ids[owner[order]]
            earliest = np.minimum.reduceat(holders, np.flatnonzero(new))[np.cumsum(new) - 1]
            hit = np.sort(order[holders > earliest])
            if not len(hit):
                continue
            breaks = np.concatenate(([True], (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])))
            first, last = hit[breaks], hit[np.concatenate((breaks[1:], [True]))]
            at = begins[owner[first]]
            columns = [ids[owner[first]], at + inner[first], at + inner[last] + length]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "start", "end"])

    return run


_FIELDS = [
    T.StructField("n_bytes", T.LongType()),
    T.StructField("removed_spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("kept_bytes", T.BinaryType()),
]


def _cut(length: int):
    def compute(texts, covered, spans):
        out: tuple[list, list, list] = ([], [], [])
        data = [_encoded(t) for t in texts]
        for first, last in slices(texts, _SLICE):
            owner, begins, strings, _, runs = anchored_runs(data[first:last], length)
            bounds = np.searchsorted(owner, np.arange(last - first + 1))
            for i in range(first, last):
                at = slice(bounds[i - first], bounds[i - first + 1])
                hit = np.isin(runs[at], np.frombuffer(b"".join(covered[i] or ()), np.uint64))
                starts, ends = begins[at][hit], (begins + strings)[at][hit] + length - 1
                more = np.array([(s["start"], s["end"]) for s in spans[i] or ()], np.int64).reshape(-1, 2)
                edges = np.zeros(len(data[i]) + 1, np.int64)
                np.add.at(edges, np.concatenate((starts, more[:, 0])), 1)
                np.add.at(edges, np.concatenate((ends, more[:, 1])), -1)
                gone = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(np.concatenate(([False], gone)).astype(np.int8))).reshape(-1, 2)
                out[0].append(len(data[i]))
                out[1].append([{"start": a, "end": b} for a, b in turns.tolist()])
                out[2].append(np.frombuffer(data[i], np.uint8)[~gone[:-1]].tobytes())
        return out

    return compute


def cut_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """(id, n_bytes, removed_spans, kept_bytes) of every document, texts as UTF-8 bytes.

    Removed is each byte inside a string of ``length`` bytes that also starts in a document with
    a smaller id; strings are judged on the input. Ids are whole numbers. A null text is empty. Rows
    with the same id count as one document and do not remove each other's text; rows without an id
    are kept whole and remove nothing. ``length`` is at least ``GRAM`` + 8.
    """
    session = docs.sparkSession
    buckets = 2 * int(session.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    known = texts.filter("id IS NOT NULL")
    sent = known.mapInArrow(_send_runs(length, buckets), "bucket int, anchors binary, runs binary, ids binary")
    settled = (
        sent.repartition(buckets // 2, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_settle_runs, "id bigint, covered binary, open binary")
        .groupBy("id")
        .agg(F.collect_list("covered").alias("covered"), F.collect_list("open").alias("open"))
    )
    judged = texts.join(settled, "id", "left")
    spans = (  # reads all columns of the same join as below, so Spark shuffles the texts once for both
        judged.mapInArrow(_send_stretches(length, buckets), "bucket int, data binary, sizes binary, ids binary, starts binary")
        .repartition(buckets // 2, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_settle_stretches(length), "id bigint, start bigint, end bigint")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    cut = add_columns(judged.join(spans, "id", "left"), ["text", "covered", "spans"], _FIELDS, lambda: _cut(length))
    return cut.select(F.col("id").alias(doc_id), "n_bytes", "removed_spans", "kept_bytes")
