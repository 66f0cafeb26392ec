"""Strings cut out by the suffix sort against a dictionary of all strings."""

import random

import numpy as np
import pyarrow as pa

from rankforge.llm.suffix_dedup import _send_runs, cut_repeated_strings
from rankforge.llm.suffixes import equal_suffixes


def direct(rows, length):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            key = data[at : at + length]
            first[key] = min(first.get(key, i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if first[data[at : at + length]] < i:
                gone[at : at + length] = b"\x01" * length
        yield i, len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g)


def test_cut_equals_dictionary_of_all_strings(spark):
    rng = random.Random(4)
    shared = ["".join(rng.choices("abcdé ", k=rng.randrange(20, 200))) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.5 else "".join(rng.choices("abxyz漢", k=60)) for _ in range(rng.randrange(6))]
        rows.append((500 - i, "".join(parts)))
    rows += [(1, None), (2, ""), (3, "short"), (4, "a" * 49), (5, "a" * 50), (6, "a" * 3000), (7, "ab" * 500), (8, "b" + "ab" * 300)]
    rows += [(9, shared[0] * 40), (1000, rows[5][1]), (1001, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "'x' AS spans", "2 AS covered")
    got = cut_repeated_strings(docs).collect()
    found = sorted((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed_spans), bytes(r.kept_bytes)) for r in got)
    assert found == sorted(direct(rows, 50))
    assert all(a.end < b.start for r in got for a, b in zip(r.removed_spans, r.removed_spans[1:]))
    assert cut_repeated_strings(docs.limit(0)).count() == 0


def test_rows_with_one_id_or_none_keep_their_text(spark):
    text = "".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    kept = sorted((str(r.doc_id), len(r.kept_bytes)) for r in cut_repeated_strings(docs).collect())
    assert kept == [("1", len(text)), ("1", len(text)), ("2", 0), ("None", len(text))]


def test_suffixes_are_in_order():
    rng = np.random.default_rng(0)
    data = np.concatenate([np.tile(rng.integers(97, 99, 40, np.uint8), 30), np.full(300, 97, np.uint8)])
    starts = rng.permutation(len(data) - 31)
    order, new = equal_suffixes(data, starts, 32)
    strings = [data[s : s + 32].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert new.tolist() == [True] + [a != b for a, b in zip(strings, strings[1:])]


def test_ids_sent_with_runs_compress_well():
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7_000_000, 7_000_500), pa.int64()), pa.array(texts)], names=["id", "text"])
    sent = [row for part in _send_runs(50, 200)(iter([batch])) for row in part.to_pylist()]
    runs = sum(len(row["runs"]) // 8 for row in sent)
    assert sum(len(pa.compress(row["ids"], "lz4", asbytes=True)) for row in sent) < 3 * runs
