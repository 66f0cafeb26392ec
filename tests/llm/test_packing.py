"""Packed sequences against the tokenizer's own ids, laid end to end."""

import json
import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from rankforge.llm import packing, queries

TEXTS = [
    None, "", " \n", "The quick brown fox.", "word " * 5000, "a\x1cb\x1dc d e", "café café J̌ ΑΣ İ 你好 x²",
    "x<|endoftext|>y z", "one two", "one two", "it's we'll 1234 $%^ don't -- a.b,c", "\U0001f600 ok \x00 \x7f",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.word_tokenizer()


def own_ids(tokenizer_file, rows):
    own = Tokenizer.from_file(tokenizer_file)
    return {i: [*own.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows}


def test_every_token_comes_out_whole(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    rank = {pair: i for i, pair in enumerate(merges)}
    assert [model["vocab"][a + b] for a, b in merges] == sorted(model["vocab"][a + b] for a, b in merges)
    for a, b in merges:
        token = a + b
        parts = list(token.removesuffix("</w>"))
        parts[-1] += "</w>" * token.endswith("</w>")
        while len(parts) > 1:
            at = min(range(len(parts) - 1), key=lambda i: rank.get((parts[i], parts[i + 1]), len(rank)))
            assert (parts[at], parts[at + 1]) in rank
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


def test_strings_have_the_tokenizers_ids(tokenizer_file):
    rng = random.Random(2)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = packing.WordTokens(file.read())
    letters = "aaeeiinnsstthhrrlloABCéßÀçñ的Σσ'’.,!-0٣²_#́"
    texts = [" ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 14))) for _ in range(40)) for _ in range(500)]
    for text in texts:
        assert encoder.encode(text) == encoder.exactly(text)


def test_packed_ids_are_the_tokenizers_ids(spark, tokenizer_file):
    rows = [(i, text, i, "x") for i, text in enumerate(TEXTS * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Task long, offset string").repartition(7)
    ids = own_ids(tokenizer_file, rows)
    pieces = packing.pack(docs, tokenizer_file, end_id=1, length=64)
    assert pieces.columns[:2] == ["doc_id", "Task"]
    found, sequences = {}, {}
    for r in pieces.orderBy("doc_id", "start").collect():
        got = list(struct.unpack(f"<{r.length}I", r.token_ids))
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += got
        assert r.doc_tokens == len(ids[r.doc_id]) and r.Task == r.doc_id
        sequences.setdefault(r.sequence_id, []).append((r.offset, got))
    assert found == ids
    total = sum(map(len, ids.values()))
    assert sorted(sequences) == list(range(-(-total // 64)))
    flat = {}
    for number, parts in sequences.items():
        flat[number] = []
        for offset, got in sorted(parts):
            assert offset == len(flat[number])
            flat[number] += got
    assert all(len(flat[n]) == 64 for n in range(total // 64))
    joined = {r.sequence_id: r for r in packing.join_pieces(pieces, length=64).collect()}
    assert {n: list(struct.unpack(f"<{len(r.token_ids) // 4}I", r.token_ids)) for n, r in joined.items()} == flat
    assert all(sum(r.piece_lengths) == len(flat[n]) for n, r in joined.items())
    assert packing.pack(docs.limit(0), tokenizer_file, end_id=1).count() == 0
    assert packing.pack(docs.select("text").limit(3), tokenizer_file, end_id=1).count() == 3


def test_query_gives_one_row_for_each_piece(spark, tokenizer_file, tmp_path):
    rows = [(5, "word " * 3000), (6, None), (7, "end")]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    ids = own_ids(tokenizer_file, rows)
    got = queries.packed_documents(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    for r in got:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(struct.pack(f"<{len(part)}I", *part)) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
    assert [(r.doc_id, r.start) for r in got] == [(5, 0), (5, 2048), (6, 0), (7, 0)]
    assert [r.sequence_id for r in got] == [0, 1, 1, 1] and [r.offset for r in got] == [0, 0, 953, 954]
