"""Digests and counts of the corpus queries, computed again in plain Python."""

import hashlib
import os
import struct

import pytest
import xxhash
from tokenizers import Tokenizer

from rankforge.llm import queries

SHARED = "the river bends twice before it reaches the old stone bridge near the mill"
TEXTS = {1: f"First. {SHARED}", 2: f"Again: {SHARED} and on", 3: "É ÀB c", 4: "", 5: None, 6: "a B c d E"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*TEXTS.items()], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def digest(data):
    return hashlib.sha256(data).hexdigest()


def test_token_digests(spark, folder):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = {}
    for i, text in TEXTS.items():
        ids = vocabulary.encode(text or "", add_special_tokens=False).ids
        decoded = vocabulary.decode(ids, skip_special_tokens=False)
        wanted[i] = (len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(decoded.encode()))
    found = queries.token_digests(spark, folder).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found} == wanted


def test_repeated_strings(spark, folder):
    seen, wanted = set(), {}
    for i, text in TEXTS.items():
        data = (text or "").encode()
        strings = [data[a : a + 50] for a in range(len(data) - 49)]
        gone = {b for a, s in enumerate(strings) if s in seen for b in range(a, a + 50)}
        seen |= set(strings)
        spans = sum(b - 1 not in gone for b in gone)
        wanted[i] = (len(data), len(gone), spans, digest(bytes(c for b, c in enumerate(data) if b not in gone)))
    found = queries.repeated_strings(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == wanted
    assert wanted[2][1] > 50


def test_fingerprints(spark, folder):
    wanted = {}
    for i, text in TEXTS.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        shingles = [" ".join(words[a : a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        wanted[i] = f"{bits:016x}"
    found = {r.doc_id: r for r in queries.near_duplicates(spark, folder).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == wanted
    assert found[5].component_id == 4  # texts without words are copies of each other
