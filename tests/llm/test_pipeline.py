"""The corpus pipeline over small tables: what each stage must catch, and what must stay."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(seed, n=60):
    """Made-up words, so that no two texts have passages in common."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture
def run(spark, tmp_path):
    def of(docs, benchmark):
        tables = {
            "documents": spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs], SCHEMA),
            "benchmark": spark.createDataFrame(benchmark, "item_id string, text string"),
            "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        }
        for name, table in tables.items():
            table.write.parquet(f"{tmp_path}/{name}.parquet")
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return of


def test_stages_catch_copies_repeats_and_leaks(run):
    notice, item = prose("notice"), prose("item", 12)
    docs = {
        1: prose(1),
        2: prose(2) + "\n" + notice,
        3: prose(3) + "\n" + notice,  # the notice goes, the rest stays
        4: prose(4, 300),
        5: prose(4, 300) + " end",  # near copy
        6: prose(6) + " " + item,  # holds a benchmark passage
        7: "too short",
        8: None,
        9: prose(9),
    }
    rows = run([*docs.items(), (9, docs[9])], [("q1", item), (None, None)])
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sizes = {r.doc_id: r.n_tokens for r in rows}
    kept = {1: docs[1], 2: docs[2], 3: prose(3), 4: docs[4], 9: docs[9]}
    assert sizes == {i: len(vocabulary.encode(t, add_special_tokens=False).ids) for i, t in kept.items()}


def test_empty_tables(run):
    assert run([], []) == []
