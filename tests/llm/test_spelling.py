"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest
from pyspark.sql import functions as F

from rankforge.llm import spelling


def apart_by_one(a, b):
    """Whether two words differ by one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def direct(counts, ratio=10):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if apart_by_one(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = (len(near), best if best and counts[best] >= ratio * n else None)
    rows = {}
    for word, (n_near, form) in found.items():
        root = word
        while found[root][1]:
            root = found[root][1]
        rows[word] = (form, root, counts[word], n_near, counts[form] if form else None)
    return rows


def made_up_counts():
    rng = random.Random(8)
    counts = {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "aaaaaaaab": 200, "x" * 5000: 3, "x" * 4999: 40, "éàüéàüé": 5, "éàüéàüÿ": 50}
    for _ in range(40):
        word = "".join(rng.choice("abcéÿ") for _ in range(rng.randint(7, 10)))
        for _ in range(12):
            at = rng.randrange(len(word))
            counts[word] = rng.choice([2, 3, 30, 400, 5000])
            word = rng.choice([word[:at] + rng.choice("abcÿ") + word[at + 1 :], word[:at] + word[at + 1 :], word[:at] + "b" + word[at:]])
    return counts


@pytest.mark.parametrize("filter_words", [spelling.FILTER_WORDS, 100])
def test_variants_equal_comparison_of_all_pairs(spark, monkeypatch, filter_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    counts = made_up_counts()
    vocabulary = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n int, near string")
    got = {r[0]: tuple(r[1:]) for r in spelling.group_variants(vocabulary.repartition(3)).collect()}
    assert got == direct(counts)


def test_words_without_neighbours_and_empty_tables(spark):
    words = spark.createDataFrame([("lonesome", 4), (None, 3), ("nothing", None), ("", 2)], "word string, n long")
    assert [tuple(r) for r in spelling.group_variants(words).collect()] == [("lonesome", None, "lonesome", 4, 0, None)]
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_words_of_documents(spark):
    rows = [("Straße-ÉCLAIRS éclairs ÉCLAIRs short", ), (None, ), ("", ), ("ÉCLAIRS42tomatoes tomatoes", ), ("tomatoes " * 100_000, )]
    docs = spark.createDataFrame(rows, "text string")
    got = {r.word: r.n for r in spelling.count_words(docs, spelling.words_of("text")).collect()}
    assert got == {"Éclairs": 3, "tomatoes": 100_002}
    assert docs.select(F.size(spelling.words_of("text"))).count() == 5
