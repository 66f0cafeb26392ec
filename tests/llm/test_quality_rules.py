"""Text statistics against plain counting, and the rule learner on labelled rows."""

import random
import re

from rankforge.llm.quality_rules import fit_rules, keep_good, learn_rules, rate_documents

SPLIT = re.compile("[ \t-\r]+")


def counts(text):
    text = text or ""
    words = [w for w in SPLIT.split(text) if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if SPLIT.sub("", line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(again),
    )


def test_statistics_equal_plain_counting(spark):
    rng = random.Random(2)
    parts = ["a", "b", "é#", "漢|", "B!", "\n", "\n", "\t", "  ", "\x0b", " ", "🙂", "<x>"]
    texts = [rng.choice(["", " ", "\n"]).join(rng.choices(parts, k=rng.randrange(120))) for _ in range(150)]
    texts += [" ".join(rng.choices("ab", k=n)) for n in (7, 8, 9, 16, 40, 90)] + ["a b c d e f g h " * 3, "w " * 5000, "", None, "\n\n"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string").selectExpr("*", "1 AS KEPT", "2 AS words")
    for row in rate_documents(docs, []).collect():
        s = row.statistics
        n_words, *_, repeated = want = counts(row.text)
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == want
        assert row.base_failed == (n_words < 20 or 100 * repeated > 30 * n_words)
        assert row.kept != row.base_failed


def labelled(start, number):
    """Made-up texts: shouted or symbol-ridden ones are unwanted."""
    rng = random.Random(start)
    for i in range(start, start + number):
        words = [rng.choice(["stone", "river", "light", "under", "green"]) + str(rng.randrange(99)) for _ in range(60)]
        kind = rng.randrange(4)
        text = " ".join(w.upper() for w in words) if kind == 0 else " ".join(w + "***" for w in words) if kind == 1 else " ".join(words)
        yield i, text, int(kind > 1)


def test_learned_rules_hold_on_unseen_texts(spark):
    rows = [*labelled(0, 600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1, None), (None, 0), (9999, 1), (3, 5)], "doc_id int, quality int")
    rules = fit_rules(docs, labels)
    assert rules
    unseen = [*labelled(1000, 300), (5000, None, 0), (5001, "", 0)]
    table = spark.createDataFrame([r[:2] for r in unseen], "doc_id int, text string")
    kept = {r.doc_id for r in keep_good(table, rules).collect()}
    assert kept == {i for i, _, quality in unseen if quality}


def test_no_rules_without_both_kinds():
    assert learn_rules([], []) == []
    assert learn_rules([[1.0] * 7] * 30, [False] * 30) == []
    assert learn_rules([[1.0] * 7] * 30, [True, False] * 15) == []
