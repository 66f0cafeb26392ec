"""Benchmark passages and repeated lines against plain-Python versions."""

import random
import re
from collections import Counter

import pytest

from rankforge.llm.decontamination import drop_contaminated, find_benchmark_passages
from rankforge.llm.line_dedup import drop_repeated_lines

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected_passages(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        parts = words(item_text)
        size = min(window, len(parts))
        for start in range(len(parts) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == parts[start : start + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


def passage_rows():
    rng = random.Random(5)
    vocabulary = ["a", "b", "c", "été", "X9", "漢字"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 4, 6, 9])))) for i in range(12) if i != 3]
    items = [(i, t) for i, t in items if len(t.split()) > 2] + [(77, None), (78, ""), (79, "--- !"), (None, "zz yy xx")]
    docs = [(i, " ,\n".join(rng.choices(vocabulary, k=rng.randrange(40)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "zz-YY.xx"), (62, "zz-YY.xx"), (None, "zz yy"), (63, "q " * 30_000 + "zz yy xx")]
    return docs, items


@pytest.mark.parametrize("block_bytes", [8_000_000, 20])
def test_passages_equal_brute_force(spark, block_bytes):
    docs, items = passage_rows()
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'old' AS N_WORDS", "1 AS item_id")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = find_benchmark_passages(table, benchmark, window=5, block_bytes=block_bytes).collect()
    got = sorted((str(r.doc_id), r.text or "", r.n_words, sum(s.end - s.start for s in r.hit_spans), r.hit_items) for r in rows)
    assert got == sorted((str(d), t or "", *expected_passages(t, items, 5)) for d, t in docs)


def test_no_benchmark_leaves_all_documents_clean(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id int, text string")
    assert drop_contaminated(docs, empty).count() == 2
    assert drop_contaminated(docs.limit(0), empty).count() == 0
    full = spark.createDataFrame([(7, "B c")], "item_id int, text string")
    assert [r.doc_id for r in drop_contaminated(docs, full).collect()] == [2]


def cut(spark, rows, **sizes):
    """The text that is left of each (id, text)."""
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), **sizes).collect()
    return {r.doc_id: r.text for r in out}


def test_repeated_runs_go_and_first_places_stay(spark):
    long_line = " ".join(f"word{i}" for i in range(60))
    one, two, six = "one line that has more than ten words in it for sure", "and another one that is about as long as the first was", "six words are not so many"
    rows = [
        (1, f"alpha\n{one}\n{two}\ndelta"),
        (2, f"new\n{one}\n\n  {two} \nother"),  # blank lines and indents do not matter
        (3, f"{one}\nown\n{two}"),  # one span alone is no run
        (4, f"start\n{long_line}\nend"),
        (5, f"different\n  {long_line} \nlast"),  # one long line is a run
        (6, f"x\n{one}\n{six}\n{six}\ny\n{one}\n{six}\n{six}\nw"),  # a run repeated in its own text
        (8, None),
        (9, ""),
        (10, "\n\n\n"),
        (10, "\n\n\n"),
        (None, f"{one}\n{two}"),
        (11, "\n".join(["same"] * 3000)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' AS id", "0 AS lines")
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "id", "lines", "n_removed_lines"]
    got = sorted(((r.doc_id, r.text, r.n_removed_lines) for r in out.collect()), key=str)
    want = [(d, t, 0) for d, t in rows if d not in (2, 5, 6, 11)]
    want += [(2, "new\nother", 3), (5, "different\nlast", 1), (6, f"x\n{one}\n{six}\n{six}\ny\nw", 3), (11, "\n".join(["same"] * 10), 2990)]
    assert got == sorted(want, key=str)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_code_and_table_rows_stay(spark):
    rows = [(1, "int f() {\n  while (x) {\n    go();\n  }\n}"), (2, "int g() {\n  while (y) {\n    stop();\n  }\n}"), (3, "a,1\n0\n0\n0\nb,2")]
    assert cut(spark, rows) == dict(rows)


def test_every_repeated_run_in_a_hot_group_is_cut(spark):
    shared = [f"common line number {i} that every one of the documents has" for i in range(3)]
    rows = [(i, "\n".join([f"head {i}", *shared, f"tail {i}"])) for i in range(400)]
    assert cut(spark, rows) == {i: t if i == 0 else f"head {i}\ntail {i}" for i, t in rows}


def test_cuts_lie_between_what_must_and_what_may_go(spark):
    rng = random.Random(6)
    words, window = 4, 3
    rows = [(i, "\n".join(rng.choice(["a", "b", "c d", "e f g", "h i j k", ""]) for _ in range(rng.randint(0, 14)))) for i in range(120)]

    def spans(text):
        lines = [(i, line) for i, line in enumerate(text.split("\n")) if line]
        for at in range(len(lines)):
            for end in range(at + 1, len(lines) + 1):
                if sum(len(line.split()) for _, line in lines[at:end]) >= words:
                    yield tuple(line for _, line in lines[at:end]), {i for i, _ in lines[at:end]}
                    break

    got = cut(spark, rows, span_words=words, window=window)
    seen, seen_runs = set(), set()
    for i, text in rows:
        own = list(spans(text))
        may, must = set(), set()
        for at, (span, lines) in enumerate(own):
            earlier = span in seen or any(span == other for other, _ in own[:at])
            may |= lines if earlier else set()
            run = own[at : at + window]
            if len(run) == window and tuple(s for s, _ in run) in seen_runs:
                must |= set().union(*(lines for _, lines in run))
        least, most = ([line for at, line in enumerate(text.split("\n")) if line and at not in cuts] for cuts in (may, must))
        left = [line for line in got[i].split("\n") if line]
        assert len(least) <= len(left) <= len(most)
        assert Counter(least) <= Counter(left) <= Counter(most)
        seen |= {span for span, _ in own}
        seen_runs |= {tuple(s for s, _ in own[at : at + window]) for at in range(len(own) - window + 1)}
