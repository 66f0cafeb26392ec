"""Main text of pages in layouts the model has not seen, and toxicity on held-out texts."""

import itertools
import math
import random
import time

import numpy as np
import pytest

from rankforge.llm.html_text import EXAMPLES, example_model, extract_main_text, parse
from rankforge.llm.toxicity import expected_moves, fit, marginals, score_toxicity

# Made-up pages: (html, main text).
PAGES = [
    ("<body><nav><a href='/'>Home</a></nav><article><h1>Tea &amp; cake</h1><p>One<b>two</b> <i>three</i><br>four.\n\n<p>Five.</article></body>", "Tea & cake Onetwo three four. Five."),
    ("<DIV CLASS=ad>Buy.</DIV><MAIN><P>Kept &lt;text&gt; here, as it is.</P><SCRIPT>var a='</p>';</SCRIPT></MAIN><FOOTER>Foot</FOOTER>", "Kept <text> here, as it is."),
    ("<article><p>The text of the article, a sentence long.</p><div class='comments'><p>A reader says that it is good, and says it at length.</p></div></article>", "The text of the article, a sentence long."),
    ("<article><p>Open to the end <b>of the page, without any end tag", "Open to the end of the page, without any end tag"),
    ("<article><p>The sum <math><mi>a</mi><mo>+</mo><mn>2</mn></math> is even in all of these cases.</p></article>", "The sum a+2 is even in all of these cases."),
    ("<style>p{}</style><!-- <p>no</p> --><form><p>Name</p></form>", ""),
    ("<article>" + "<div>" * 20 + "deep", "deep"),
    ("<", ""),
    ("", ""),
    (None, ""),
]


def test_main_text_of_pages(spark):
    table = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(PAGES)], "page_id int, html string")
    rows = extract_main_text(table.selectExpr("*", "1 AS MAIN_TEXT", "2 AS url")).collect()
    assert {r.page_id: r.main_text for r in rows} == {i: t for i, (_, t) in enumerate(PAGES)}
    assert extract_main_text(table.limit(0)).count() == 0
    assert example_model().extract("<div>" * 50_000 + "deep") in ("", "deep")


def test_hidden_elements_without_end_tag_end_with_their_parent():
    def text(page):
        return [line for _, line in parse(page)[1]]

    assert text("<div><datalist><option value=a>A<option value=b>B</datalist></div><p>Article</p>") == ["Article"]
    assert text("<div><select><optgroup><option>A<optgroup><option>B</select></div><p>Article</p>") == ["Article"]
    assert text("<div>Head<button><p>Press</div><article>Body <svg><path/><g>x</g></svg>text</article>") == ["Head", "Body text"]
    assert text("<p>Before<button><div>x</div></button> after</p><script>if (a</div>) b") == ["Before after"]


def test_messages_give_exact_marginals():
    model = example_model()
    blocks, _ = parse(EXAMPLES.read_text(encoding="utf-8").split("<page>")[7])
    blocks = blocks[:9]
    scores = {}
    for states in itertools.product((0, 1), repeat=len(blocks)):
        total = sum(s * sum(model.weights.get(f, 0.0) for f in b.features) for s, b in zip(states, blocks))
        scores[states] = math.exp(total + sum(model.pairs[states[b.parent]][s] for s, b in zip(states[1:], blocks[1:])))
    for i, odds in enumerate(model.beliefs(blocks)[0]):
        on = sum(v for states, v in scores.items() if states[i])
        assert odds == pytest.approx(math.log(on / (sum(scores.values()) - on)))


def test_chain_marginals_equal_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    lengths, moves = np.array([3, 0, 6, 1]), rng.normal(size=(2, 2))
    evidence = rng.normal(size=10)
    want, at = [], 0
    for size in lengths:
        total, on = 0.0, np.zeros(size)
        for states in itertools.product((0, 1), repeat=int(size)):
            value = math.exp(np.dot(states, evidence[at : at + size]) + sum(moves[a, b] for a, b in zip(states, states[1:])))
            total, on = total + value, on + value * np.array(states)
        want.extend(on / total)
        at += size
    assert marginals(evidence, lengths, moves) == pytest.approx(np.array(want))


def labelled(start, count):
    """Made-up texts; invented words stand for insults."""
    rng = random.Random(start)
    for i in range(start, start + count):
        words = [rng.choice("north stone river lamp under green quiet table".split()) for _ in range(rng.randrange(5, 90))]
        toxic = rng.random() < 0.3
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Grumbox", "vlarkish,", "éspurk"]))
        yield i, " ".join(words), int(toxic)


def test_toxicity_on_held_out_texts(spark):
    rows = [*labelled(0, 400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (3, None), (9999, 1)], "doc_id int, toxic int")
    model = fit(docs, labels)
    unseen = [*labelled(5000, 300), (1, None, 0), (2, "", 0), (3, "!!! 123", 0), (4, "river " * 50_000, 0)]
    table = spark.createDataFrame([r[:2] for r in unseen], "doc_id int, text string").selectExpr("*", "'x' AS Toxicity")
    found = {r.doc_id: r for r in score_toxicity(table, model).collect()}
    for i, text, toxic in unseen:
        assert (found[i].toxicity >= 0.5) == bool(toxic)
        assert [text[s.start : s.end] in ("Grumbox", "vlarkish", "éspurk") for s in found[i].toxic_spans] == [True] * toxic


def test_no_labels_score_all_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    model = fit(docs, spark.createDataFrame([], "doc_id int, toxic int"))
    assert {r.toxicity for r in score_toxicity(docs, model).collect()} == {0.5}


def test_pages_with_many_open_elements_take_linear_time():
    for page in ("<span>" * 50_000 + "<p>x" * 50_000, "<p><div>" + "<span>" * 50_000 + "<p>x</b></i>" * 50_000, "<b><div>" * 20_000 + "</b></li></td>" * 50_000):
        start = time.process_time()
        parse(page)
        assert time.process_time() - start < 20


def test_expected_moves_equal_sums_over_all_states():
    rng = np.random.default_rng(2)
    lengths, moves = np.array([4, 1, 0, 3]), rng.normal(size=(2, 2))
    evidence = rng.normal(size=8)
    want, start = np.zeros((2, 2)), 0
    for length in lengths:
        part, total = np.zeros((2, 2)), 0.0
        for states in itertools.product((0, 1), repeat=int(length)):
            pairs = list(zip(states, states[1:]))
            weight = math.exp(sum(evidence[start + i] for i, s in enumerate(states) if s) + sum(moves[p] for p in pairs))
            total += weight
            for p in pairs:
                part[p] += weight
        want += part / total
        start += length
    assert np.allclose(expected_moves(evidence, lengths, moves), want)
