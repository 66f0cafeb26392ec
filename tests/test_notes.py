"""Notes jobs against plain-Python references over the same table."""

import hashlib
import math

import pyarrow.parquet as pq
import pytest

from rankforge.jobs import notes
from rankforge.plans.writes import read_latest
from tests import textref


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def note_rows(folder):
    return pq.read_table(f"{folder}/keeper_notes.parquet").to_pylist()


@pytest.fixture(scope="module")
def label_rows(folder):
    return pq.read_table(f"{folder}/note_labels.parquet").to_pylist()


def test_tokenize_cases(spark):
    # Made-up bodies covering separators, case and empty text.
    rows = [(1, "A  b\tC "), (2, " x"), (3, ""), (4, "   "), (5, None), (6, "Ǆ ﬁne x\x0bY")]
    df = spark.createDataFrame(rows, "note_id long, body string")
    got = {r["note_id"]: r["tokens"] for r in notes.tokens_of(df).collect()}
    assert got[1] == ["a", "", "b", "c"]
    assert got[2] == ["", "x"]
    assert got[3] == [""]
    assert got[4] == []
    assert got[5] == []
    assert got[6] == textref.tokenize("Ǆ ﬁne x\x0bY")


def test_tokenize_matches_reference(spark, folder, note_rows):
    got = {r["note_id"]: r["tokens"] for r in notes.tokenize(spark, folder).collect()}
    assert len(got) == len(note_rows)
    for row in note_rows:
        assert got[row["note_id"]] == textref.tokenize(row["body"]), row["note_id"]


def test_hashing_tf_matches_reference(spark, folder, note_rows):
    got = {}
    for r in notes.hashing_tf(spark, folder).collect():
        got.setdefault(r["note_id"], {})[r["bucket"]] = r["tf"]
    for row in note_rows:
        want = textref.term_counts(textref.tokenize(row["body"]), 262144)
        assert got.get(row["note_id"], {}) == want
    assert textref.bucket("", 262144) == 249180


def test_feature_vectors_match_reference(spark, folder, note_rows):
    got = {r["note_id"]: r for r in notes.note_feature_vectors(spark, folder).collect()}
    assert len(got) == len(note_rows)
    for row in note_rows:
        want = textref.term_counts(textref.tokenize(row["body"]), 1024)
        r = got[row["note_id"]]
        assert r["size"] == 1024
        assert list(r["indices"]) == sorted(want)
        assert list(r["values"]) == [float(want[i]) for i in sorted(want)]


def _resolved(label_rows):
    per = {}
    for r in label_rows:
        if r["mood"] is not None:
            per.setdefault(r["note_id"], []).append(r["mood"])
    return per


def test_resolve_labels(spark, folder, label_rows):
    got = {r["note_id"]: r for r in notes.resolve_note_labels(spark, folder).collect()}
    per = _resolved(label_rows)
    assert set(got) == set(per)
    for note_id, moods in per.items():
        r = got[note_id]
        assert r["n_labels"] == len(moods)
        assert r["conflict"] == (len(set(moods)) > 1)
        assert r["mood"] == (moods[0] if len(set(moods)) == 1 else None)


def _reference_model(note_rows, label_rows):
    per = _resolved(label_rows)
    bodies = {r["note_id"]: r["body"] for r in note_rows}
    train = []
    for note_id, moods in per.items():
        if len(set(moods)) == 1 and note_id in bodies:
            active = set(textref.term_counts(textref.tokenize(bodies[note_id]), 1024))
            train.append((note_id, moods[0], active))
    model = textref.fit_bernoulli([(m, a) for _, m, a in train], 1024)
    return model, train


def test_classifier_parameters_predictions_and_evaluation(spark, folder, note_rows, label_rows):
    model, train = _reference_model(note_rows, label_rows)
    log_prior, log_p, log_q = model
    params = notes.note_classifier_train(spark, folder).collect()
    assert len(params) == len(log_prior) * 1024
    for r in params:
        c, j = r["label"], r["feature"]
        assert r["log_prior"] == pytest.approx(log_prior[c], rel=1e-12) or (
            math.isinf(r["log_prior"]) and math.isinf(log_prior[c])
        )
        assert r["log_p"] == pytest.approx(log_p[c][j], rel=1e-12)
        assert r["log_q"] == pytest.approx(log_q[c][j], rel=1e-12)

    predicted = {r["note_id"]: r for r in notes.note_classifier_predict(spark, folder).collect()}
    assert len(predicted) == len(note_rows)
    for row in note_rows[:200]:
        active = set(textref.term_counts(textref.tokenize(row["body"]), 1024))
        want = textref.score(model, active)
        got = predicted[row["note_id"]]
        assert got["raw_prediction"] == pytest.approx(want, rel=1e-9)
        assert got["prediction"] == want.index(max(want))

    evaluation = {r["mood"]: r for r in notes.note_classifier_evaluate(spark, folder).collect()}
    for mood in {m for _, m, _ in train}:
        rows = [(nid, a) for nid, m, a in train if m == mood]
        assert evaluation[mood]["n"] == len(rows)
        correct = sum(1 for nid, _ in rows if predicted[nid]["prediction"] == mood)
        assert evaluation[mood]["n_correct"] == correct


def test_term_frequencies_and_top_terms(spark, folder, note_rows, label_rows):
    occ, in_notes = {}, {}
    for row in note_rows:
        toks = [t for t in textref.tokenize(row["body"]) if t]
        for t in toks:
            occ[t] = occ.get(t, 0) + 1
        for t in set(toks):
            in_notes[t] = in_notes.get(t, 0) + 1
    got = {r["token"]: r for r in notes.note_term_frequencies(spark, folder).collect()}
    assert set(got) == set(occ)
    for t in occ:
        assert (got[t]["n_occurrences"], got[t]["n_notes"]) == (occ[t], in_notes[t])

    _, train = _reference_model(note_rows, label_rows)
    bodies = {r["note_id"]: r["body"] for r in note_rows}
    per_mood = {}
    for nid, mood, _ in train:
        for t in {t for t in textref.tokenize(bodies[nid]) if t}:
            per_mood.setdefault(mood, {}).setdefault(t, 0)
            per_mood[mood][t] += 1
    top = notes.top_terms_per_mood(spark, folder).collect()
    for mood, counts in per_mood.items():
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        got_rows = sorted((r for r in top if r["mood"] == mood), key=lambda r: r["rank"])
        assert [(r["token"], r["n_notes"]) for r in got_rows] == ordered


def test_note_length_ranks(spark, folder):
    rows = pq.read_table(f"{folder}/keeper_notes.parquet").to_pylist()
    per = {}
    for r in rows:
        if r["lang"] is not None:
            per.setdefault(r["lang"], []).append(len([t for t in textref.tokenize(r["body"]) if t]))
    got = {(r["lang"], r["rank"]): r["n_tokens"] for r in notes.note_length_rank_statistics(spark, folder).collect()}
    want = {}
    for lang, lengths in per.items():
        lengths.sort(reverse=True)
        for rank in (1, 2, 10, 100):
            if rank <= len(lengths):
                want[(lang, rank)] = lengths[rank - 1]
    assert got == want


def _digit(note_id):
    return int(hashlib.md5(str(note_id).encode()).hexdigest()[0], 16)


def _right(train, others, width):
    """How many of ``others`` a directly fitted model predicts right."""
    model = textref.fit_bernoulli(train, width)
    scores = [(m, textref.score(model, a)) for m, a in others]
    return sum(s.index(max(s)) == m for m, s in scores)


def _labelled(folder, width):
    notes_of, labels = (pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("keeper_notes", "note_labels"))
    moods = {}
    for row in labels:
        if row["mood"] is not None:
            moods.setdefault(row["note_id"], set()).add(row["mood"])
    return [
        (r["note_id"], next(iter(moods[r["note_id"]])), set(textref.term_counts(textref.tokenize(r["body"]), width)))
        for r in notes_of
        if len(moods.get(r["note_id"], ())) == 1
    ]


def test_accuracy_on_notes_kept_out_of_training(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = _labelled(folder, 1024)
    splits = {"holdout": [(m, a) for i, m, a in rows if _digit(i) < 3], "train": [(m, a) for i, m, a in rows if _digit(i) >= 3]}
    got = {r.split: r for r in notes.note_classifier_holdout(spark, folder).collect()}
    for name, own in splits.items():
        right = _right(splits["train"], own, 1024)
        assert (got[name].n, got[name].n_correct, got[name].accuracy) == (len(own), right, right / len(own))


def test_widths_compared_by_models_that_have_not_seen_the_fold(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    got = {r.num_features: r for r in notes.compare_widths(spark, folder, [16, 64]).collect()}
    for width in (16, 64):
        rows = _labelled(folder, width)
        right = sum(
            _right([(m, a) for i, m, a in rows if _digit(i) % 4 != fold], [(m, a) for i, m, a in rows if _digit(i) % 4 == fold], width)
            for fold in range(4)
        )
        assert (got[width].n, got[width].n_correct) == (len(rows), right)
    assert [w for w, r in got.items() if r.chosen] == [max(got, key=lambda w: (got[w].n_correct, -w))]
    notes.refit_and_predict(spark, folder, 64, f"{tmp_path}/model", f"{tmp_path}/moods")
    assert read_latest(spark, f"{tmp_path}/moods").count() == pq.read_table(f"{folder}/keeper_notes.parquet").num_rows


def test_suspect_labels_by_models_that_have_not_seen_the_fold(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows, wanted = _labelled(folder, 1024), {}
    for fold in range(4):
        model = textref.fit_bernoulli([(m, a) for i, m, a in rows if _digit(i) % 4 != fold], 1024)
        for note, mood, active in rows:
            scores = textref.score(model, active)
            if _digit(note) % 4 == fold and scores.index(max(scores)) != mood:
                wanted[note] = (mood, scores.index(max(scores)), pytest.approx(max(scores) - scores[mood]))
    found = {r.note_id: (r.mood, r.suggested_mood, r.margin) for r in notes.suspect_note_labels(spark, folder).collect()}
    assert found == wanted and wanted


def test_suspect_labels_that_other_folds_lack(spark):
    # Made-up notes; only one has mood 2, so no model that judges it knows that mood.
    rows = [(i, "runs and plays" if i % 2 else "sleeps all day", i % 2) for i in range(40)]
    schema = "note_id long, body string, mood int"
    found = notes.suspect_labels(spark.createDataFrame([*rows, (41, "runs and plays", 2)], schema)).collect()
    assert [tuple(r) for r in found] == [(41, 2, 1, math.inf)]
    assert notes.suspect_labels(spark.createDataFrame(rows[:1], schema)).count() == 0
    assert notes.suspect_labels(spark.createDataFrame([], schema)).count() == 0
