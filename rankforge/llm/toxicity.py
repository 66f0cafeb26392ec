"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Documents carry one label, tokens none. So the words that explain the toxic documents are found
first: again and again the word that stands in most unexplained toxic texts and in (almost) no
clean one. Tokens of these words are the labelled spans that the field is trained on, with word
and affix features, so it also recognises forms it has not seen.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.llm.batches import add_columns

#: Labelled documents of each kind that a model is fitted on at most, chosen by the hash of their ids.
SAMPLE_ROWS = 1_500
#: Most tokens in a training segment. Every token of the fitted documents lies in one.
SEGMENT = 32
_BUCKETS = 1 << 18
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def tokens_of(text: str | None) -> list[bytes]:
    """Words of letters in UTF-8, A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_LETTERS).split() if text else []


def _features(word: bytes) -> list[int]:
    parts = (b"w" + word, b"4" + word[:4], b"6" + word[:6], b"s" + word[-4:], b"bias")
    return [zlib.crc32(p) % _BUCKETS for p in parts]


def _stems(word: bytes) -> set[bytes]:
    """The word itself and its first five bytes."""
    return {b"=" + word, word[:5]}


def telling_stems(texts: Sequence[set[bytes]], toxic: Sequence[bool], support: int = 4) -> set[bytes]:
    """Stems that together explain the toxic texts, by greedy covering; clean texts lack them."""
    clean: Counter = Counter(w for words, bad in zip(texts, toxic) if not bad for w in words)
    holders: defaultdict[bytes, set[int]] = defaultdict(set)
    for i, words in enumerate(texts):
        if toxic[i]:
            for word in words:
                holders[word].add(i)
    rivals = {w: h for w, h in holders.items() if len(h) >= support and 50 * clean[w] <= len(h)}
    found: set[bytes] = set()
    left = {i for i, bad in enumerate(toxic) if bad}
    while rivals:
        best = max(rivals, key=lambda w: (len(rivals[w] & left), len(rivals[w]), w))
        news = rivals.pop(best) & left
        if len(news) < support:
            break
        found.add(best)
        left -= news
    often = max((len(holders[w]) for w in found), default=0) // 20
    return found | {w for w in rivals if len(rivals[w]) > max(often, 5 * support)}


@dataclass
class ToxicityModel:
    """Feature weights for the toxic state, transition weights and the calibration of scores."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float

    def evidence(self, word: bytes) -> float:
        return float(np.clip(self.weights[_features(word)].sum(), -20, 20))


def messages(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the tokens up to each one, and those behind it, say for its toxic state, as odds.

    ``evidence`` has the sequences one after another. All sequences take a step at once; what is
    carried is the ratio of the two states, so nothing under- or overflows.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(1, (lengths.max() if len(lengths) else 0) + 1), side="right")
    odds, m = np.exp(evidence), np.exp(moves)
    ahead, back = np.empty_like(odds), np.empty_like(odds)
    state = np.empty(0)
    for step, live in enumerate(running):
        at = starts[:live] + step
        state = odds[at] * ((m[0, 1] + m[1, 1] * state[:live]) / (m[0, 0] + m[1, 0] * state[:live]) if step else 1.0)
        ahead[at] = state
    state = np.ones(len(order))
    for step in range(len(running) - 1, -1, -1):
        at = starts[: running[step]] + step
        more = running[step + 1] if step + 1 < len(running) else 0
        now = np.ones(len(at))
        after = odds[at[:more] + 1] * state[:more]
        now[:more] = (m[1, 0] + m[1, 1] * after) / (m[0, 0] + m[0, 1] * after)
        back[at] = state = now
    return ahead, back


def marginals(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of the toxic state of every token, by the forward and backward recursion."""
    ahead, back = messages(evidence, lengths, moves)
    both = ahead * back
    return both / (1 + both)


def expected_moves(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected number of moves between each two states, from the joint probability of neighbours."""
    ahead, back = messages(evidence, lengths, moves)
    first = np.delete(np.arange(len(evidence)), np.cumsum(lengths[lengths > 0]) - 1)
    before, after = ahead[first], (np.exp(evidence) * back)[first + 1]
    joint = np.exp(moves)[:, :, None] * np.array([[np.ones_like(before), after], [before, before * after]])
    return (joint / joint.sum(axis=(0, 1))).sum(axis=2)


def train(texts: Sequence[str | None], toxic: Sequence[bool], passes: int = 25) -> ToxicityModel:
    """A model from labelled documents; without toxic and clean ones it scores all texts alike."""
    documents = [tokens_of(t) for t in texts]
    share = (sum(toxic) + 1) / (len(toxic) + 2)
    model = ToxicityModel(np.zeros(_BUCKETS), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    stems = {w: _stems(w) for d in documents for w in d}
    found = telling_stems([{s for w in set(d) for s in stems[w]} for d in documents], toxic)
    telling = {w for w, own in stems.items() if not found.isdisjoint(own)}
    if not telling:
        return model
    segments = [words[i : i + SEGMENT] for words in documents for i in range(0, len(words), SEGMENT)]
    lengths = np.array([len(s) for s in segments], np.int64)
    words = [w for s in segments for w in s]
    names, place = np.unique(np.array(words, object), return_inverse=True)
    features = np.array([_features(w) for w in names])
    truth = np.array([w in telling for w in names], float)[place]
    first = np.delete(np.arange(len(words)), np.cumsum(lengths) - 1)
    seen = np.bincount((2 * truth[first] + truth[first + 1]).astype(int), minlength=4).reshape(2, 2)
    squares, move_squares = np.full(_BUCKETS, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(passes):
        evidence = np.clip(model.weights[features].sum(axis=1), -20, 20)[place]
        p = marginals(evidence, lengths, model.moves)
        errors = np.bincount(place, truth - p, len(names))
        slope = np.bincount(features.ravel(), np.repeat(errors, features.shape[1]), _BUCKETS) - 0.01 * model.weights
        squares += slope**2
        model.weights += 0.5 * slope / np.sqrt(squares)
        turn = seen - expected_moves(evidence, lengths, model.moves) - 0.01 * model.moves
        move_squares += turn**2
        model.moves += 0.1 * turn / np.sqrt(move_squares)
    peaks = np.array([highest for highest, _ in score_documents(documents, model, {})])
    model.slope, model.offset = _calibrate(peaks, np.array(toxic, float))
    return model


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from ``x`` to the probability of ``y``."""
    design, found = np.stack([x, np.ones_like(x)], axis=1), np.array([0.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.1
        found = found + np.clip(np.linalg.solve(curve, design.T @ (y - p) - 0.1 * found), -1, 1)
    return float(max(found[0], 0.0)), float(found[1])


def score_documents(documents: list[list[bytes]], model: ToxicityModel, known: dict[bytes, float]) -> list[tuple[float, list[int]]]:
    """For each document the highest log-odds of a token, and the places of its toxic tokens."""
    for word in {w for d in documents for w in d} - known.keys():
        known[word] = model.evidence(word)
    lengths = np.array([len(d) for d in documents], np.int64)
    evidence = np.array([known[w] for d in documents for w in d], float)
    p = np.clip(marginals(evidence, lengths, model.moves), 1e-9, 1 - 1e-9)
    ends = np.cumsum(lengths)
    out = []
    for start, end in zip((ends - lengths).tolist(), ends.tolist()):
        own = p[start:end]
        top = own.max() if len(own) else 1e-9
        out.append((float(np.log(top / (1 - top))), np.flatnonzero(own >= 0.5).tolist() if top >= 0.5 else []))
    return out


def _spans(text: str, places: list[int]) -> list[dict[str, int]]:
    """Character ranges of the words at ``places``; neighbours form one range."""
    data = text.encode("utf-8", "replace")
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_LETTERS))]
    found: list[list[int]] = []
    for i in places:
        if found and found[-1][2] == i - 1:
            found[-1][1:] = [words[i][1], i]
        else:
            found.append([*words[i], i])
    return [{"start": len(data[:a].decode()), "end": len(data[:b].decode())} for a, b, _ in found]


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from at most ``sample`` toxic and as many clean documents; other labels are ignored.

    Every labelled row counts with its own label, also where texts are equal.
    """
    known = labels.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("labelled_id"), F.col(toxic).alias("toxic"))
    first = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample) for kind in (0, 1)]
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(first[0].union(first[1])), F.col("doc_id") == F.col("labelled_id"))
    found = rows.select("doc_id", "text", "toxic").orderBy("doc_id", "text", "toxic").collect()
    return train([r["text"] for r in found], [bool(r["toxic"]) for r in found])


_FIELDS = [
    T.StructField("toxicity", T.DoubleType()),
    T.StructField("toxic_spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans`` (character ranges) of every whole text.

    Columns of these names are replaced. A null or empty text has no spans and a low score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        own, known = shared.value, {}

        def compute(texts):
            if len(known) > 500_000:
                known.clear()
            found = score_documents([tokens_of(t) for t in texts], own, known)
            scores = [1 / (1 + float(np.exp(-np.clip(own.slope * top + own.offset, -30, 30)))) for top, _ in found]
            return scores, [_spans(t, places) if places else [] for t, (_, places) in zip(texts, found)]

        return compute

    return add_columns(docs, [text], _FIELDS, setup)
