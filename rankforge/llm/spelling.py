"""Group spelling variants: words that differ by one letter, and the frequent form behind a rare one.

Comparing all pairs of words is out of the question, and so is shuffling every word's possible
neighbours: a word of nine letters has about 1,600. So each task makes the neighbours of its words
as numbers only and looks them up in a Bloom filter of the vocabulary, kept by word length in blocks
of one cache line. What the filter lets through is spelt out and joined to the vocabulary, which
removes the filter's false positives.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.plans.reuse import materialize

#: Letters of words, and those tried in place of others: a to z and the letters from U+00C0 to U+00FF.
LETTERS = "".join(map(chr, [*range(97, 123), *range(0xC0, 0x100)]))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Shortest word that takes part.
LEAST_LETTERS = 7
#: Occurrences that a word needs.
LEAST_COUNT = 2
#: How many times as frequent as a word its form is.
RATIO = 10
#: Words in one filter, which takes 2 bytes for each. Larger vocabularies are looked up in turns.
FILTER_WORDS = 16_000_000

_BLOCK_BITS, _BITS_A_WORD, _PROBES = 512, 16, 6
#: Filter blocks built in one group.
_SEGMENT = 1024
#: Neighbours made at once.
_AT_ONCE = 500_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))


def words_of(text: str | Column, least: int = LEAST_LETTERS) -> Column:
    """The words of ``text`` that have at least ``least`` letters, with A to Z in lower case."""
    lower = F.translate(text, _CAPITALS, _CAPITALS.lower())
    return F.regexp_extract_all(lower, F.lit(f"[a-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))


def count_words(docs: DataFrame, words: Column, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): how often each word occurs in the arrays ``words`` of all ``docs``; null arrays have none."""
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.char_length("word") >= LEAST_LETTERS) & (F.col("n") >= least_count))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def _letter_numbers(codes: np.ndarray) -> np.ndarray:
    return _mixed((codes.astype("uint64") + np.uint64(1)) * _ODD)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, "uint64"), np.full(count, base)]), dtype="uint64")


def _by_length(words: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """The words of each length, with the code points of their letters as a matrix."""
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for length, same in groups.items():
        yield same, np.frombuffer("".join(same).encode("utf-32-le"), "<u4").reshape(-1, length)


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """One number for each row of letters: the sum of the letters' numbers times powers of an odd one."""
    return (_letter_numbers(codes) * _powers(_ODD, codes.shape[1])[:-1]).sum(axis=1, dtype="uint64")


class Layout:
    """Where the filter keeps the words of each length, and which bits a word sets."""

    def __init__(self, counts: dict[int, int], turns: int):
        self.blocks = {length: max(1, -(-n * _BITS_A_WORD // (_BLOCK_BITS * turns))) for length, n in counts.items()}
        ends = np.cumsum([self.blocks[length] for length in sorted(self.blocks)])
        self.first = dict(zip(sorted(self.blocks), [0, *ends.tolist()], strict=False))
        self.total, self.turns = int(ends[-1]) if len(ends) else 0, turns

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Turn, block and bit source of words of ``length`` letters with these hashes."""
        mixed = _mixed(hashes)
        high = mixed >> np.uint64(32)
        block = ((high * np.uint64(self.blocks[length])) >> np.uint64(32)) + np.uint64(self.first[length])
        bits = _mixed(mixed * _ODD)
        return (bits >> np.uint64(54)) % np.uint64(self.turns), block, bits


def _bit(bits: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
    """Word of the block and mask that the ``probe``-th bit stands for."""
    at = (bits >> np.uint64(9 * probe)) & np.uint64(_BLOCK_BITS - 1)
    return at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63))


def _places(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, codes in _by_length(batch.column(0).to_pylist()):
            turn, block, bits = layout.place(word_hashes(codes), codes.shape[1])
            columns = [turn, block // np.uint64(_SEGMENT), block % np.uint64(_SEGMENT), bits]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype("int64")) for c in columns], names=["turn", "segment", "block", "bits"])


def _segment(table: pa.Table) -> pa.Table:
    """The part of a filter that these words fill."""
    found = np.zeros(_SEGMENT * 8, "uint64")
    block, bits = (table.column(c).to_numpy().astype("uint64") for c in ("block", "bits"))
    for probe in range(_PROBES):
        word, mask = _bit(bits, probe)
        np.bitwise_or.at(found, (block * np.uint64(8) + word).astype("int64"), mask)
    return pa.table({"segment": table.column("segment").slice(0, 1), "bytes": pa.array([found.tobytes()])})


def _present(table: np.ndarray, layout: Layout, hashes: np.ndarray, length: int, turn: int) -> np.ndarray:
    """Which of ``hashes`` may be words of ``length`` letters in the filter of this turn."""
    turns, block, bits = layout.place(hashes, length)
    left = np.flatnonzero(turns == turn) if layout.turns > 1 else np.arange(len(hashes))
    for probe in range(_PROBES):
        word, mask = _bit(bits[left], probe)
        left = left[(table[(block[left] * np.uint64(8) + word).astype("int64")] & mask) != 0]
    return left


def likely_neighbours(words: list[str], table: np.ndarray, layout: Layout, turn: int = 0) -> Iterator[tuple[str, str]]:
    """(word, neighbour) for neighbours that the filter holds, each pair from one side only.

    A neighbour has one letter less, or a letter of :data:`LETTERS` with a higher code in place of another.
    """
    letters = np.array([ord(c) for c in LETTERS])
    numbers = _letter_numbers(letters)
    for same, codes in _by_length(words):
        length = codes.shape[1]
        powers, back = _powers(_ODD, length)[:-1], _ODD_INVERSE
        for first in range(0, len(same), max(1, _AT_ONCE // (length * len(letters)))):
            some = codes[first : first + max(1, _AT_ONCE // (length * len(letters)))]
            terms = _letter_numbers(some) * powers
            before = np.cumsum(terms, axis=1, dtype="uint64")
            whole = before[:, -1:]
            if length - 1 in layout.blocks:
                # Letters behind the gap move one place down; among equal neighbours one gap is enough.
                gaps = before - terms + (whole - before) * back
                new = np.ones(some.shape, dtype=bool)
                new[:, 1:] = some[:, 1:] != some[:, :-1]
                row, at = np.nonzero(new)
                for i in _present(table, layout, gaps[row, at], length - 1, turn):
                    word, gap = same[first + row[i]], at[i]
                    yield word, word[:gap] + word[gap + 1 :]
            if length not in layout.blocks:
                continue
            width = max(1, _AT_ONCE // (len(some) * len(letters)))
            for start in range(0, length, width):
                part = some[:, start : start + width]
                row, at, letter = np.nonzero(letters > part[:, :, None])
                at = at + start
                swapped = whole[row, 0] - terms[row, at] + numbers[letter] * powers[at]
                for i in _present(table, layout, swapped, length, turn):
                    word, place = same[first + row[i]], at[i]
                    yield word, word[:place] + LETTERS[letter[i]] + word[place + 1 :]


def _candidates(batches: Iterator[pa.RecordBatch], shared, layout: Layout, turn: int) -> Iterator[pa.RecordBatch]:
    table = np.frombuffer(shared.value, "uint64")
    for batch in batches:
        counts = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        pairs = list(likely_neighbours(list(counts), table, layout, turn))
        columns = [[a for a, _ in pairs], [counts[a] for a, _ in pairs], [b for _, b in pairs]]
        kinds = [pa.string(), pa.int64(), pa.string()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=["word", "n", "near"])


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for words one letter apart, each pair once. ``vocabulary`` (word, n) is read twice a turn."""
    spark = vocabulary.sparkSession
    # A length that no word has takes no part; there are far fewer lengths than words.
    counts = {r.length: r.n for r in vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    turns = max(1, math.ceil(sum(counts.values()) / FILTER_WORDS))
    layout = Layout(counts, turns)
    places = vocabulary.select("word").mapInArrow(functools.partial(_places, layout=layout), "turn long, segment long, block long, bits long")
    if turns > 1:
        places = materialize(places, "filter-places")
    found = []
    for turn in range(turns):
        table = np.zeros(-(-layout.total // _SEGMENT) * _SEGMENT * 8, "uint64")
        built = places.where(F.col("turn") == turn).groupBy("segment").applyInArrow(_segment, "segment long, bytes binary")
        for row in built.toLocalIterator():
            start = row.segment * _SEGMENT * 8
            table[start : start + _SEGMENT * 8] = np.frombuffer(row.bytes, "uint64")
        shared = spark.sparkContext.broadcast(table.tobytes())
        probe = functools.partial(_candidates, shared=shared, layout=layout, turn=turn)
        likely = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        found.append(materialize(likely, "likely-neighbours"))
        shared.unpersist()
    likely = functools.reduce(DataFrame.union, found)
    return likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): where the chain of forms from each word ends. Each round doubles the way gone."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = materialize(roots, "roots")
    return roots


def group_variants(vocabulary: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The spelling variants in a vocabulary ``(word, n)`` of distinct words and their counts.

    Returns (word, form, root, n, n_near, form_n). ``n_near`` counts the words that differ by one
    inserted, deleted or replaced letter. ``form`` is the most frequent of them (the first in code-point
    order on a tie) if it is at least ``ratio`` times as frequent as the word, else null, and ``form_n``
    is its count. ``root`` follows forms to the last one; a word without a form is its own root. Only
    letters of :data:`LETTERS` are tried in place of others. Rows without a word or count are left out.
    """
    vocabulary = materialize(vocabulary.select("word", F.col("n").cast("bigint").alias("n")).where("word <> '' AND n > 0"), "vocabulary")
    pairs = near_pairs(vocabulary)
    ends = F.array(F.struct("word", F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")).alias("near")),
                   F.struct(F.col("near").alias("word"), F.struct((-F.col("n")).alias("less"), F.col("word")).alias("near")))
    near = pairs.select(F.inline(ends)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    rated = vocabulary.join(near, "word", "left")
    fits = -F.col("best.less") >= ratio * F.col("n")
    rated = materialize(rated.select(
        "word", F.when(fits, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(fits, -F.col("best.less")).alias("form_n"),
    ), "rated-words")
    most = rated.agg(F.max("form_n")).first()[0] or 1
    # Counts grow by the ratio with every form, so chains are short.
    steps = 1 + int(math.log(most, ratio)) if ratio > 1 else 64
    roots = _last_forms(rated.where("form IS NOT NULL"), steps)
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
