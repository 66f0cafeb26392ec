"""Quality filter with a learned decision list over text statistics.

The statistics are Spark expressions. Sequential covering learns rules for unwanted texts from
labelled ones: a rule grows by the threshold that separates best, is pruned on rows it has not
seen, and takes the rows it covers out of the next search. The rules become one ordered
conditional expression, so scoring needs no Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.expressions import let, total, trimmed, words

#: Labelled texts a model is fitted on at most, chosen by the hash of their ids.
SAMPLE_ROWS = 10_000
#: Words in the windows that must not repeat.
REPEAT_WINDOW = 8

#: Runs of characters that no statistic counts. Java looks up a class of single characters in a table; with ranges
#: among them, it tries part after part for every character, which takes many times longer.
_UNCOUNTED = rf"[^ \t\n\x0B\f\r#*$%&|<>!{ascii_uppercase}]++"

FEATURES = ("n_words", "mean_word", "symbol_share", "capital_share", "mark_share", "repeat_share", "dup_line_share")


def _repeated_words(tokens: Column) -> Column:
    """Number of words inside windows of ``REPEAT_WINDOW`` words that stand twice or more."""
    size = REPEAT_WINDOW

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(places: Column) -> Column:
            steps = F.transform(places, lambda p, j: F.least(F.lit(size), F.coalesce(F.get(places, j + 1) - p, F.lit(size))))
            return total(steps.cast("array<bigint>"))

        def twins(s: Column) -> Column:
            same = F.filter(
                s, lambda e, j: (F.get(s, j + 1)["h"] == e["h"]) | (F.when(j > 0, F.get(s, j - 1)["h"]) == e["h"])
            )
            return let(F.sort_array(F.transform(same, lambda e: e["i"])), count)

        return let(placed, twins)

    hashes = F.transform(F.sequence(F.lit(1), F.size(tokens) - (size - 1)), lambda i: F.xxhash64(F.slice(tokens, i, size)))
    none = F.lit(0).cast("bigint")
    distinct = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)))
    return F.when(F.size(tokens) > size, distinct).otherwise(none)


def text_statistics(text: Column) -> Column:
    """Struct of counts and of the shares the rules look at; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # white space, symbols, A-Z and exclamation marks in order; counting goes on in this short rest
    rest = F.regexp_replace(text, _UNCOUNTED, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(trimmed(line)) > 0)

    def measure(r: Column) -> Column:
        def count(others: str) -> Column:
            return F.length(F.regexp_replace(r, others, "")).cast("bigint")

        return F.struct(
            (F.length(text) - count(r"[^ \t-\r]++")).alias("word_chars"),
            count(r"[^#*$%&|<>]++").alias("n_symbols"),
            count(r"[^A-Z]++").alias("n_capitals"),
            count(r"[^!]++").alias("n_marks"),
        )

    counted = F.struct(
        let(rest, measure).alias("chars"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint")).alias("dup"),
        let(lines, F.size).alias("lines"),
        let(words(text), lambda w: F.struct(F.size(w).cast("bigint").alias("n"), _repeated_words(w).alias("again"))).alias("words"),
    )

    def shares(c: Column) -> Column:
        n_words, word_chars = c["words"]["n"], c["chars"]["word_chars"]

        def share(part: Column, whole: Column) -> Column:
            return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))

        return F.struct(
            n_words.alias("n_words"),
            word_chars.alias("word_chars"),
            c["chars"]["n_symbols"].alias("n_symbols"),
            c["dup"].alias("n_dup_lines"),
            c["words"]["again"].alias("n_repeat_words"),
            share(word_chars, n_words).alias("mean_word"),
            share(c["chars"]["n_symbols"], word_chars).alias("symbol_share"),
            share(c["chars"]["n_capitals"], word_chars).alias("capital_share"),
            share(c["chars"]["n_marks"], n_words).alias("mark_share"),
            share(c["words"]["again"], n_words).alias("repeat_share"),
            share(c["dup"], c["lines"]).alias("dup_line_share"),
        )

    return let(counted, shares)


@dataclass(frozen=True)
class Condition:
    """``feature`` at most (or, if ``above``, more than) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self, statistics: Column) -> Column:
        value = statistics[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _conditions(rows: Sequence[Sequence[float]], cuts: int) -> dict[Condition, int]:
    """Every threshold condition with the set of rows it holds for, as the bits of a number."""
    everything = (1 << len(rows)) - 1
    found: dict[Condition, int] = {}
    for at, feature in enumerate(FEATURES):
        order = sorted(range(len(rows)), key=lambda i: rows[i][at])
        below, done = 0, 0
        for cut in range(1, cuts):
            threshold = rows[order[len(order) * cut // cuts]][at]
            while done < len(order) and rows[order[done]][at] <= threshold:
                below |= 1 << order[done]
                done += 1
            found[Condition(feature, False, threshold)] = below
            found[Condition(feature, True, threshold)] = everything & ~below
    return found


def learn_rules(
    rows: Sequence[Sequence[float]], unwanted: Sequence[bool], precision: float = 0.9, cuts: int = 64
) -> list[Rule]:
    """Ordered rules for unwanted texts by sequential covering.

    Two of three rows grow a rule (by information gain), the third prunes it; a rule counts if at
    least ``precision`` of the pruning rows it covers are unwanted. Without rows of both kinds
    there are no rules.
    """
    if not rows:
        return []
    conditions = _conditions(rows, cuts)
    bad = sum(1 << i for i, flag in enumerate(unwanted) if flag)
    check = sum(1 << i for i in range(0, len(rows), 3))
    left = (1 << len(rows)) - 1
    rules: list[Rule] = []

    def purity(covered: int) -> float:
        return (covered & bad).bit_count() / max(covered.bit_count(), 1)

    while left & bad & ~check:
        rule: list[Condition] = []
        covered = left & ~check
        while covered & ~bad:
            now = math.log2(max(purity(covered), 1e-9))
            gain, best = max(
                (((m & covered & bad).bit_count() * (math.log2(max(purity(m & covered), 1e-9)) - now), c) for c, m in conditions.items()),
                key=lambda x: x[0],
            )
            if gain <= 0:
                break
            rule.append(best)
            covered &= conditions[best]

        def held(length: int, rule: list[Condition] = rule) -> int:
            rest = left & check
            for condition in rule[:length]:
                rest &= conditions[condition]
            return rest

        def worth(length: int) -> float:
            rest = held(length)
            return (2 * (rest & bad).bit_count() - rest.bit_count()) / max(rest.bit_count(), 1)

        if not rule:
            break
        length = max(range(1, len(rule) + 1), key=worth)
        if purity(held(length)) < precision:
            break
        rules.append(tuple(rule[:length]))
        for_rule = left
        for condition in rule[:length]:
            for_rule &= conditions[condition]
        left &= ~for_rule
    return rules


def fit_rules(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality", sample: int = SAMPLE_ROWS
) -> list[Rule]:
    """Rules learned from at most ``sample`` labelled texts; labels other than 0 and 1 are ignored."""
    chosen = (
        labels.filter(F.col(quality).isin(0, 1) & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("labelled_id"), F.col(quality).alias("wanted"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "wanted")
        .limit(sample)
    )
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    rows = known.select("doc_id", "wanted", text_statistics(F.col("text")).alias("s")).select(
        "doc_id", "wanted", *(F.col("s")[f].cast("double") for f in FEATURES)
    )
    found = sorted(map(tuple, rows.collect()))
    return learn_rules([row[2:] for row in found], [row[1] == 0 for row in found])


def base_failed(statistics: Column) -> Column:
    """Whether a text has under 20 words, or over 30 % of them in repeated windows."""
    return (statistics["n_words"] < 20) | (100 * statistics["n_repeat_words"] > 30 * statistics["n_words"])


def verdict(rules: Sequence[Rule], statistics: Column) -> Column:
    """The decision list as one expression: true for texts to keep."""
    decision = F.when(base_failed(statistics), False)
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column(statistics)
        decision = decision.when(holds, False)
    return decision.otherwise(True)


def rate_documents(docs: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """``docs`` with ``statistics`` (see :func:`text_statistics`), ``base_failed`` and ``kept``.

    Columns of these names are replaced. Null and empty texts have no words and are not kept.
    """
    rated = docs.withColumn("statistics", text_statistics(F.col(text)))
    return rated.withColumns(
        {"base_failed": base_failed(F.col("statistics")), "kept": verdict(rules, F.col("statistics"))}
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the decision list keeps."""
    return docs.filter(let(text_statistics(F.col(text)), lambda s: verdict(rules, s)))
