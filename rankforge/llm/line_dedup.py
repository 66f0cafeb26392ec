"""Delete runs of lines that stand in an earlier place already.

Winnowing: every line begins a span, the shortest run of lines with enough words to tell a copy from
chance. Of every few neighbouring spans the one with the smallest hash is a fingerprint, so two
places that share so many spans share a fingerprint as well. Only documents with a fingerprint that
stands elsewhere are looked at closely: from there a match grows both ways over all spans that have
an earlier place, and the run that they cover goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.expressions import let, trimmed
from rankforge.plans.reuse import materialize

#: Words that a span has at least.
SPAN_WORDS = 10
#: Neighbouring spans of which one is a fingerprint. Shorter repeated runs stay.
WINDOW = 2
#: A line with so many words counts as a run of its own.
LONG_LINE = 50


def _lines(text: Column) -> Column:
    """(hash, place, words) of every line that is not blank; words are parts between spaces."""

    def line(x: Column, i: Column) -> Column:
        gaps = F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
        return F.when(F.length(x) > 0, F.struct(F.xxhash64(x).alias("hash"), i.alias("place"), (gaps + 1).alias("words")))

    return F.filter(F.transform(F.transform(F.split(text, "\n"), trimmed), line), lambda x: x.isNotNull())


def _spans(lines: Column, words: int, long: int) -> Column:
    """(hash, start, end, at, long) of the shortest run from each line on that has ``words`` words."""

    def span(x: Column, i: Column) -> Column:
        # A line has a word at least, so the run has no more lines than it needs words.
        ahead = F.slice(lines, i + 1, words)
        none = F.struct(F.lit(0).alias("lines"), F.lit(words).alias("left"))

        def longer(run: Column, y: Column) -> Column:
            more = F.struct((run["lines"] + 1).alias("lines"), (run["left"] - y["words"]).alias("left"))
            return F.when(run["left"] <= 0, run).otherwise(more)

        return let(
            F.aggregate(ahead, none, longer),
            lambda run: F.when(
                run["left"] <= 0,
                F.struct(
                    F.xxhash64(F.transform(F.slice(ahead, 1, run["lines"]), lambda y: y["hash"])).alias("hash"),
                    x["place"].alias("start"),
                    F.get(ahead, run["lines"] - 1)["place"].alias("end"),
                    i.alias("at"),
                    (x["words"] >= long).alias("long"),
                ),
            ),
        )

    return F.filter(F.transform(lines, span), lambda s: s.isNotNull())


def _fingerprints(spans: Column, window: int) -> Column:
    """Hashes of the smallest of every ``window`` neighbouring spans, and of all long lines."""
    hashes = F.transform(spans, lambda s: s["hash"])
    least = let(hashes, lambda h: F.transform(h, lambda x, i: F.when(i + window <= F.size(h), F.array_min(F.slice(h, i + 1, window)))))
    long = F.transform(F.filter(spans, lambda s: s["long"]), lambda s: s["hash"])
    return F.array_compact(F.concat(least, long))


def find_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    span_words: int = SPAN_WORDS,
    window: int = WINDOW,
    long_line: int = LONG_LINE,
) -> DataFrame:
    """(id, text_hash, lines): the 0-based lines of each document that repeat an earlier run.

    Earlier means a smaller id, or further up in the same text. A run has ``window`` spans of
    ``span_words`` words, or is one line of ``long_line`` words.
    """
    named = docs.select(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    whole = named.where("id IS NOT NULL AND text IS NOT NULL")
    spans = let(_lines(F.col("text")), lambda x: _spans(x, span_words, long_line))
    texts = materialize(whole.select("id", "text_hash", spans.alias("spans")).where(F.size("spans") > 0), "spans")

    prints = texts.select("id", "text_hash", F.explode(_fingerprints(F.col("spans"), window)).alias("hash"))
    counts = prints.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    suspects = prints.join(counts, "hash", "left_semi").select("id", "text_hash").distinct()
    places = texts.join(suspects, ["id", "text_hash"], "left_semi").select("id", "text_hash", F.inline("spans"))
    places = materialize(places, "places")

    place = F.struct("id", "text_hash", "start", "end")
    first = places.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    again = places.join(first.select("hash", "first"), "hash").where(place != F.col("first"))
    # Where a run follows itself, the lines of its first place stay.
    own = (F.col("first.id") == F.col("id")) & (F.col("first.text_hash") == F.col("text_hash"))
    begin = F.when(own, F.greatest("start", F.col("first.end") + 1)).otherwise(F.col("start"))
    repeated = again.groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("at", begin.alias("start"), "end", "long"))).alias("found")
    )
    return repeated.select("id", "text_hash", _covered(F.col("found"), window).alias("lines")).where(F.size("lines") > 0)


def _covered(found: Column, window: int) -> Column:
    """The lines of sorted spans that are long or follow each other ``window`` times."""

    def lines(s: Column, i: Column) -> Column:
        whole = s["long"]
        for k in range(window):  # the span may be any of ``window`` in a row
            first = F.when(i >= k, F.get(found, i - k)["at"])
            whole = whole | F.coalesce(F.get(found, i - k + window - 1)["at"] - first == window - 1, F.lit(False))
        after = F.get(found, i + 1)
        end = F.when(after["at"] == s["at"] + 1, F.greatest(s["end"], after["start"] - 1)).otherwise(s["end"])
        return F.when(whole & (s["start"] <= end), F.sequence(s["start"], end))

    return F.array_distinct(F.flatten(F.array_compact(F.transform(found, lines))))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **sizes: int) -> DataFrame:
    """``docs`` with repeated runs of lines cut out of ``text``, and their number in ``n_removed_lines``.

    The first place of a run stays. For ``sizes`` see :func:`find_repeated_lines`. Blank lines are no
    part of the comparison, and go if they lie inside a run. Every row stays, even if its text gets
    empty. Rows without an id or text are not touched, and rows that repeat both count as one document.
    """
    found = find_repeated_lines(docs, doc_id, text, **sizes).select(
        F.col("id").alias("_found_id"), F.col("text_hash").alias("_found_hash"), F.col("lines").alias("_found_lines")
    )
    marked = docs.join(found, (docs[doc_id] == F.col("_found_id")) & (F.xxhash64(docs[text]) == F.col("_found_hash")), "left")
    rest = F.filter(F.split(F.col(text), "\n"), lambda x, i: ~F.array_contains("_found_lines", i))
    return marked.withColumns(
        {
            text: F.when(F.col("_found_lines").isNull(), F.col(text)).otherwise(F.array_join(rest, "\n")),
            "n_removed_lines": F.coalesce(F.array_size("_found_lines"), F.lit(0)),
        }
    ).drop("_found_id", "_found_hash", "_found_lines")
