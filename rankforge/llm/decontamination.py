"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

A benchmark item is cut into windows of ten consecutive words. All windows of one length form
a search table: blocks of two words say how far the search may jump ahead, and the windows that
end in a block are compared with the text only where that block stands. Most of a clean text is
never looked at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.llm.batches import add_columns
from rankforge.plans.reuse import materialize

#: Bytes of benchmark text whose windows are held by a task at once.
BLOCK_BYTES = 8_000_000

# ASCII letters in lower case, digits and every byte of a non-ASCII character stay; the rest separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


class WindowSearch:
    """Wu-Manber tables for windows that all have ``length`` words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], list[str]]):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list]] = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            bucket = self.buckets.setdefault(window[length - self.block :], {})
            bucket.setdefault(window[0], []).append((list(window), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """The start of every occurrence of a window, with the items that have the window."""
        length, block, far, shift = self.length, self.block, self.far, self.shift
        end = length
        while end <= len(words):
            last = tuple(words[end - block : end])
            jump = shift.get(last, far)
            if jump:
                end += jump
                continue
            start = end - length
            for window, items in self.buckets[last].get(words[start], ()):
                if words[start:end] == window:
                    yield start, items
            end += 1


def search_tables(items: Iterable[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """One table per window length; an item shorter than ``window`` is one window."""
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            owners = by_length.setdefault(size, {}).setdefault(tuple(words[start : start + size]), [])
            if item is not None and item not in owners:
                owners.append(item)
    return [WindowSearch(size, windows) for size, windows in by_length.items()]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple[str | None, str | None]]]:
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= limit:
            yield block
            block, size = [], 0
    yield block


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", _SPANS),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Adds ``n_words``, ``hit_spans`` (merged [start, end) ranges of words inside an occurrence of
    a window) and ``hit_items`` (ids, sorted as text); columns of these names are replaced.
    A null or empty text has no words and no hits, an item without words matches nothing, and
    an item without an id marks words but is not listed. An empty benchmark leaves every
    document clean. The benchmark is read in blocks of ``block_bytes``; each block is searched
    for in all documents, so its size is no limit.
    """
    context = docs.sparkSession.sparkContext
    found = docs
    for number, block in enumerate(_blocks(benchmark, item_id, item_text, block_bytes)):
        shared = context.broadcast(search_tables(block, window))

        def setup(shared=shared):
            tables = shared.value

            def search(texts, spans=None, items=None):
                out: tuple[list, list, list] = ([], [], [])
                for i, value in enumerate(texts):
                    words = words_of(value)
                    hits = [(s["start"], s["end"]) for s in spans[i]] if spans else []
                    owners = set(items[i]) if items else set()
                    for table in tables:
                        for start, ids in table.find(words):
                            hits.append((start, start + table.length))
                            owners.update(ids)
                    out[0].append(len(words))
                    out[1].append([{"start": a, "end": b} for a, b in _merge(hits)])
                    out[2].append(sorted(owners))
                return out

            return search

        earlier = ["hit_spans", "hit_items"] if number else []
        found = add_columns(materialize(found, "passages") if number else found, [text, *earlier], _FIELDS, setup)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window, with the columns of ``docs``."""
    plain = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    clean = find_benchmark_passages(plain, benchmark, "text", **options).filter(F.size("hit_spans") == 0)
    return clean.select("row.*")
