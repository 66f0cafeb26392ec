"""Pack documents of any length into training sequences of one fixed length.

All documents are laid end to end and cut every ``length`` tokens, so only the very last sequence
is short. A document's place in this row of tokens takes two prefix sums: tasks number the tokens
of their own documents and write them once, then the totals of the tasks give each of them its
offset. The cut itself needs no shuffle. Only sequences that begin in one task's documents and end
in another's have to be put together again, from the boundary records at either edge.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rankforge.llm.batches import add_columns
from rankforge.llm.bpe import byte_letters
from rankforge.plans.reuse import materialize

#: Tokens of one training sequence.
SEQUENCE_TOKENS = 2048
#: Distinct strings whose tokens a Python worker remembers.
REMEMBERED = 400_000
# Stands for the end of a word; no word or mark holds it.
_END = "\0"
# Punctuation that is cut from the word before it; an apostrophe may begin an ending such as 's.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Control characters that Python takes for white space and the tokenizer doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordTokens(dict):
    """Packed token ids of strings without white space, found when first asked for.

    For a BPE vocabulary with word ends whose ids follow the order of its merges, and whose tokens
    all come out whole when they are encoded alone. Such merges can be looked up by the bytes that
    they make, which is much faster. Strings other than a word with punctuation behind it go
    through the tokenizer itself.
    """

    def __init__(self, description: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        special = set(self.specials)
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {
            bytes(value[c] for c in token.removesuffix("</w>")) + _END.encode() * token.endswith("</w>"): number
            for token, number in vocabulary.items()
            if token not in special
        }
        self.merges = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, string: str) -> bytes:
        word = string.rstrip(_MARKS)
        marks = string[len(word) :]
        lower = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
        if (lower.isalpha() or not word) and "Σ" not in word:
            ids = self.merges.encode_ordinary(lower + _END) if word else []
            if marks:
                ids += self.merges.encode_ordinary(marks + _END)
            found = struct.pack(f"<{len(ids)}I", *ids)
        else:
            found = self.exactly(string)
        self[string] = found
        return found

    def exactly(self, text: str) -> bytes:
        """Ids of any text by the tokenizer itself."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers; none for null."""
        if not text:
            return b""
        if _SEPARATORS.search(text) or any(special in text for special in self.specials):
            return self.exactly(text)
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _encoder(description: str) -> WordTokens:
    """The encoder of this Python worker; later tasks in it go on with what it has learnt."""
    return WordTokens(description)


_NUMBERED = [
    T.StructField("token_ids", T.BinaryType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("task", T.LongType()),
    T.StructField("before", T.LongType()),
]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, *, text: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document in a sequence of ``length`` tokens.

    A document is the ids of its whole text, then ``end_id``; a null text counts as empty and has the
    end id alone. Every token lies in exactly one piece, and every sequence but the last is full. The
    text is left out; the other columns of ``docs`` stay, and those with the name of a new one are
    replaced. Added are ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id`` (from 0), ``offset`` (place in the sequence) and ``token_ids`` of
    the piece (4 bytes each, little-endian). Repeated rows are packed as often as they occur; an empty
    table gives no pieces. ``tokenizer_file`` is read on the caller's machine and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def setup():
        encoder, task, total = _encoder(shared.value), TaskContext.get().partitionId(), 0

        def number(texts):
            nonlocal total
            ids = [encoder.encode(t) + end for t in texts]
            counts = [len(i) // 4 for i in ids]
            ends = list(accumulate(counts, initial=total))
            total = ends.pop()
            return ids, counts, [task] * len(ids), ends

        return number

    added = {text.lower(), "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"}
    kept = [name for name in docs.columns if name.lower() not in added]
    own = F.struct(F.lit(0).alias("_"), *(F.col(f"`{name}`") for name in kept))
    rows = docs.select(F.col(f"`{text}`").alias("text"), own.alias("document"))
    written = materialize(add_columns(rows, ["text"], _NUMBERED, setup).drop("text"), "numbered-tokens")
    so_far = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = written.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    tasks = totals.select("task", (F.sum("total").over(so_far) - F.col("total")).alias("earlier"))

    # Two numbers for each task are small enough to broadcast.
    placed = written.join(F.broadcast(tasks), "task").withColumn("first", F.col("earlier") + F.col("before"))

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("first"), F.lit(0))
        end = F.least((sequence + 1) * length - F.col("first"), F.col("n_tokens"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.col("n_tokens").alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (F.col("first") + start - sequence * length).alias("offset"),
            F.substring("token_ids", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")).alias("token_ids"),
        )

    sequences = F.sequence(F.expr(f"first div {length}"), F.expr(f"(first + n_tokens - 1) div {length}"))
    return placed.select("document", F.explode(F.transform(sequences, piece)).alias("piece")).select(
        *(f"document.`{name}`" for name in kept), "piece.*"
    )


_SEQUENCE = "sequence_id long, token_ids binary, piece_lengths array<long>"


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put neighbouring pieces of one sequence together, in batches as they come."""
    now, pieces = None, []

    def record():
        return {"sequence_id": now, "offset": pieces[0][0], "token_ids": b"".join(p[1] for p in pieces), "piece_lengths": [len(p[1]) // 4 for p in pieces]}

    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("token_ids", pa.binary()), ("piece_lengths", pa.list_(pa.int64()))])
    for batch in batches:
        done = []
        for number, offset, ids in zip(*(batch.column(c).to_pylist() for c in ("sequence_id", "offset", "token_ids")), strict=True):
            follows = pieces and number == now and offset == pieces[-1][0] + len(pieces[-1][1]) // 4
            if pieces and not follows:
                done.append(record())
                pieces = []
            now = number
            pieces.append((offset, ids))
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if pieces:
        yield pa.RecordBatch.from_pylist([record()], schema=schema)


def join_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The sequences of :func:`pack`: ``sequence_id``, ``token_ids`` and ``piece_lengths``.

    Tasks join the pieces they hold. What is short of ``length`` after that is a boundary record:
    these few, two or so for each task, are shuffled and joined by sequence.
    """
    parts = pieces.select("sequence_id", "offset", "token_ids").mapInArrow(_joined, "sequence_id long, offset long, token_ids binary, piece_lengths array<long>")
    parts = materialize(parts, "sequence-parts")
    whole = F.length("token_ids") == 4 * length
    # At most ``length`` tokens to a group.
    edges = parts.where(~whole).groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "token_ids", "piece_lengths"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["token_ids"]))
    joined = edges.select("sequence_id", ids.alias("token_ids"), F.flatten("parts.piece_lengths").alias("piece_lengths"))
    return parts.where(whole).select("sequence_id", "token_ids", "piece_lengths").union(joined)
