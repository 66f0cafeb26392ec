"""Byte-pair encoding of whole texts, computed once for every shared word prefix.

The last token of a prefix decides the rest: the encoding of a prefix is that of the text before
its last token, plus this token. So the distinct words of a slice of texts go into a trie, and a
depth-first walk gives every node the last token of its prefix, taken from the nodes above. Words
that share a prefix share its work, and no merge loop runs over a word.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections import defaultdict
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rankforge.llm.batches import add_columns, slices

_WORD_END = "</w>"
#: Distinct white-space separated strings whose encodings a process remembers. It keeps them while other
#: stages run, so they take memory from those too.
REMEMBERED = 250_000
#: Characters of text that are cut into strings at once; each string is an object of its own.
CUT_CHARS = 500_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others get the letters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder for a vocabulary with word ends, read from a tokenizer description in JSON."""

    def __init__(self, description: str):
        parsed = json.loads(description)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.ids: dict[str, int] = vocab
        self.names = {number: token for token, number in vocab.items()}
        self.rank = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in reversed(pairs)}
        self.letters = dict(enumerate(byte_letters()))
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.names.update({number: token for token, number in self.special.items()})
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.after: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.known: dict[str, tuple[bytes, str]] = {}

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``right`` is a token and stays one of its own after ``left`` (none for "").

        Undoes the merges of both tokens, latest first: the cut holds unless the pieces next to
        it would have merged before one of them was made.
        """
        rank, parts, never = self.rank, self.parts, len(self.rank)
        if right not in self.ids or not left:
            return right in self.ids
        limit = never
        while True:
            if rank.get((left, right), never) < limit:
                return False
            made_left = rank[parts[left]] if left in parts else -1
            made_right = rank[parts[right]] if right in parts else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                # equal ranks merge from the left, so the pair across the cut comes after
                limit, left = made_left, parts[left][1]
            else:
                limit, right = made_right + 1, parts[right][0]

    def encode_words(self, words: set[str]) -> dict[str, list[str]]:
        """Tokens of each word (given in byte letters), by one walk over the trie of all words.

        Sorted words are a trie in depth-first order: what a word shares with the one before it is
        the path to their common node. ``lasts`` has the last token of every prefix on that path.
        """
        after, fits = self.after, self._fits
        found: dict[str, list[str]] = {}
        lasts, above = [""], ""
        fitting = [after[""]]  # for each prefix on the path, the tokens tried after it
        for word in sorted(words):
            size, shared = len(word), 0
            if word[:-1] == above[: size - 1]:
                shared = size - 1
            else:
                while word[shared] == above[shared : shared + 1]:
                    shared += 1
            del lasts[shared + 1 :], fitting[shared + 1 :]
            for end in range(len(lasts), size + 1):
                prefix = word[:end] if end < size else word + _WORD_END
                for start in range(end - 1, -1, -1):  # only one token fits; most are short
                    token = prefix[start:]
                    fit = fitting[start].get(token)
                    if fit is None:
                        fit = fitting[start][token] = fits(lasts[start], token)
                    if fit:
                        break
                else:
                    raise ValueError(f"the vocabulary lacks a token at the end of {prefix!r}")
                if end < size:
                    lasts.append(token)
                    fitting.append(after[token])
            tokens = [token]
            while start:
                tokens.append(lasts[start])
                start -= len(lasts[start])
            tokens.reverse()
            found[word] = tokens
            above = word
        return found

    def _pieces(self, string: str) -> list[str]:
        normal = string if string.isascii() else unicodedata.normalize("NFC", string).replace("Σ", "σ")
        normal = normal.lower()
        words = [normal] if normal.isalpha() else self.words.findall(normal)
        if normal.isascii() and normal.isprintable():
            return words
        return [w.encode("utf-8", "replace").decode("latin-1").translate(self.letters) for w in words]

    def _learn(self, strings: set[str]) -> None:
        pieces = {string: self._pieces(string) for string in strings}
        tokens = self.encode_words({w for words in pieces.values() for w in words})
        ids = self.ids
        for string, words in pieces.items():
            own = tokens[words[0]] if len(words) == 1 else [t for w in words for t in tokens[w]]
            self.known[string] = struct.pack(f"<{len(own)}I", *[ids[t] for t in own]), " ".join(own)

    def _strings(self, text: str) -> list[str]:
        # str.split() also cuts at the four ASCII separators, which are symbols here
        return [s for s in regex.split(r"\s+", text) if s] if regex.search("[\x1c-\x1f]", text) else text.split()

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        """Ids of each text as little-endian 32-bit numbers, and the decoded text."""
        out: tuple[list[bytes], list[str]] = ([], [])
        for start, end in slices(texts, CUT_CHARS):
            for whole, part in zip(out, self._encode_slice(texts[start:end]), strict=True):
                whole.extend(part)
        return out

    def _encode_slice(self, texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        cut, special = self.cut, self.special
        runs = []
        for text in texts:
            parts = cut.split(text) if cut and text and "<|" in text else [text or ""]
            runs.append([[part] if part in special else self._strings(part) for part in parts])
        strings = {s for run in runs for part in run for s in part}
        fresh = strings - self.known.keys()
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known, self.after, fresh = {}, defaultdict(dict), strings
        self._learn(fresh - special.keys())
        self.known |= {s: (struct.pack("<I", number), s) for s, number in special.items()}
        known = self.known
        out: tuple[list[bytes], list[str]] = ([], [])
        for run in runs:
            found = [known[s] for part in run for s in part]
            ids, names = zip(*found) if found else ((), ())
            out[0].append(b"".join(ids))
            out[1].append(" ".join(names))
        return out


@lru_cache(maxsize=1)
def _encoder(description: str) -> WordBpe:
    """The encoder of this Python process; later tasks in it go on with what it has learnt."""
    return WordBpe(description)


_FIELDS = [
    T.StructField("n_tokens", T.LongType()),
    T.StructField("token_ids", T.BinaryType()),
    T.StructField("decoded", T.StringType()),
]


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with every whole text encoded and decoded again.

    Adds ``n_tokens``, ``token_ids`` (packed little-endian unsigned 32-bit numbers) and
    ``decoded`` (the tokens of the ids, joined by spaces); columns of these names are replaced.
    A null text counts as empty and has no tokens. Strings of special tokens in a text become
    these tokens. ``tokenizer_file`` is read on the caller's machine and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def setup():
        encoder = _encoder(shared.value)

        def compute(texts):
            ids, decoded = encoder.encode(texts)
            return [len(i) // 4 for i in ids], ids, decoded

        return compute

    return add_columns(docs, [text], _FIELDS, setup)
