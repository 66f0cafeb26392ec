"""Plain-Python references for tokenizing, term hashing and naive Bayes over notes."""

import math
import re

SEP = re.compile(r"[ \t\n\r\f\x0b]")


def tokenize(text):
    """Lower-case, split at single white-space characters, drop trailing empty tokens."""
    if text is None:
        return []
    parts = SEP.split(text.lower())
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, returned as a signed 32-bit integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n - n % 4 :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(token: str, n: int) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def term_counts(tokens, n):
    out = {}
    for t in tokens:
        b = bucket(t, n)
        out[b] = out.get(b, 0) + 1
    return out


def fit_bernoulli(rows, width):
    """rows: list of (label, set of active features). Returns (log_prior list, log_p, log_q)."""
    k = max(label for label, _ in rows) + 1
    n_total = len(rows)
    n = [0] * k
    m = [[0] * width for _ in range(k)]
    for label, active in rows:
        n[label] += 1
        for j in active:
            m[label][j] += 1
    log_prior = [(-math.inf if n[c] == 0 else math.log(n[c]) - math.log(n_total + k)) for c in range(k)]
    log_p = [[math.log((m[c][j] + 1) / (n[c] + 2)) for j in range(width)] for c in range(k)]
    log_q = [[math.log((n[c] - m[c][j] + 1) / (n[c] + 2)) for j in range(width)] for c in range(k)]
    return log_prior, log_p, log_q


def score(model, active):
    log_prior, log_p, log_q = model
    out = []
    for c in range(len(log_prior)):
        s = log_prior[c]
        for j in range(len(log_p[c])):
            s += log_p[c][j] if j in active else log_q[c][j]
        out.append(s)
    return out
