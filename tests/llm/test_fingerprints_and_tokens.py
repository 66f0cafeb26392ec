"""SimHash groups and BPE tokens against direct computations."""

import os
import random
import struct
import tracemalloc

import pytest
import xxhash

from rankforge.llm.bpe import WordBpe, encode_texts
from rankforge.llm.components import connected_components
from rankforge.llm.simhash import keep_one_per_group, link_fingerprints, near_duplicate_groups


def direct_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    """Smallest reachable node of each node, by repeated relaxation over all pairs."""
    least = dict.fromkeys(nodes)
    least = {n: n for n in least}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.choice([0, 1, 3, 40])):
            words[rng.randrange(300)] = f"v{i}"
        rows.append((1000 - i, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "é " * 1000), (8, " ".join(base * 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7L AS fingerprint", "0 AS node")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()}
    prints = {d: direct_fingerprint(t) for d, t in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    least = groups_of(prints, linked)
    assert got == {d: (prints[d], least[d]) for d in prints}
    kept = {r.doc_id for r in keep_one_per_group(docs).collect()}
    assert kept == set(least.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_without_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (2, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in keep_one_per_group(docs).collect()) == ["2", "2", "None", "None"]


@pytest.mark.parametrize("distance", [1, 3, 4, 7])
def test_links_find_every_close_pair_once(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for value in list(prints):
        for _ in range(4):
            near = value
            for bit in rng.sample(range(64), rng.randrange(1, distance + 3)):
                near ^= 1 << bit
            prints.add(near)
    rows = [(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    found = link_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long"), distance).collect()
    want = sorted((a, b) for a, x in rows for b, y in rows if a > b and ((x ^ y) % 2**64).bit_count() <= distance)
    assert sorted((r.src, r.dst) for r in found) == want


def test_components_of_long_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (7, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**dict.fromkeys(range(201), 0), **dict.fromkeys(range(1000, 1100), 1000)}


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(1)
    letters = "abcdeééßıİΣσς'12٣漢字ñ -_!?\t\n\x1c ́<|>🙂"
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(400)]
    texts += ["", " ", "it's we'LL don't", "a<|endoftext|>b <|startoftext|>", "strength " * 20_000, "x" * 3000, "same", "same"]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id int, text string").selectExpr("*", "'old' AS Decoded")
    rows = encode_texts(docs, path).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        encoded = library.encode(row.text or "", add_special_tokens=False)
        assert list(struct.unpack(f"<{row.n_tokens}I", row.token_ids)) == encoded.ids
        assert row.decoded == library.decode(encoded.ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), path).count() == 0


def test_variants_of_a_small_table_are_not_broadcast(spark):
    prints = spark.range(100).selectExpr("id AS node", "xxhash64(id) AS fingerprint")
    plan = link_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_encoding_many_texts_holds_the_words_of_few_at_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordBpe(file.read())
    texts = ["stone river " * 500] * 600 + [None]
    one, _ = encoder.encode(texts[:1])
    tracemalloc.start()
    ids, decoded = encoder.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == one * 600 + [b""] and len(decoded) == 601
    assert peak < 3 * sum(map(len, ids + decoded))
