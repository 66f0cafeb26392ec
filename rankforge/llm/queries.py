"""The corpus operators as queries over a folder of tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import (
    bpe,
    cotraining,
    decontamination,
    html_text,
    line_dedup,
    packing,
    quality_rules,
    simhash,
    suffix_dedup,
    surrogates,
    toxicity,
)
from rankforge.plans.reuse import materialize


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` below ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def word_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in each document, to judge and clean training data."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read(spark, folder, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after later copies of repeated line runs are cut out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the learned rules keep it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(docs, read(spark, folder, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rated = quality_rules.rate_documents(docs, rules)
    return rated.select("doc_id", *(F.col("statistics")[c].alias(c) for c in counts), "base_failed", "kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of BPE tokens of each document, with digests of its ids and decoded text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, word_tokenizer()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the ids is held out of training to measure accuracy."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, read(spark, folder, "labels").filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = html_text.extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    cut = suffix_dedup.cut_repeated_strings(read(spark, folder, "documents"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data and keys replaced; the secret is read from SURROGATE_KEY.

    Without one, the run draws a secret of its own, and its surrogates differ from those of other runs.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Co-trained quality score of each document, from its text and from its language and source."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    record = ["lang", "source"]
    labelled = cotraining.add_labels(cotraining.add_content(docs), read(spark, folder, "labels"))
    seen = materialize(labelled, "content-features")
    return cotraining.score_quality(seen.drop("n_good", "n_bad"), cotraining.fit_labelled(seen, record), record)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 2048 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(docs, word_tokenizer(), end_id=1).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
