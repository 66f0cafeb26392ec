"""Clean a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns what it keeps, with the columns of
``documents``; the last one returns the tokens. Every stage's result is written as a table before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import bpe, decontamination, line_dedup, quality_rules, simhash
from rankforge.llm.queries import read, word_tokenizer
from rankforge.plans.reuse import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, learned from the labelled ones."""
    return quality_rules.keep_good(docs, quality_rules.fit_rules(docs, read(spark, folder, "labels")))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; ``n_chars`` follows the text."""
    cut = line_dedup.drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_texts(docs, word_tokenizer()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` below ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
