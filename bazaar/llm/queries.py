"""Each corpus operator with its production parameters, over the tables of one folder."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (class_lm, exact_dedup, hard_negatives, language_id, mixing, packing, pii, quality_rules,
                        resampling, simhash, toxicity, url_filter, vector_search)
from bazaar.session import ensure_checkpoint_dir
from bazaar.sources.tables import read_table

# The tokenizer that packing uses, and the id that it sets behind each document.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# Finds about 99 % of the true neighbours among 64-dimensional vectors; 8 finds 93 %.
VECTOR_RELAXATION = 5.0

ADDRESS_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Scores from here on count as toxic.
TOXIC_FROM = 0.3


def fold(parts: int) -> Column:
    """A fixed part of all documents, told by a checksum of the id, to keep some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_json() -> str:
    """The tokenizer's definition, from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_json(), END_ID,
                          length=4096, words_apart=True)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "source")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5,
                                            relaxation=VECTOR_RELAXATION)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so."""
    return url_filter.judge(read_table(spark, folder, "pages"),
                            spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    return mixing.mixture(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, repeats=2)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text; of equal texts the largest id stays."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"), keep="largest")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its component of near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words=4, max_distance=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language, learned from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.where(fold(5) != 0))
    return language_id.with_languages(docs.select("doc_id", "text"), model).select(
        "record.doc_id", "lang_pred", "score", "languages").select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's log10 probability in a class model learned from six sevenths of the documents."""
    docs = read_table(spark, folder, "documents")
    model = class_lm.train(docs.where(fold(7) != 2))
    return class_lm.score(docs, model).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from three quarters of the labelled documents."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = toxicity.train(docs, labels.where(fold(4) != 2))
    return (toxicity.with_scores(docs.select("doc_id", "text"), model).select("record.doc_id", "score")
            .select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal numbers, dates and mail addresses replaced by pseudonyms.

    The secret key is the setting ``spark.bazaar.pseudonymKey``; runs with one key link equal
    values. Without the setting a run has a random key: it links equal values within itself, and
    nobody can undo the pseudonyms.
    """
    key = spark.conf.get("spark.bazaar.pseudonymKey", None) or secrets.token_hex(32)
    return pii.pseudonymise(read_table(spark, folder, "documents"), key.encode()).select(
        "record.doc_id", "record.text", "found")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector and its five positives, three hard negatives each.

    Every seventh label is moved on by one, as noise that training has to bear.
    """
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").withColumn("label", noisy)
    return hard_negatives.mine(vectors, vectors.where("vec_id % 50 = 0"), positives=5, negatives=3, scale=256,
                               low_percent=50, high_percent=95)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the tenth drawn by it."""
    docs, target = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return resampling.resample(docs, target, percent=10, longest=1, least_words=20, seed=2024)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's statistics, and whether plain limits and the learned rules keep it."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    ensure_checkpoint_dir(spark)
    statistics = quality_rules.with_statistics(docs).checkpoint()
    rules = quality_rules.learn(statistics, labels)
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return (statistics.withColumn("rule", rules.first_match()).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))
