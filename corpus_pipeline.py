"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on all documents that the one before it
kept, and returns a DataFrame; all but the last return the columns of ``documents``. Every
stage's result is stored as Parquet in the shared working folder and read again, so a
lost executor costs a stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.llm import exact_dedup, language_id, mixing, packing, simhash
from bazaar.llm.queries import END_ID, tokenizer_json
from bazaar.session import new_run_dir
from bazaar.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters, whose language can't be told.

    If no document is labelled, there is no language to learn; all documents with letters stay.
    """
    return language_id.drop_unknown(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text; case doesn't count."""
    return exact_dedup.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come to their target weights."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, repeats=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay all documents into sequences of 4096 tokens, each with its share of every source."""
    return packing.pack(docs, tokenizer_json(), END_ID, length=4096, words_apart=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
