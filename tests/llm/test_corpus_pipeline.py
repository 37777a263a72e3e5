"""Every stage of the corpus pipeline on its own input, odd rows included, and the whole run."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, record string, score double"


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("*", "'x' record", "1.5 score")
    odd = [(None, None, None, None, None, None, None), (None, "the same words of a text", "en", None, 1, "", None),
           (None, "The same words of a text", None, "src0", 1, "", None), (7, "", "en", "src1", 0, None, 0.0),
           (7, "12 34 !", "en", "src1", 0, None, 0.0), (8, "the long text " * 50_000, "en", "src2", 0, None, 0.0)]
    return docs.unionByName(spark.createDataFrame(odd * 2, SCHEMA)).cache()


@pytest.mark.parametrize("name, stage", STAGES[:-1])
def test_stages_keep_the_columns(spark, sf0001, docs, name, stage):
    kept = stage(spark, docs, sf0001)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}
    assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_clean_documents_stay(spark, sf0001, docs):
    stages = dict(STAGES)
    kept = stages["language identification"](spark, docs, sf0001)
    assert kept.count() == docs.where(r"text rlike '\\p{L}'").count()
    once = stages["exact de-duplication"](spark, docs, sf0001)
    assert once.count() == docs.selectExpr(
        "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')").distinct().count()


def test_documents_without_any_label_stay(spark, sf0001, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = dict(STAGES)["language identification"](spark, unlabelled, sf0001)
    assert kept.columns == docs.columns
    assert kept.count() == docs.where(r"text rlike '\\p{L}'").count() > 0


def test_whole_run(spark, sf0001):
    pieces = run(spark, sf0001)
    sizes = [r.tokens for r in pieces.groupBy("sequence_id").agg({"length": "sum"})
             .toDF("sequence_id", "tokens").collect()]
    assert sizes and max(sizes) <= 4096 and all(size.bit_count() == 1 for size in sizes)
