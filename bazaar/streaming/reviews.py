"""Dropping exact repeated review rows from the review stream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.silver import silver_order_reviews
from bazaar.schemas import RAW_SCHEMAS
from bazaar.session import new_run_dir
from bazaar.streaming.common import read_raw_stream, run_to_completion

REVIEW_COLUMNS = [f.name for f in RAW_SCHEMAS["order_reviews"].fields]


def row_fingerprint(columns: list[str]) -> F.Column:
    """SHA-256 of a row's JSON form as 32 bytes: equal rows (NULL equal to NULL) match.

    Deduplicating on the fingerprint keeps 32 bytes of state per distinct row
    instead of the row itself (review texts run to hundreds of words).
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def without_close_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Keep the first row of each ``key`` within every Arrow batch that a task reads.

    Streaming de-duplication sends all copies of a row to one task; this leaves one copy
    for each batch of about 10,000 rows, and holds no more than that batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.table({"key": batch.column(key), "at": pa.array(range(batch.num_rows), pa.int64())})
            first = places.group_by("key").aggregate([("at", "min")])["at_min"]
            yield batch.take(first.combine_chunks())

    return rows.mapInArrow(run, rows.schema)


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the first of each set of identical raw review rows, then type it as silver.

    Works on a stream (state holds one fingerprint per distinct row) and on a
    batch DataFrame alike.
    """
    keyed = reviews.withColumn("_row_fingerprint", row_fingerprint(REVIEW_COLUMNS))
    if keyed.isStreaming:
        keyed = without_close_repeats(keyed, "_row_fingerprint")
    return silver_order_reviews(keyed.dropDuplicates(["_row_fingerprint"]))


def stream_review_dedup(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Stream ``order_reviews`` through :func:`dedup_reviews` into a Parquet sink.

    The file sink and the checkpoint make the output exactly-once: re-running
    with the same folders resumes where the last run stopped. Returns the
    sink's contents.
    """
    run = new_run_dir(spark, "review-dedup")
    out_dir = out_dir or f"{run}/reviews"
    checkpoint_dir = checkpoint_dir or f"{run}/checkpoint"
    stream = dedup_reviews(read_raw_stream(spark, source_dir, "order_reviews"))
    run_to_completion(stream.writeStream.format("parquet").outputMode("append")
                      .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    return spark.read.parquet(out_dir)
