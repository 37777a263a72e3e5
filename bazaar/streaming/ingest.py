"""Ingesting export files as they arrive, each exactly once.

Each table has its own landing folder. A file stream over that folder names every
new file once; the checkpoint records which files were taken, so a stopped job
resumes where it was. Each micro-batch parses its files with one Spark read per
column order and writes to its own ``batch_id=<n>`` folder by overwrite: a batch
replayed after a failure replaces its first attempt, so no file is counted twice.
A second log records the files of each batch, also those with only a header; files of
no bytes are passed over, as landing does.

A file's header line names its columns, in any order. A file that lacks a declared
column or has an unknown one stops the job before any row of its batch is written.
Field texts that stand for a missing value (``landing.NULL_TOKENS``) become NULL, as
in the batch ingestion.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.concurrency import run_all
from bazaar.schemas import RAW_SCHEMAS
from bazaar.session import file_bytes, is_directory, path_exists
from bazaar.sources.landing import (
    CSV_READ_OPTIONS,
    WHOLE_FILE_BYTES,
    null_tokens_to_null,
    read_in_parts,
    type_raw_table,
)
from bazaar.streaming.common import run_to_completion

# What Spark gives of each file in a binary file stream.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Files whose header lines are read at the same time.
PARALLEL_HEADERS = 16


class UnexpectedColumns(ValueError):
    """An arriving file's header does not name exactly the declared columns."""


def header_of(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in the first line of a CSV file, compressed or not."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = stream if codec is None else codec.createInputStream(stream)
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line.lstrip("\ufeff")]))) if line else ()


def files_by_header(spark: SparkSession, name: str, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files of one table grouped by their column order."""
    declared = sorted(RAW_SCHEMAS[name].fieldNames())
    headers = run_all({p: (lambda path=p: header_of(spark, path)) for p in paths}, PARALLEL_HEADERS)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in headers.items():
        if sorted(header) != declared:
            raise UnexpectedColumns(f"{path} has columns {list(header)}, table {name!r} needs {declared}")
        groups.setdefault(header, []).append(path)
    return groups


def read_files(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """CSV files of one table with its declared columns and types."""
    parts = [spark.createDataFrame([], RAW_SCHEMAS[name])]
    for header, group in files_by_header(spark, name, paths).items():
        text = T.StructType([T.StructField(c, T.StringType()) for c in header])
        large = [path for path in group if file_bytes(spark, path) > WHOLE_FILE_BYTES]
        raws = [read_in_parts(spark, path, list(header)) for path in large]
        if len(large) < len(group):
            raws.append(spark.read.schema(text).options(**CSV_READ_OPTIONS).csv(
                [path for path in group if path not in large]))
        parts += [type_raw_table(name, null_tokens_to_null(raw)) for raw in raws]
    return reduce(DataFrame.unionByName, parts)


def new_file_stream(spark: SparkSession, folder: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Paths of the new files of a landing folder; their contents are not read here."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("path").alias("source_file"))


def _write_batch(name: str, table_dir: str, files_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        paths = [row.source_file for row in batch.collect()]
        rows = read_files(batch.sparkSession, name, paths)
        rows.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(f"{files_dir}/batch_id={batch_id}")
    return write


def ingest_new_files(spark: SparkSession, landing_dir: str, raw_root: str,
                     checkpoint_root: str, tables: list[str] | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every not-yet-seen file of each table's landing folder to its raw table.

    ``landing_dir/<table>/`` holds the arriving files of a table; the raw table
    is ``raw_root/<table>/`` and its file log ``raw_root/_files/<table>/``.
    Runs one pass over what is available now and returns, per table,
    ``table_name``, ``row_count`` and ``file_count`` of everything taken in so far.
    """
    names = tables or [n for n in RAW_SCHEMAS if is_directory(spark, f"{landing_dir}/{n}")]
    writers = [
        new_file_stream(spark, f"{landing_dir}/{name}", max_files_per_trigger)
        .writeStream.queryName(f"ingest_{name}")
        .foreachBatch(_write_batch(name, f"{raw_root}/{name}", f"{raw_root}/_files/{name}"))
        .option("checkpointLocation", f"{checkpoint_root}/{name}")
        for name in names
    ]
    run_to_completion(*writers)
    return ingest_summary(spark, raw_root, names)


def read_ingested(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    """One incrementally ingested raw table, without its batch column."""
    return spark.read.parquet(f"{raw_root}/{name}").drop("batch_id")


def ingest_summary(spark: SparkSession, raw_root: str, names: list[str]) -> DataFrame:
    """Rows and files taken in so far per table."""
    parts = []
    for name in names:
        if not path_exists(spark, f"{raw_root}/{name}"):
            parts.append(spark.createDataFrame(
                [(name, 0, 0)], "table_name string, row_count bigint, file_count bigint"))
            continue
        rows = read_ingested(spark, raw_root, name).agg(F.count(F.lit(1))).scalar()
        files = spark.read.parquet(f"{raw_root}/_files/{name}").agg(
            F.count_distinct("source_file")).scalar()
        parts.append(spark.range(1).select(
            F.lit(name).alias("table_name"), rows.cast("bigint").alias("row_count"),
            files.cast("bigint").alias("file_count")))
    return reduce(DataFrame.unionByName, parts)
