"""Shared pieces of the streaming jobs: sources, run-to-completion, idempotent batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from bazaar.schemas import RAW_SCHEMAS
from bazaar.session import is_directory, path_exists, subfolders
from bazaar.sources.tables import table_path

# New batches of an update log after which its latest rows are stored as a snapshot.
SNAPSHOT_AFTER = 20


def read_raw_stream(spark: SparkSession, source_dir: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw Parquet table (file or folder of files) read as a stream with its declared schema.

    Files are taken in arrival order; new files dropped into a folder are
    picked up by later triggers.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, table_path(source_dir, name)))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    The glob ``name.parque[t]`` matches exactly the one file, which lets a table
    stored as one file be streamed too.
    """
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def run_to_completion(*writers: DataStreamWriter) -> None:
    """Process everything available now, then stop (resumes from the checkpoint next time).

    Several writers run as concurrent queries and are awaited together.
    """
    queries = [w.trigger(availableNow=True).start() for w in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def batch_writer(out_dir: str):
    """``foreachBatch`` function writing each micro-batch to ``batch_id=<n>``.

    Overwriting the batch's own folder makes a replayed batch (after a failure
    between writing and committing) replace its earlier attempt instead of
    duplicating it, so the sink is exactly-once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def latest_versions(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType,
                    snapshot_after: int = SNAPSHOT_AFTER) -> DataFrame:
    """Rows of an update-mode batch log, keeping each key's row from its latest batch.

    Call it while no batch is being written. After ``snapshot_after`` new batches the result
    is stored in ``<out_dir>-snapshots/<last batch>``, and later calls read this and the
    newer batches only. Folders of batches up to a snapshot may then be deleted.
    """
    batches = [int(name.split("=")[1]) for name in subfolders(spark, out_dir)]
    if not batches:
        return spark.createDataFrame([], schema)
    snapshots = f"{out_dir}-snapshots"
    done = max((int(name) for name in subfolders(spark, snapshots)
                if path_exists(spark, f"{snapshots}/{name}/_SUCCESS")), default=-1)
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(with_batch).parquet(out_dir).where(F.col("batch_id") > done)
    if done >= 0:
        log = log.unionByName(spark.read.schema(schema).parquet(f"{snapshots}/{done}")
                              .withColumn("batch_id", F.lit(done).cast("long")))
    value_cols = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    latest = latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    if sum(batch > done for batch in batches) < snapshot_after:
        return latest
    latest.write.mode("overwrite").parquet(f"{snapshots}/{max(batches)}")
    return spark.read.schema(schema).parquet(f"{snapshots}/{max(batches)}")
