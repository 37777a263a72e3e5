"""Batch warehouse builds: silver, the daily quality log, gold, and the whole run.

Storage layout under a warehouse root::

    <root>/builds/<run_id>/silver/<table>/     typed tables of one build
    <root>/builds/<run_id>/gold/<table>/       star schema of one build
    <root>/builds/<run_id>/quality_log/        violations of all run days up to this build
    <root>/builds/<run_id>/inputs/             what the build was made from
    <root>/published/run_id=<run_id>/          one marker per complete build

A build is written into its own folder and becomes visible only when its
marker is written, after every table of the build exists. Readers take the
marker written last, so a failed or interrupted build never changes what they see.
A folder holds tables of one set of inputs only: a rerun with the id of an earlier run goes
to a new folder, ``<run_id>.<time>``. ``resume=True`` goes on in the folder of an interrupted run
and keeps its finished tables, if the source files and the calendar are the same.

Each build's log starts from that of the published one, so builds of one warehouse run one
after the other.

Parquet has no multi-table transaction; publishing through a marker gives
all-or-nothing visibility for readers that go through :func:`published_build`,
which is weaker than a database transaction for readers that list folders
themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.dates import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, as_date
from bazaar.operators import gold
from bazaar.operators.calendar import dim_date
from bazaar.operators.quality import quality_report
from bazaar.operators.silver import SILVER_BUILDERS, primary_key_violations
from bazaar.concurrency import run_all
from bazaar.plans.marketplace import Marketplace
from bazaar.schemas import PRIMARY_KEYS, SILVER_NAMES
from bazaar.session import new_run_dir, new_run_id, path_exists, subfolders
from bazaar.sources.jdbc import publish_tables
from bazaar.sources.tables import read_raw

GOLD_TABLES = (
    "dim_customers", "dim_sellers", "dim_geolocation", "dim_products", "dim_date",
    "fact_order_reviews", "fact_order_items", "fact_order_payments", "fact_orders",
    "fact_daily_marketplace_kpis",
)


class PrimaryKeyViolation(RuntimeError):
    """A keyed raw table holds a NULL or repeated key; nothing was written."""


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder carries the writer's ``_SUCCESS`` flag."""
    return path_exists(spark, f"{path}/_SUCCESS")


# Day key each fact is partitioned by when a build asks for day partitions.
FACT_DAY_KEYS = {
    "fact_order_reviews": "review_creation_date_key",
    "fact_order_items": "order_purchase_date_key",
    "fact_order_payments": "order_approved_at",
    "fact_orders": "purchase_date_key",
}


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: str | None = None) -> None:
    """Write one table as Parquet. Modes: ``overwrite`` (replace), ``append``,
    ``errorifexists`` (fail if present) and ``ignore`` (keep an existing table).
    ``partition_by`` writes one folder per value of that column, so readers that
    filter on it skip the other folders. Zstandard halves the ids, most of the tables' bytes."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def _count_tables(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``(table_name, row_count)`` read back from written tables.

    Each count reads no column data; the counts run side by
    side and only one number per table reaches the driver.
    """
    counted = run_all({name: (lambda p=p: spark.read.parquet(p).count())
                       for name, p in paths.items()})
    return spark.createDataFrame([(name, int(counted[name])) for name in paths],
                                 "table_name string, row_count bigint")


def _inputs(spark: SparkSession, source_dir: str, tables: str, start: dt.date | None = None,
            end: dt.date | None = None) -> DataFrame:
    """One row that changes whenever a source file, the tables to build or the calendar do."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(source_dir)
             .agg(F.count("*").alias("files"),
                  F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("state")))
    return files.select("files", "state", F.lit(f"{tables} {start} {end}").alias("tables"))


def _begin_build(spark: SparkSession, dest_root: str, run_id: str, inputs: DataFrame,
                 resume: bool) -> tuple[str, bool]:
    """Name of the folder for a run's tables, and whether it may hold finished ones.

    Only a folder that was begun with the same inputs is used again.
    """
    builds = f"{dest_root}/builds"
    begun = [name for name in subfolders(spark, builds) if name == run_id or name.startswith(f"{run_id}.")
             if is_complete(spark, f"{builds}/{name}/inputs")]
    if resume:
        now = inputs.collect()
        for name in reversed(begun):
            if spark.read.parquet(f"{builds}/{name}/inputs").collect() == now:
                return name, True
    folder = f"{run_id}.{new_run_id()}" if run_id in begun else run_id
    write_table(inputs.coalesce(1), f"{builds}/{folder}/inputs")
    return folder, False


# silver -----------------------------------------------------------------------
def validate_primary_keys(raw: Mapping[str, DataFrame]) -> None:
    """Raise :class:`PrimaryKeyViolation` listing a few offending keys, if any."""
    keys = {name: key for name, key in PRIMARY_KEYS.items() if name in raw}
    violations = primary_key_violations(raw, keys)
    sample = violations.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r.table_name}.{PRIMARY_KEYS[r.table_name]}={r.key_value!r} "
                          f"({r.row_count} rows)" for r in sample)
        raise PrimaryKeyViolation(f"primary key check failed: {shown}")


def write_silver(spark: SparkSession, raw: Mapping[str, DataFrame], silver_dir: str,
                 resume: bool = False) -> dict[str, str]:
    """Validate keys, then type and write the nine silver tables; returns their paths.

    Keys are checked before any write. An unparseable timestamp fails the write
    of its table; since the build folder is new, nothing published changes.
    """
    validate_primary_keys(raw)
    paths = {SILVER_NAMES[raw_name]: f"{silver_dir}/{SILVER_NAMES[raw_name]}"
             for raw_name in SILVER_BUILDERS}
    writes = {
        SILVER_NAMES[raw_name]: (lambda b=build, r=raw_name:
                                 write_table(b(raw[r]), paths[SILVER_NAMES[r]]))
        for raw_name, build in SILVER_BUILDERS.items()
        if not (resume and is_complete(spark, paths[SILVER_NAMES[raw_name]]))
    }
    run_all(writes)
    return paths


def read_layer(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def build_silver(spark: SparkSession, source_dir: str, dest_root: str | None = None,
                 run_id: str | None = None, resume: bool = False) -> DataFrame:
    """Type the nine raw tables of ``source_dir`` into a silver build, replacing its tables.

    Returns ``(table_name, row_count)`` read back from the written tables.
    """
    dest_root = dest_root or new_run_dir(spark, "warehouse")
    run_id = run_id or new_run_id()
    raw = {name: read_raw(spark, source_dir, name) for name in SILVER_BUILDERS}
    folder, resume = _begin_build(spark, dest_root, run_id, _inputs(spark, source_dir, "silver"), resume)
    paths = write_silver(spark, raw, f"{dest_root}/builds/{folder}/silver", resume=resume)
    return _count_tables(spark, paths)


# quality log --------------------------------------------------------------------
def write_quality_log(spark: SparkSession, silver: Mapping[str, DataFrame], log_dir: str,
                      as_of: dt.datetime) -> DataFrame:
    """Run the seventeen checks under ``as_of`` and replace that day's log partition.

    The day's partition folder is overwritten directly (a static overwrite), so
    a run with no violations leaves the day empty, and other days are untouched.
    Returns the day's log rows read back.
    """
    run_date = as_of.date()
    report = quality_report(silver, as_of)
    day_dir = f"{log_dir}/run_date={run_date.isoformat()}"
    write_table(report.coalesce(1), day_dir)
    return (spark.read.parquet(day_dir)
            .withColumn("run_date", F.lit(run_date))
            .select("check_name", "run_at", "violation_count", "run_date"))


def write_log_version(spark: SparkSession, silver: Mapping[str, DataFrame], build_dir: str, earlier_build: str | None,
                      as_of: dt.datetime) -> DataFrame:
    """Write a build's own log: the earlier build's, with the rows of ``as_of``'s day replaced.

    It is published with the build, so that a failed build changes no log. Returns the day's rows.
    """
    run_date, path = as_of.date(), f"{build_dir}/quality_log"
    log = quality_report(silver, as_of).withColumn("run_date", F.lit(run_date))
    if earlier_build and is_complete(spark, f"{earlier_build}/quality_log"):
        log = spark.read.parquet(f"{earlier_build}/quality_log").where(F.col("run_date") != run_date).unionByName(log)
    write_table(log.coalesce(1), path)
    return spark.read.parquet(path).where(F.col("run_date") == run_date)


def run_quality_checks(spark: SparkSession, source_dir: str, log_dir: str | None = None,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Checks on the silver form of ``source_dir``, logged under the run day."""
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    log_dir = log_dir or f"{new_run_dir(spark, 'warehouse')}/quality_log"
    silver = Marketplace(spark, source_dir).silver
    return write_quality_log(spark, silver, log_dir, as_of)


# gold -------------------------------------------------------------------------
def write_gold(spark: SparkSession, silver: Mapping[str, DataFrame], gold_dir: str,
               start: dt.date, end: dt.date, resume: bool = False, partition_facts_by_day: bool = False,
               facts: Mapping[str, DataFrame] | None = None) -> dict[str, str]:
    """Write the ten gold tables from silver; the daily KPIs read the written order fact.

    ``facts`` gives tables that were made otherwise, by name.

    ``partition_facts_by_day`` writes the four facts partitioned by their day key
    (see ``FACT_DAY_KEYS``): worth it for large facts read by date range, too many
    small files for small ones.
    """
    m = Marketplace(spark, "", start, end, silver_tables=silver)
    builders = {
        "dim_customers": lambda: gold.dim_customers(m.customers),
        "dim_sellers": lambda: gold.dim_sellers(m.sellers),
        "dim_geolocation": lambda: gold.dim_geolocation(m.geolocation),
        "dim_products": lambda: m.dim_products,
        "dim_date": lambda: dim_date(spark, start, end),
        "fact_order_reviews": lambda: m.fact_order_reviews,
        "fact_order_items": lambda: m.fact_order_items,
        "fact_order_payments": lambda: m.fact_order_payments,
        "fact_orders": lambda: m.fact_orders,
        "fact_daily_marketplace_kpis": lambda: gold.fact_daily_marketplace_kpis(
            spark.read.parquet(f"{gold_dir}/fact_orders"),
            spark.read.parquet(f"{gold_dir}/dim_date")),
    }
    builders |= {name: (lambda df=df: df) for name, df in (facts or {}).items()}
    paths = {name: f"{gold_dir}/{name}" for name in GOLD_TABLES}
    todo = [n for n in GOLD_TABLES if not (resume and is_complete(spark, paths[n]))]
    # The daily KPI table reads the written order fact and calendar, so it goes last.
    last = "fact_daily_marketplace_kpis"
    def write(name: str) -> None:
        key = FACT_DAY_KEYS.get(name) if partition_facts_by_day else None
        write_table(builders[name](), paths[name], partition_by=key)

    run_all({n: (lambda n=n: write(n)) for n in todo if n != last})
    if last in todo:
        write_table(builders[last](), paths[last])
    return paths


def build_gold(spark: SparkSession, source_dir: str, dest_root: str | None = None,
               calendar_start: dt.date | str = DEFAULT_CALENDAR_START,
               calendar_end: dt.date | str = DEFAULT_CALENDAR_END,
               run_id: str | None = None, partition_facts_by_day: bool = False,
               resume: bool = False) -> DataFrame:
    """Build the star schema from the silver form of ``source_dir``, replacing a build's tables."""
    dest_root = dest_root or new_run_dir(spark, "warehouse")
    run_id = run_id or new_run_id()
    silver = Marketplace(spark, source_dir).silver
    start, end = as_date(calendar_start), as_date(calendar_end)
    folder, resume = _begin_build(spark, dest_root, run_id, _inputs(spark, source_dir, "gold", start, end), resume)
    paths = write_gold(spark, silver, f"{dest_root}/builds/{folder}/gold", start, end, resume=resume,
                       partition_facts_by_day=partition_facts_by_day)
    return _count_tables(spark, paths)


# whole build ------------------------------------------------------------------
MARKER = "folder string, published_at timestamp_ntz"


def publish_build(spark: SparkSession, dest_root: str, run_id: str, folder: str | None = None) -> None:
    """Make a complete build the one readers see; ``folder`` is its name if it isn't the run id."""
    marker = spark.createDataFrame(
        [(folder or run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], MARKER)
    write_table(marker.coalesce(1), f"{dest_root}/published/run_id={run_id}")


def published_build(spark: SparkSession, dest_root: str) -> str | None:
    """Folder of the build published last, or None before the first one."""
    if not path_exists(spark, f"{dest_root}/published"):
        return None
    latest = (spark.read.schema(MARKER).parquet(f"{dest_root}/published")
              .agg(F.max_by("folder", "published_at")).first()[0])
    return None if latest is None else f"{dest_root}/builds/{latest}"


def build_warehouse(spark: SparkSession, source_dir: str, dest_root: str | None = None,
                    as_of: dt.datetime | None = None,
                    calendar_start: dt.date | str = DEFAULT_CALENDAR_START,
                    calendar_end: dt.date | str = DEFAULT_CALENDAR_END,
                    run_id: str | None = None,
                    partition_facts_by_day: bool = False, resume: bool = False,
                    name_tables: bool = False) -> DataFrame:
    """Silver, then the quality log, then gold, published together at the end.

    A key or timestamp failure raises before gold and before publishing, so the
    previously published build stays the visible one. Quality violations are
    logged and never stop the build. ``resume=True`` with the ``run_id`` of an
    interrupted run keeps the tables it finished if its inputs are unchanged.
    ``name_tables`` points the catalog's names to the build once it is published.
    Returns ``(layer, table_name, row_count)`` for every written table.
    """
    dest_root = dest_root or new_run_dir(spark, "warehouse")
    run_id = run_id or new_run_id()
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    start, end = as_date(calendar_start), as_date(calendar_end)
    folder, resume = _begin_build(spark, dest_root, run_id, _inputs(spark, source_dir, "all", start, end), resume)
    earlier_build, build_dir = published_build(spark, dest_root), f"{dest_root}/builds/{folder}"

    raw = {name: read_raw(spark, source_dir, name) for name in SILVER_BUILDERS}
    silver_paths = write_silver(spark, raw, f"{build_dir}/silver", resume=resume)
    silver = read_layer(spark, silver_paths)
    if earlier_build and earlier_build == build_dir:
        # Nothing is written into a build that readers see.
        log_rows = spark.read.parquet(f"{build_dir}/quality_log").where(F.col("run_date") == as_of.date())
    else:
        log_rows = write_log_version(spark, silver, build_dir, earlier_build, as_of)
    gold_paths = write_gold(spark, silver, f"{build_dir}/gold", start, end, resume=resume,
                            partition_facts_by_day=partition_facts_by_day)
    publish_build(spark, dest_root, run_id, folder)
    if name_tables:
        set_names(spark, dest_root)

    quality_count = log_rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("quality").alias("layer"), F.lit("data_quality_violations").alias("table_name"),
        F.col("row_count").cast("bigint"))
    return reduce(DataFrame.unionByName, [
        _count_tables(spark, silver_paths).select(F.lit("silver").alias("layer"), "*"),
        quality_count,
        _count_tables(spark, gold_paths).select(F.lit("gold").alias("layer"), "*"),
    ])


def set_names(spark: SparkSession, dest_root: str) -> list[tuple[str, str]]:
    """Point ``silver.<table>`` and ``gold.<table>`` to the published build; returns the names.

    The names are views in the session's catalog, the quality log being
    ``silver.data_quality_violations``. The catalog switches one view at a time.
    """
    build_dir = published_build(spark, dest_root)
    if build_dir is None:
        raise FileNotFoundError(f"no published build in {dest_root}")
    folders = {("silver", name): f"{build_dir}/silver/{name}" for name in SILVER_NAMES.values()}
    folders |= {("gold", name): f"{build_dir}/gold/{name}" for name in GOLD_TABLES}
    folders["silver", "data_quality_violations"] = f"{build_dir}/quality_log"
    for layer in ("silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    for (layer, name), path in folders.items():
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{path}`")
    return list(folders)


def name_published_tables(spark: SparkSession, dest_root: str) -> DataFrame:
    """Name the published build's tables, as :func:`set_names` does, and count them by name.

    Returns ``schema_name``, ``table_name``, ``row_count`` and ``column_count``.
    """
    names = set_names(spark, dest_root)
    counted = run_all({key: (lambda k=key: spark.table(".".join(k)).count()) for key in names})
    return spark.createDataFrame(
        [(layer, name, counted[layer, name], len(spark.table(f"{layer}.{name}").columns))
         for layer, name in names],
        "schema_name string, table_name string, row_count bigint, column_count int")


def query_warehouse_by_name(spark: SparkSession, source_dir: str, dest_root: str | None = None,
                            as_of: dt.datetime | None = None) -> DataFrame:
    """Build and publish the warehouse of ``source_dir``, then name and count its tables."""
    dest_root = dest_root or new_run_dir(spark, "warehouse")
    build_warehouse(spark, source_dir, dest_root, as_of)
    return name_published_tables(spark, dest_root)


def publish_gold_tables(spark: SparkSession, gold_dir: str, url: str, mode: str = "replace",
                        properties: Mapping[str, str] | None = None) -> DataFrame:
    """Publish the ten written gold tables of ``gold_dir`` to a database for the BI tool."""
    tables = {name: spark.read.parquet(f"{gold_dir}/{name}") for name in GOLD_TABLES}
    return publish_tables(spark, tables, url, mode, properties)
