"""Landing raw export files and loading them into raw tables.

``land_raw_files`` finds every CSV export under a source folder and writes each
one, values unchanged, into a new load folder; ``ingest_raw_tables`` reads a
load folder into raw Parquet tables, mapping the usual null tokens to NULL and
casting the nine known tables to their declared types.

Each table is one scan-to-write Spark job with no shuffle; no row passes
through the driver (only file names do). Quoted line breaks need a reader that takes a
file as a whole, in one task. Exports above ``WHOLE_FILE_BYTES`` are therefore cut at
the ends of records and read in parallel, see :func:`read_in_parts`. Landed tables are split into
files of a set number of rows, so that loading them runs in parallel however the exports arrived.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.concurrency import run_all
from bazaar.schemas import RAW_SCHEMAS
from bazaar.session import file_bytes, move_folder, new_run_id, path_exists, subfolders

# Field texts read as NULL, the same set pandas' CSV reader treats as missing.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Surrounding spaces are data: Spark's CSV writer trims them unless told not to.
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                    "inferSchema": "false", "encoding": "UTF-8",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "quoteAll": "true",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


ROWS_PER_LANDED_FILE = 1_000_000
# Larger exports are read in parts of about half this size.
WHOLE_FILE_BYTES = 64 << 20
# A line, begun outside quotes, that ends inside a quoted field.
OPEN_LINE = re.compile(r'(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+\Z')


class DuplicateTableName(ValueError):
    """Two export files would land as the same table."""


def table_name_of(path: str) -> str:
    """Base name of a file without its last extension."""
    base = posixpath.basename(path.rstrip("/"))
    return base.rsplit(".", 1)[0] if "." in base else base


def discover_csv_files(spark: SparkSession, source_dir: str,
                       recursive: bool = True) -> dict[str, str]:
    """``{table_name: file path}`` for the non-empty ``.csv`` files (any case) under a folder.

    Names starting with ``_`` or ``.`` are skipped (Spark's file listing hides
    them). Two files with one table name raise :class:`DuplicateTableName`.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true" if recursive else "false")
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .load(source_dir)
        .select("path", "length")
        .where(F.col("length") > 0)
    )
    found: dict[str, str] = {}
    for row in listing.collect():
        name = table_name_of(row.path)
        if posixpath.basename(row.path).startswith(("_", ".")):
            continue
        if name in found:
            raise DuplicateTableName(f"table {name!r} comes from {found[name]} and {row.path}")
        found[name] = row.path
    return found


def stays_open(line: str, is_open: bool) -> bool:
    """Whether a quoted field is open after a line, given whether one was before it."""
    if '"' not in line:
        return is_open
    return OPEN_LINE.match(f'"{line}' if is_open else line) is not None


def _state_of_part(lines: Iterable[str]) -> Iterator[tuple[int, bool, bool, bool]]:
    """Lines of a part, whether the first ends with CR, and whether a field is open at
    the end if none or one was at the start."""
    count, returns, after_closed, after_open = 0, False, False, True
    for line in lines:
        returns = returns or (count == 0 and line.endswith("\r"))
        count += 1
        if after_closed == after_open:
            after_closed = after_open = stays_open(line, after_open)
        else:
            after_closed, after_open = stays_open(line, after_closed), stays_open(line, after_open)
    yield count, returns, after_closed, after_open


def _rest_of_record(lines: Iterable[str]) -> tuple[list[str], bool]:
    """The first lines of a part that begins inside a quoted field, up to the record's end, if it is there."""
    rest = []
    for line in lines:
        rest.append(line)
        if not stays_open(line, True):
            return rest, True
    return rest, False


def read_in_parts(spark: SparkSession, path: str, columns: list[str],
                  part_bytes: int = WHOLE_FILE_BYTES // 2) -> DataFrame:
    """Read one large CSV file with a header in parallel, every field as text.

    A line break ends a record unless a quoted field is open. Each part of the file first tells how it
    changes that; then every part yields the records that begin in it. Of each part only these marks and the
    rest of a record cut at its start pass through the driver.
    """
    lines = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text", conf={"textinputformat.record.delimiter": "\n",
                                           "mapreduce.input.fileinputformat.split.maxsize": str(part_bytes)}).values()
    parts = lines.mapPartitions(_state_of_part).collect()
    text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    if sum(count for count, *_ in parts) < 2:
        # No line feeds: the file ends its lines otherwise, which Spark's own reader finds out.
        return spark.read.schema(text).options(**CSV_READ_OPTIONS).csv(path)
    starts_open = [False]
    for _, _, after_closed, after_open in parts:
        starts_open.append(after_open if starts_open[-1] else after_closed)
    rests = dict(lines.mapPartitionsWithIndex(
        lambda i, part: [(i, _rest_of_record(part))] if starts_open[i] else []).collect())
    line_end = "\r" if parts[0][1] else ""

    def records(i: int, part: Iterator[str]) -> Iterator[tuple[str]]:
        if starts_open[i]:
            _rest_of_record(part)
        begun: list[str] = []
        is_open = False
        for line in part:
            begun.append(line)
            is_open = stays_open(line, is_open)
            if not is_open:
                yield ("\n".join(begun).removesuffix(line_end),)
                begun = []
        if begun:
            for j in range(i + 1, len(parts)):
                rest, ended = rests[j]
                begun += rest
                if ended:
                    break
            yield ("\n".join(begun).removesuffix(line_end),)

    def rows(i: int, part: Iterator[str]) -> Iterator[tuple[str]]:
        # Empty lines are no records; the first record is the header.
        return islice((r for r in records(i, part) if r[0]), 1 if i == 0 else 0, None)

    fields = [f"c{i}" for i in range(len(columns))]
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "inferSchema")} | {"lineSep": "\n"}
    found = spark.createDataFrame(lines.mapPartitionsWithIndex(rows), "record string").select(
        F.from_csv("record", ", ".join(f"{f} string" for f in fields), options).alias("row"))
    return found.select(*[F.col(f"row.{f}") for f in fields]).toDF(*columns)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV export with a header, every field as text (byte-order mark dropped)."""
    df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    columns = [c.lstrip("\ufeff") for c in df.columns]
    return read_in_parts(spark, path, columns) if file_bytes(spark, path) > WHOLE_FILE_BYTES else df.toDF(*columns)


def _summary_schema() -> T.StructType:
    return T.StructType([T.StructField("table_name", T.StringType()),
                         T.StructField("row_count", T.LongType()),
                         T.StructField("column_count", T.IntegerType())])


def land_files(spark: SparkSession, source_dir: str, landing_root: str,
               rows_per_file: int = ROWS_PER_LANDED_FILE) -> tuple[str, list[str]]:
    """Land every export of ``source_dir`` into a new load folder; returns it and the tables.

    Nothing is written when there are no files or when two files clash.
    """
    files = discover_csv_files(spark, source_dir)
    load_dir = f"{landing_root.rstrip('/')}/load={new_run_id()}"

    def land(name: str, path: str) -> None:
        (read_export(spark, path).write.options(**CSV_WRITE_OPTIONS)
         .option("maxRecordsPerFile", rows_per_file).mode("errorifexists").csv(f"{load_dir}/{name}"))

    run_all({name: (lambda n=name, p=path: land(n, p)) for name, path in sorted(files.items())})
    return load_dir, sorted(files)


def land_raw_files(spark: SparkSession, source_dir: str, landing_root: str) -> DataFrame:
    """Land the exports and return ``(table_name, row_count, column_count)`` read back."""
    load_dir, tables = land_files(spark, source_dir, landing_root)
    if not tables:
        return spark.createDataFrame([], _summary_schema())
    parts = []
    for name in tables:
        landed = read_export(spark, f"{load_dir}/{name}")
        parts.append(landed.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(landed.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    """Map the null tokens of every text column to NULL."""
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return df.select(*[
        F.when(F.array_contains(tokens, F.col(f"`{c}`")), F.lit(None).cast("string"))
        .otherwise(F.col(f"`{c}`")).alias(c)
        for c in df.columns
    ])


def type_raw_table(name: str, df: DataFrame) -> DataFrame:
    """Cast a known table's text columns to its declared raw types; others stay text."""
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    declared = {f.name: f.dataType for f in schema.fields}
    return df.select(*[
        F.col(f"`{c}`").cast(declared[c]).alias(c) if c in declared else F.col(f"`{c}`")
        for c in df.columns
    ])


def ingest_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One landed table read, null tokens mapped, typed."""
    return type_raw_table(name, null_tokens_to_null(read_export(spark, path)))


def ingest_raw_tables(spark: SparkSession, load_dir: str, raw_root: str) -> DataFrame:
    """Replace each raw table ``<raw_root>/<name>.parquet`` with its landed file.

    The new tables are written aside and take their places only when all are complete, so a
    failed load leaves the earlier ones readable. What they replace is kept in
    ``<raw_root>/_replaced/<time>`` until you remove it. On stores that copy files to rename them a
    table may be missing for a moment. Returns ``(table_name, row_count)`` counted from the tables.
    """
    tables = subfolders(spark, load_dir)
    if not tables:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    root, run = raw_root.rstrip("/"), new_run_id()
    targets = {name: f"{root}/{name}.parquet" for name in tables}
    run_all({name: (lambda n=name: ingest_table(spark, f"{load_dir}/{n}", n)
                    .write.parquet(f"{root}/_loading/{run}/{n}")) for name in tables})
    for name, target in targets.items():
        if path_exists(spark, target):
            move_folder(spark, target, f"{root}/_replaced/{run}/{name}")
        move_folder(spark, f"{root}/_loading/{run}/{name}", target)
    parts = [spark.read.parquet(targets[name]).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    return reduce(DataFrame.unionByName, parts)
