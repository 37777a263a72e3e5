"""Landing and ingesting CSV exports."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from helpers import assert_same_rows, rows_of_spark

from bazaar.schemas import RAW_SCHEMAS
from bazaar.sources import landing
from bazaar.sources.tables import read_raw


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_discovery_rules(spark, tmp_path):
    src = tmp_path / "src"
    for name in ["a.csv", "sub/B.CSV", "x.y.csv", "c.txt", "_skip.csv", ".hidden.csv"]:
        write(src / name, "k\n1\n")
    write(src / "empty.csv", "")
    assert sorted(landing.discover_csv_files(spark, str(src))) == ["B", "a", "x.y"]


def test_repeated_table_name_lands_nothing(spark, tmp_path):
    src = tmp_path / "src"
    write(src / "t.csv", "k\n1\n")
    write(src / "more/t.CSV", "k\n2\n")
    with pytest.raises(landing.DuplicateTableName):
        landing.land_raw_files(spark, str(src), str(tmp_path / "landing"))
    assert not (tmp_path / "landing").exists()


def test_no_files_is_a_no_op(spark, tmp_path):
    (tmp_path / "src").mkdir()
    assert landing.land_raw_files(spark, str(tmp_path / "src"), str(tmp_path / "l")).count() == 0


def test_quoting_bom_and_null_tokens(spark, tmp_path):
    # Made-up export text for the test: a byte-order mark, a quoted line break,
    # doubled quotes, a final backslash and every null token.
    tokens = list(landing.NULL_TOKENS)
    lines = ['\ufeffid,text,num', '1,"two\nlines ""quoted"" \\",7']
    lines += [f'{i + 2},{t},{t}' for i, t in enumerate(tokens)]
    write(tmp_path / "src" / "notes.csv", "\n".join(lines) + "\n")
    summary = landing.land_raw_files(spark, str(tmp_path / "src"), str(tmp_path / "landing"))
    assert [tuple(r) for r in summary.collect()] == [("notes", 1 + len(tokens), 3)]
    load_dir = next((tmp_path / "landing").iterdir())
    landed = landing.read_export(spark, f"{load_dir}/notes").orderBy(F.col("id").cast("int")).collect()
    assert landed[0].text == 'two\nlines "quoted" \\'
    assert [r.text for r in landed[1:]] == [None] + tokens[1:]
    landing.ingest_raw_tables(spark, str(load_dir), str(tmp_path / "raw"))
    raw = spark.read.parquet(str(tmp_path / "raw" / "notes.parquet"))
    assert raw.columns == ["id", "text", "num"]
    rows = raw.orderBy(F.col("id").cast("int")).collect()
    assert rows[0].text.startswith("two\nlines") and rows[0].num == "7"
    assert all(r.text is None and r.num is None for r in rows[1:])


def test_exports_round_trip_to_the_same_raw_tables(spark, sf0001, tmp_path):
    src = tmp_path / "exports"
    src.mkdir()
    for name in RAW_SCHEMAS:
        pd.read_parquet(f"{sf0001}/{name}.parquet").to_csv(src / f"{name}.csv", index=False)
    load_dir, tables = landing.land_files(spark, str(src), str(tmp_path / "landing"))
    assert sorted(tables) == sorted(RAW_SCHEMAS)
    summary = {r.table_name: r.row_count for r in landing.ingest_raw_tables(
        spark, load_dir, str(tmp_path / "raw")).collect()}
    for name in RAW_SCHEMAS:
        original = read_raw(spark, sf0001, name)
        ingested = read_raw(spark, str(tmp_path / "raw"), name)
        assert summary[name] == original.count()
        assert_same_rows(rows_of_spark(ingested), rows_of_spark(original), name)


def test_landed_tables_are_split_and_load_whole(spark, tmp_path):
    rows = [(str(i), f'line {i}\nsays "hello"') for i in range(25)]
    frame = pd.DataFrame(rows, columns=["k", "text"])
    (tmp_path / "src").mkdir()
    frame.to_csv(tmp_path / "src" / "notes.csv", index=False)
    load_dir, _ = landing.land_files(spark, str(tmp_path / "src"), str(tmp_path / "landing"), rows_per_file=10)
    assert len(list(Path(load_dir, "notes").glob("*.csv"))) == 3
    landing.ingest_raw_tables(spark, load_dir, str(tmp_path / "raw"))
    loaded = spark.read.parquet(str(tmp_path / "raw" / "notes.parquet"))
    assert sorted(tuple(r) for r in loaded.collect()) == sorted(rows)


def test_a_failed_load_leaves_the_earlier_raw_tables(spark, tmp_path):
    raw = str(tmp_path / "raw")

    def load(name, prices):
        folder = tmp_path / name
        folder.mkdir()
        (folder / "order_items.csv").write_text("order_id,price\n" + "".join(f"o,{p}\n" for p in prices))
        (folder / "extra.csv").write_text("a\n1\n")
        return landing.land_files(spark, str(folder), str(tmp_path / "landing"))[0]

    landing.ingest_raw_tables(spark, load("first", ["1.5", "2"]), raw)
    with pytest.raises(Exception):
        # A made-up export whose price is no number.
        landing.ingest_raw_tables(spark, load("broken", ["1", "two"]), raw)
    assert spark.read.parquet(f"{raw}/order_items.parquet").count() == 2
    landing.ingest_raw_tables(spark, load("second", ["1", "2", "3"]), raw)
    assert spark.read.parquet(f"{raw}/order_items.parquet").count() == 3
    assert spark.read.parquet(f"{raw}/extra.parquet").count() == 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_a_large_export_is_cut_at_record_ends_only(spark, tmp_path, line_end):
    # Made-up fields for the test: quoted line breaks, doubled and stray quotes, and a value longer than a part.
    fields = ['"a\nb, ""c""\n"', '5" pipe', '""', "", '"\n\n"', '"x""\n"', "plain", '"' + "long\n" * 60 + '"', '"a\r\nb"']
    lines = ["\ufeffid,text,more"] + [f"{i},{fields[i % 9]},{fields[i * 5 % 7]}" for i in range(200)] + [""]
    path = tmp_path / "notes.csv"
    path.write_bytes(line_end.join(lines).encode())
    whole = landing.read_export(spark, str(path))
    cut = landing.read_in_parts(spark, str(path), whole.columns, part_bytes=150)
    assert cut.rdd.getNumPartitions() > 20
    assert cut.columns == ["id", "text", "more"] and cut.count() == 200
    rows = sorted(map(tuple, cut.collect()), key=lambda r: int(r[0]))
    assert rows[8][1] == "a\r\nb"
    # Of a file with CR LF line ends, the reader of whole files turns those inside quotes into LF.
    expected = [tuple(r) for r in whole.collect()]
    assert rows == expected if line_end == "\n" else [
        tuple(v and v.replace("\r", "") for v in r) for r in rows] == expected


def test_exports_above_the_limit_are_read_in_parts(spark, tmp_path, monkeypatch):
    write(tmp_path / "src" / "notes.csv", "k,text\n" + "".join(f'{i},"line\n{i}"\n' for i in range(2000)))
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", 1000)
    monkeypatch.setattr(landing.read_in_parts, "__defaults__", (500,))
    load_dir, _ = landing.land_files(spark, str(tmp_path / "src"), str(tmp_path / "landing"))
    assert len(list(Path(load_dir, "notes").glob("*.csv"))) > 10
    landing.ingest_raw_tables(spark, load_dir, str(tmp_path / "raw"))
    loaded = spark.read.parquet(str(tmp_path / "raw" / "notes.parquet"))
    assert sorted(map(tuple, loaded.collect())) == sorted((str(i), f"line\n{i}") for i in range(2000))
