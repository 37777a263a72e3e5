"""Streaming jobs over files that arrive in waves, with restarts, against batch results."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

from pyspark.sql import types as T

from bazaar.schemas import RAW_SCHEMAS
from bazaar.session import subfolders
from bazaar.streaming import expiring
from bazaar.streaming import orders as stream_orders
from bazaar.streaming import reviews as stream_reviews
from bazaar.streaming.common import batch_writer, latest_versions
from bazaar.streaming.ingest import ingest_new_files, read_ingested


def drop_file(folder, name: str, part: int, frame: pd.DataFrame) -> None:
    """Add one Parquet file to a table folder, as an arriving export would."""
    target = folder / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), target / f"part-{part}.parquet")


def load(sf_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{sf_dir}/{name}.parquet")


DAILY_SQL = """
WITH o AS (SELECT order_id, CAST(strptime(order_purchase_timestamp,
             ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) AS purchase_date FROM market_orders),
l AS (SELECT i.order_id, CAST(price AS DECIMAL(18,2)) AS price,
        CAST(freight_value AS DECIMAL(18,2)) AS freight FROM order_items i)
SELECT o.purchase_date, COUNT(*) AS orders_count,
  COALESCE(SUM(x.n), 0) AS lines_count, COALESCE(SUM(x.p), 0) AS gross_revenue,
  COALESCE(SUM(x.f), 0) AS freight_revenue
FROM o LEFT JOIN (SELECT order_id, COUNT(*) AS n, SUM(price) AS p, SUM(freight) AS f
                  FROM l GROUP BY 1) x ON x.order_id = o.order_id
GROUP BY 1
"""


def test_daily_order_kpis_with_lines_first_and_late_orders(spark, sf001, tmp_path):
    src, work = tmp_path / "src", str(tmp_path / "work")
    orders, items = load(sf001, "market_orders"), load(sf001, "order_items")
    drop_file(src, "order_items", 0, items)
    drop_file(src, "market_orders", 0, orders.iloc[: len(orders) // 3])
    first = stream_orders.stream_daily_order_kpis(spark, str(src), work).count()
    assert first > 0
    late = orders.iloc[len(orders) // 3:].sample(frac=1.0, random_state=4)
    drop_file(src, "market_orders", 1, late.iloc[: len(late) // 2])
    drop_file(src, "market_orders", 2, late.iloc[len(late) // 2:])
    result = stream_orders.stream_daily_order_kpis(spark, str(src), work)
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck(sf001), DAILY_SQL), "daily")


@pytest.mark.parametrize("expiry_days", [1, 90])
def test_expiring_order_state_loses_nothing(spark, sf0001, tmp_path, expiry_days):
    src, work = tmp_path / "src", str(tmp_path / "work")
    orders = load(sf0001, "market_orders").sort_values("order_purchase_timestamp")
    items = load(sf0001, "order_items").merge(orders[["order_id", "order_purchase_timestamp"]], how="left")
    items = items.sort_values("order_purchase_timestamp").drop(columns="order_purchase_timestamp")
    n, m = len(orders) // 5, len(items) // 5
    # Every seventh order comes two waves late; lines of the first fifth come first, those of the last fifth
    # partly a wave before their orders, and some lines of old orders at the very end.
    late = orders.iloc[:4 * n:7]
    on_time, waves = orders.drop(late.index), []
    for k in range(5):
        mine = on_time[on_time.index.isin(orders.index[k * n:(k + 1) * n if k < 4 else None])]
        waves.append([pd.concat([mine, late.iloc[len(late) // 3 * (k - 2):][:len(late) // 3 + 3 * (k == 4)]]) if k > 1 else mine,
                      items.iloc[m * k + m // 2 * (k > 0):m * (k + 1) + m // 2 if k < 4 else None]])
    old_lines = waves[1][1].iloc[::5]
    waves[1][1], waves[4][1] = waves[1][1].drop(old_lines.index), pd.concat([waves[4][1], old_lines])
    assert sum(len(o) for o, _ in waves) == len(orders) and sum(len(i) for _, i in waves) == len(items)

    for k, (some_orders, some_items) in enumerate(waves):
        drop_file(src, "market_orders", k, some_orders)
        drop_file(src, "order_items", k, some_items)
        result = expiring.stream_daily_order_kpis_with_expiry(spark, str(src), work, expiry_days)
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck(sf0001), DAILY_SQL), "daily")
    last = max(subfolders(spark, f"{work}/state"), key=lambda name: int(name.split("=")[1]))
    state = spark.read.parquet(f"{work}/state/{last}")
    # Orders of more than five years came in; only the latest ones are still open.
    assert state.where("purchase_date IS NOT NULL").count() < len(orders) * (expiry_days + 2) / 365
    assert spark.read.parquet(f"{work}/late").count() > 0


def test_review_dedup_across_files_and_restarts(spark, sf0001, tmp_path):
    src, out, ckpt = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ckpt")
    reviews = load(sf0001, "order_reviews")
    drop_file(src, "order_reviews", 0, pd.concat([reviews.iloc[:250], reviews.iloc[:10]]))
    stream_reviews.stream_review_dedup(spark, str(src), out, ckpt)
    drop_file(src, "order_reviews", 1, pd.concat([reviews.iloc[200:], reviews.iloc[:5]]))
    result = stream_reviews.stream_review_dedup(spark, str(src), out, ckpt)
    distinct = pd.concat([reviews, reviews.iloc[:10]]).drop_duplicates()
    assert result.count() == len(distinct)
    batch = stream_reviews.dedup_reviews(spark.createDataFrame(
        reviews, RAW_SCHEMAS["order_reviews"]))
    assert_same_rows(rows_of_spark(result), rows_of_spark(batch), "reviews")


@pytest.mark.parametrize("watermark", [None, "91 days"])
def test_hourly_orders_with_restart(spark, sf0001, tmp_path, watermark):
    src, work = tmp_path / "src", str(tmp_path / "work")
    orders = load(sf0001, "market_orders")
    # Without a watermark the earliest orders may arrive years late; with one, the
    # waves follow the stored order, whose late rows stay within 90 days.
    first, second = ((orders.iloc[200:], orders.iloc[:200]) if watermark is None
                     else (orders.iloc[:200], orders.iloc[200:]))
    drop_file(src, "market_orders", 0, first)
    (tmp_path / "src" / "customers.parquet").symlink_to(f"{sf0001}/customers.parquet")
    stream_orders.stream_hourly_orders_by_state(spark, str(src), work, watermark)
    drop_file(src, "market_orders", 1, second)
    result = stream_orders.stream_hourly_orders_by_state(spark, str(src), work, watermark)
    sql = """
    SELECT CAST(date_trunc('hour', strptime(o.order_purchase_timestamp,
             ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])) AS TIMESTAMP) AS window_start,
           c.customer_state, COUNT(*) AS orders_count
    FROM market_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1, 2"""
    assert_same_rows(rows_of_spark(result), rows_of_duck(duck(sf0001), sql), "hourly")


def test_incremental_ingest_takes_each_file_once(spark, sf0001, tmp_path):
    landing_dir, raw, ckpt = tmp_path / "landing", str(tmp_path / "raw"), str(tmp_path / "ckpt")
    tables = ["market_orders", "order_payments"]
    frames = {t: load(sf0001, t) for t in tables}
    for wave in range(3):
        for t in tables:
            part = frames[t].iloc[wave::3]
            if wave == 2:
                part = pd.concat([part, part.iloc[:3]])
            (landing_dir / t).mkdir(parents=True, exist_ok=True)
            part.to_csv(landing_dir / t / f"wave{wave}.csv", index=False)
        summary = ingest_new_files(spark, str(landing_dir), raw, ckpt, tables)
    got = {r.table_name: (r.row_count, r.file_count) for r in summary.collect()}
    for t in tables:
        assert got[t] == (len(frames[t]) + 3, 3)
        original = spark.createDataFrame(pd.concat([frames[t], frames[t].iloc[2::3].iloc[:3]]),
                                         RAW_SCHEMAS[t])
        assert_same_rows(rows_of_spark(read_ingested(spark, raw, t)),
                         rows_of_spark(original), t)
    again = ingest_new_files(spark, str(landing_dir), raw, ckpt, tables)
    assert {r.table_name: r.row_count for r in again.collect()} == {
        t: got[t][0] for t in tables}


def test_incremental_ingest_goes_by_header(spark, tmp_path):
    folder = tmp_path / "landing" / "sellers"
    folder.mkdir(parents=True)
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
    (folder / "a.csv").write_text(header + 's1,10,"alpha\nbeta",AA\n')
    (folder / "b.csv").write_text("\ufeffseller_state,seller_city,seller_id,seller_zip_code_prefix\nBB,gamma,s2,20\n")
    (folder / "header_only.csv").write_text(header)
    (folder / "empty.csv").write_text("")
    raw, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")

    def ingest():
        return ingest_new_files(spark, str(tmp_path / "landing"), raw, ckpt, ["sellers"]).collect()

    assert [tuple(r) for r in ingest()] == [("sellers", 2, 3)]
    rows = {tuple(r) for r in read_ingested(spark, raw, "sellers").collect()}
    assert rows == {("s1", 10, "alpha\nbeta", "AA"), ("s2", 20, "gamma", "BB")}

    (folder / "short.csv").write_text("seller_id,seller_city,seller_state\ns3,delta,CC\n")
    with pytest.raises(Exception, match="short.csv has columns"):
        ingest()
    assert read_ingested(spark, raw, "sellers").count() == 2


def test_snapshots_shorten_the_update_log(spark, tmp_path):
    out, schema = str(tmp_path / "updates"), T.StructType().add("k", "string").add("v", "long")
    write = batch_writer(out)

    def latest():
        return {tuple(r) for r in latest_versions(spark, out, ["k"], schema, snapshot_after=2).collect()}

    assert latest() == set()
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    assert latest() == {("a", 1), ("b", 1)}
    write(spark.createDataFrame([("a", 2)], schema), 1)
    assert latest() == {("a", 2), ("b", 1)}
    assert subfolders(spark, f"{out}-snapshots") == ["1"]
    # A batch that a snapshot covers is not read again.
    write(spark.createDataFrame([("b", 9)], schema), 0)
    write(spark.createDataFrame([("c", 3)], schema), 2)
    assert latest() == {("a", 2), ("b", 1), ("c", 3)}


def test_close_repeats_leave_before_the_shuffle(spark):
    rows = spark.range(5000).selectExpr("encode(cast(id % 3 as string), 'UTF-8') AS key", "id").coalesce(1)
    kept = stream_reviews.without_close_repeats(rows, "key").collect()
    assert sorted(r.id for r in kept) == [0, 1, 2]
