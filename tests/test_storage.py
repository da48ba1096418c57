"""How tables are stored: packed files, buckets, ranges, line breaks and mergeable counts."""

import datetime as dt
import os
import random
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import diff
from tillcast.operators import quality as Q
from tillcast.operators import sales as S
from tillcast.plans import jobs as J
from tillcast.schemas import MART, STORES
from tillcast.session import read_table
from tillcast.sources import compaction as C
from tillcast.sources import sales_csv as CSV
from tillcast.sources import warehouse as WH

NOW = dt.datetime(2024, 5, 1, 2)


def rows(df):
    return [tuple(r) for r in df.collect()]


def data_files(folder):
    return {os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.startswith("part-")}


def small_files(spark, path):
    """Two folders of several files each, and one of a single file."""
    for run in range(4):
        days = [1, 2] if run else [1, 2, 3]
        spark.createDataFrame([(f"{day}-{run}-{i}", "text\\n" * run, day) for day in days for i in range(5)],
                              "id string, text string, day int").coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    return C.PackedTable(path, ["day"], "id")


def test_packing_keeps_rows_and_leaves_single_files(spark, tmp_path):
    table = small_files(spark, f"{tmp_path}/t")
    before, single = rows(table.read(spark)), data_files(f"{tmp_path}/t/day=3")
    packed = C.pack_folders(spark, table)
    assert sorted((r.day, r.stored_rows, r.files_before, r.files_after) for r in packed.collect()) == [(1, 20, 4, 1), (2, 20, 4, 1)]
    assert not diff(rows(table.read(spark)), before)
    assert data_files(f"{tmp_path}/t/day=3") == single
    assert C.pack_folders(spark, table).isEmpty() and not diff(rows(table.read(spark)), before)


def test_stopped_packing_is_completed(spark, tmp_path, monkeypatch):
    """The run stops after it has deleted a folder; a row comes in before the next run."""
    table = small_files(spark, f"{tmp_path}/t")
    before, log = rows(table.read(spark)), C._log

    def stops(session, packed, copy_id, done):
        if done:
            raise RuntimeError("stopped")
        log(session, packed, copy_id, done)

    monkeypatch.setattr(C, "_log", stops)
    with pytest.raises(RuntimeError):
        C.pack_folders(spark, table)
    monkeypatch.undo()
    for path in data_files(f"{tmp_path}/t/day=2"):
        os.unlink(path)
    late = [("late", "", 2)]
    spark.createDataFrame(late, "id string, text string, day int").write.mode("append").partitionBy("day").parquet(table.path)
    C.pack_folders(spark, table)
    assert not diff(rows(table.read(spark)), before + late)


def test_bucketed_lines_are_not_shuffled_for_products(spark, data_dir, tmp_path):
    folder, table = os.path.join(data_dir, "sf0.001"), f"lines_{random.randrange(10**9)}"
    clean = S.clean_sales(read_table(spark, folder, "receipt_lines"), "s", "b", NOW).withColumn("sale_date", F.to_date("transaction_date"))
    goods = read_table(spark, folder, "goods")
    WH.save_bucketed(clean, table, "product_id", 8, "sale_date")
    day = clean.where("sale_date = DATE'2024-04-15'")
    WH.save_bucketed(day, table, "product_id", 8, "sale_date")
    stored = spark.table(table)
    assert not diff(rows(stored.select(clean.columns)), rows(clean))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = stored.where("product_id is not null").join(goods.select("product_id", "category"), "product_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" in plan
    spark.sql(f"DROP TABLE {table}")


def test_repeated_keys_with_nulls(spark):
    keys = [("a", 1), ("a", 1), ("a", None), ("a", None), ("a", None), (None, None), ("b", 1), ("", 2)]
    found = Q.expect_unique(spark.createDataFrame(keys, "receipt string, store int"), ["receipt", "store"])
    assert {tuple(r) for r in found.collect()} == {("a", 1, 2), ("a", None, 3)}


def test_merged_day_summaries_are_close_to_exact_counts(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    clean, shops = S.clean_sales(read_table(spark, folder, "receipt_lines"), "s", "b", NOW), read_table(spark, folder, "shops")
    S.store_day_sketches(clean, shops).write.parquet(f"{tmp_path}/sketches")
    found = {(r.store_id, r.period, r.period_start): (r.receipts, r.unique_products) for r in S.period_reach(spark.read.parquet(f"{tmp_path}/sketches")).collect()}
    known = clean.join(shops.select("store_id"), "store_id", "left_semi")
    exact = {(r.store_id, period, r.start): (r.a, r.b) for period in ("month", "quarter") for r in
             known.groupBy("store_id", F.trunc("transaction_date", period).alias("start")).agg(
                 F.count_distinct("transaction_id").alias("a"), F.count_distinct("product_id").alias("b")).collect()}
    assert found.keys() == exact.keys()
    for i in (0, 1):
        close = [abs(found[key][i] - exact[key][i]) <= 0.05 * exact[key][i] for key in exact]
        assert sum(close) >= 0.95 * len(close)


BREAKS = ["plain", "two\nlines", "\n", 'quoted "name",\r\nend', " spaces "]


def test_line_breaks_in_ids_and_names_survive(spark, tmp_path):
    """Made-up receipts and stores whose names hold line breaks."""
    lines = spark.createDataFrame([(text, 1, 2, 3, D("4.50"), dt.datetime(2024, 4, 15, 9)) for text in BREAKS],
                                  "transaction_id string, store_id int, product_id int, quantity int, unit_price decimal(10,2), transaction_date timestamp_ntz")
    CSV.write_sales_csv(lines, f"{tmp_path}/csv")
    parsed, rejected = CSV.read_sales_csv(spark, f"{tmp_path}/csv")
    assert not diff(rows(parsed.drop("_source_file")), rows(lines)) and not rejected.collect()
    day = dt.date(2024, 4, 15)
    mart = spark.createDataFrame([(day, 1, "A", i, text, D(1), 1, D(1), 1, "x", None, None, None, None, None, None, NOW, NOW)
                                  for i, text in enumerate(BREAKS)], MART)
    status = J.daily_report_job(spark, mart, day, J.Warehouse(f"{tmp_path}/wh"))
    assert sorted(r.store_name for r in J.read_report(spark, status.location).collect()) == sorted(BREAKS)


def test_monthly_digest_adds_up(spark):
    """Made-up receipts: one spans two stores, one line has no receipt id, one store is unknown."""
    lines = spark.createDataFrame([("r1", 1, D("10.00")), ("r1", 2, D("5.01")), (None, 1, D("1.00")), ("r2", 9, None), ("r3", None, D("2.00"))],
                                  "transaction_id string, store_id int, total_amount decimal(12,2)").withColumn("transaction_date", F.lit(NOW))
    stores = spark.createDataFrame([(i, "n", 1, "Velmora", None, None, True, NOW, NOW) for i in (1, 2)], STORES)
    found = {(r.level, r.city_name, r.store_id): (r.receipts, r.lines, r.revenue, r.mean_receipt) for r in S.monthly_digest(lines, stores).collect()}
    assert found["chain", None, None] == (3, 5, "18.01 ₽", "8.51 ₽")
    assert found["city", "Velmora", None] == (1, 3, "16.01 ₽", "15.01 ₽")
    assert found["store", "unknown", 9] == (1, 1, None, None) and found["store", "unknown", None] == (1, 1, "2.00 ₽", "2.00 ₽")
    assert len(found) == 7


def test_receipts_of_the_digest_meet_once_in_many_tasks(spark):
    lines = spark.createDataFrame([("r1", 1, NOW, D("2.00"))], "transaction_id string, store_id int, transaction_date timestamp_ntz, total_amount decimal(12,2)")
    stores = spark.createDataFrame([(1, "Velmora")], "store_id int, city_name string")
    plan = S.monthly_digest(lines, stores)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(transaction_id#\d+, {WH.writer_tasks(spark)}\), REPARTITION_BY_NUM", plan)


def test_appended_day_is_sorted_in_bounded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(WH, "SORTED_AT_ONCE", 100_000)
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    WH.append_partitioned(spark.range(0, 40_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(1).alias("day")), f"{tmp_path}/t", "day")
    assert len(data_files(f"{tmp_path}/t")) > 4 and spark.read.parquet(f"{tmp_path}/t").count() == 40_000
    assert spark.conf.get(setting) == before
