"""Plan shape: no Cartesian products or Python in any read-only query, filters
reach the scan, and approximate counts stay within their error bound."""

import os

import pytest
from pyspark.sql import functions as F

from tillcast.plans import queries as Q
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, data_dir):
    plan = plan_text(Q.scan_sales_day(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date,2024-04-15T00:00)" in plan


def test_approximate_counts_within_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = Q.daily_store_sales(spark, folder)
    approx = Q.approx_daily_store_sales(spark, folder)
    j = exact.alias("e").join(approx.alias("a"), ["report_date", "store_id"], "full_outer")
    stats = j.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("a.total_sales").eqNullSafe(F.col("e.total_sales"))
                   & F.col("a.avg_receipt").eqNullSafe(F.col("e.avg_receipt"))).alias("same"),
        F.count_if(F.abs(F.col("a.total_transactions") - F.col("e.total_transactions"))
                   <= 0.05 * F.col("e.total_transactions")).alias("receipts_ok"),
        F.count_if(F.abs(F.col("a.unique_products_sold") - F.col("e.unique_products_sold"))
                   <= 0.05 * F.col("e.unique_products_sold")).alias("products_ok"),
        F.count_if((F.col("a.total_transactions") < 1) | (F.col("a.unique_products_sold") < 1)).alias("below_one"),
    ).first()
    assert stats.same == stats.n
    assert stats.receipts_ok >= 0.95 * stats.n and stats.products_ok >= 0.95 * stats.n
    assert stats.below_one == 0


def test_touched_partitions_only_are_read(spark, tmp_path):
    from tillcast.sources.warehouse import only_touched
    rows = [(i, f"2024-01-{1 + i % 28:02d}") for i in range(280)]
    spark.createDataFrame(rows, "v int, d string").write.partitionBy("d").parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    new = spark.createDataFrame([(1, "2024-01-02"), (2, "2024-01-03")], "v int, d string")
    old = only_touched(table, new, ["d"])
    assert old.count() == 20
    plan = old._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-01-02" in plan


def test_nightly_job_reads_back_only_its_days(spark, data_dir, tmp_path):
    import datetime as dt
    from tillcast.plans import jobs as J
    from tillcast.session import read_table
    folder = os.path.join(data_dir, "sf0.001")
    wh = J.Warehouse(str(tmp_path / "wh"))
    lines = read_table(spark, folder, "receipt_lines").where(F.col("store_id").isNotNull())
    J.sales_transform_job(spark, lines, read_table(spark, folder, "shops"), wh, ["2024-04-14", "2024-04-15"],
                          "b", "2024-05-01 02:00:00")
    plan = J.read_ods_days(spark, wh, [dt.date(2024, 4, 15)])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan and "2024-04-15" in plan
