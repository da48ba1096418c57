"""Jobs that keep a warehouse whole: dimension sync, daily checks, repairs after
late data, precipitation, clean-up of resent lines and full rebuilds.

They work on the tables laid out in ``tillcast.plans.jobs``.  Running one again
with the same input leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions import labels as L
from tillcast.operators import analytics as A
from tillcast.operators import dimensions as D
from tillcast.operators import forecasts as FC
from tillcast.operators import quality as Q
from tillcast.operators import sales as S
from tillcast.operators import weather as W
from tillcast.plans import jobs as J
from tillcast.schemas import CHECK_RESULTS, PRODUCTS, STORES, WEATHER_DAILY
from tillcast.session import cut_lineage, drop_scratch
from tillcast.sources import reports as R
from tillcast.sources import warehouse as WH
from tillcast.sources import weather_files as WF
from tillcast.sources.compaction import PackedTable, pack_folders

# So many hashes of repeated lines are sent to every executor; of more, the lines are shuffled to them.
HASHES_SENT = 4_000_000


def dimension_sync_job(spark: SparkSession, store_feed: DataFrame, product_feed: DataFrame, wh: J.Warehouse,
                       now: dt.datetime) -> DataFrame:
    """Apply both change feeds to the stored dimensions.

    Each dimension is replaced as a whole, and its rejected changes are kept
    with their reason under ``<dimension>_rejected``.  Returns what became of
    every distinct change.
    """
    J.log_run(spark, wh, "dimension_sync", "sync", now.date(), "STARTED")
    outcomes = []
    try:
        for name, path, feed, schema, spec in (("stores", wh.stores, store_feed, STORES, D.STORES_SPEC),
                                               ("products", wh.products, product_feed, PRODUCTS, D.PRODUCTS_SPEC)):
            judged = cut_lineage(D.judge_changes(feed, spec))
            WH.write_version(D.apply_changes(WH.read_current(spark, path, schema), judged, spec, now), path)
            WH.write_version(judged.where(F.col("reject_reason").isNotNull()), f"{path}_rejected")
            reason = F.col("reject_reason")
            outcomes.append(judged.select(
                F.lit(name).alias("dimension"), F.col(spec.key).alias("entity_id"), "changed_at",
                F.when(reason.isNull(), "applied").otherwise("rejected").alias("outcome"), reason.alias("reason")))
    except Exception as error:
        J.log_run(spark, wh, "dimension_sync", "sync", now.date(), "FAILED", error=str(error))
        raise
    J.log_run(spark, wh, "dimension_sync", "sync", now.date(), "SUCCESS")
    return outcomes[0].unionByName(outcomes[1])


def daily_checks_job(spark: SparkSession, staged: DataFrame, stores: DataFrame, products: DataFrame,
                     wh: J.Warehouse, start, end, now, batch_id: str) -> DataFrame:
    """Store the eight daily checks of every day from ``start`` to ``end``
    beside the nightly job's verdicts, and return the results of this batch."""
    verdicts = Q.daily_quality_checks_by_day(staged, stores, products, J.days_between(start, end), now)
    results = cut_lineage(Q.check_results_rows(verdicts, "ods_sales", None, now, batch_id, "actual_value"))
    J.merge_into_partitions(spark, results, wh.check_results, CHECK_RESULTS, "check_day", "result_id")
    drop_scratch(spark, results)
    return spark.read.parquet(wh.check_results).where(F.col("batch_id") == batch_id)


def late_data_repair_job(spark: SparkSession, staged: DataFrame, payloads: DataFrame, stores: DataFrame,
                         products: DataFrame, aliases: DataFrame, wh: J.Warehouse, last_run, now) -> DataFrame:
    """Rebuild the days touched by lines or weather that came in after ``last_run``.

    Only those days are replaced in the ODS table and rewritten in the mart.
    Returns the mart.
    """
    since = F.lit(str(last_run)).cast("timestamp_ntz")
    arrivals = cut_lineage(W.reading_arrivals(payloads))
    late_sales = staged.where(F.col("_imported_at") > since).select(F.to_date("transaction_date").alias("sale_date"))
    late_weather = arrivals.where(F.col("arrived_at") > since).select(
        F.to_date("extraction_timestamp").alias("sale_date"))
    days = cut_lineage(late_sales.union(late_weather).distinct())
    clean = S.clean_sales(staged, "late_data_repair", f"repair_{now:%Y%m%d}", now) \
        .withColumn("sale_date", F.to_date("transaction_date")).join(days, "sale_date", "left_semi")
    WH.replace_partitions(clean, wh.ods_sales, "sale_date")
    sales = WH.only_touched(spark.read.parquet(wh.ods_sales), days, ["sale_date"])
    weather = W.daily_weather(arrivals, aliases).join(days, F.col("date") == F.col("sale_date"), "left_semi")
    mart = J.sales_weather_mart_job(spark, sales, stores, products, weather, wh, now)
    for scratch in (days, arrivals):
        drop_scratch(spark, scratch)
    return mart


def precipitation_fill_job(spark: SparkSession, forecasts: DataFrame, aliases: DataFrame, measured: DataFrame,
                           wh: J.Warehouse, now) -> DataFrame:
    """Fill forecast precipitation into the daily weather table, except for the
    city-days of ``measured``, whose precipitation another source gave.

    Unusable documents are set aside with their reason.  Returns the table.
    """
    judged = FC.classify_forecasts(forecasts).select("forecast_id", "reason")
    J.set_aside(spark, judged, "forecast_id", wh.path("staging/forecast_quarantine"), now)
    precipitation = FC.daily_precipitation(FC.forecast_slots(forecasts, aliases))
    filled = FC.fill_precipitation(J.read_weather_daily(spark, wh), measured, precipitation)
    WH.rewrite_partitions_safely(filled, wh.weather_daily, "date")
    return J.read_weather_daily(spark, wh)


def resent_line_cleanup_job(spark: SparkSession, staged: DataFrame, wh: J.Warehouse) -> DataFrame:
    """Write every staged line once and keep the removed copies apart, with the
    batch and file of each.  Returns the cleaned lines.

    Repeated lines are searched by hash first.  Only lines whose hash comes
    more than once are compared with each other and shuffled with their source.
    """
    hashed = staged.withColumn("line_hash", S.line_hash())
    hashes = cut_lineage(hashed.groupBy("line_hash").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("line_hash"))
    repeated = F.broadcast(hashes) if hashes.count() <= HASHES_SENT else hashes
    copies = cut_lineage(S.line_copies(hashed.join(repeated, "line_hash", "left_semi")))
    lines = cut_lineage(S.one_line_each(copies))
    once = S.lines_held_once(hashed.join(repeated, "line_hash", "left_anti"))
    cleaned, removed = wh.path("staging/sales_once"), wh.path("staging/sales_removed_copies")
    for rows, path in ((once.unionByName(lines.drop("kept_from")), cleaned), (S.removed_copies(copies, lines), removed)):
        WH.replace_partitions(rows.withColumn("sale_date", F.to_date("transaction_date")), path, "sale_date")
    for scratch in (lines, copies, hashes):
        drop_scratch(spark, scratch)
    return spark.read.parquet(cleaned).drop("sale_date")


def archive_reconciliation(spark: SparkSession, wh: J.Warehouse) -> DataFrame:
    """Days on which the stored weather archive and the staging table differ."""
    return W.archive_differences(J.read_readings(spark, wh), WF.read_lines(spark, wh.archive))


def product_price_history_job(spark: SparkSession, clean: DataFrame, products: DataFrame, feed: DataFrame, wh: J.Warehouse) -> DataFrame:
    """Store every product's price periods with their sales, and the rejected changes with their reason."""
    judged = cut_lineage(D.judge_changes(feed, D.PRODUCTS_SPEC))
    WH.write_version(judged.where("reject_reason is not null"), wh.path("ods/price_changes_rejected"))
    periods = S.price_history(products, judged.where("reject_reason is null"))
    history, path = S.sales_by_price(clean, periods), wh.path("ods/price_history")
    WH.write_version(history, path)
    drop_scratch(spark, judged)
    return WH.read_current(spark, path, history.schema)


def monthly_sales_digest_job(spark: SparkSession, clean: DataFrame, stores: DataFrame, wh: J.Warehouse) -> DataFrame:
    """Write the monthly digest as one CSV file per month, replacing earlier ones, and read it back."""
    path, digest = wh.path("reports/monthly_digest"), S.monthly_digest(clean, stores)
    options = {"header": "true", "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    (digest.withColumn("digest_month", F.date_format("month", "yyyy-MM")).repartition(WH.writer_tasks(spark), "digest_month")
     .sortWithinPartitions("digest_month", "level", "city_name", "store_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options).partitionBy("digest_month").csv(path))
    return spark.read.schema(digest.schema).options(**options).csv(path).select(*digest.columns)


def storage_compaction_job(spark: SparkSession, wh: J.Warehouse) -> DataFrame:
    """Pack the small files that hourly runs leave in the weather archive and the run log.

    Returns one row per packed folder: the dataset, the start of the folder's
    hour or date, its rows, and its files before and after.  A second run finds
    nothing to pack.
    """
    archive = PackedTable(wh.archive, WF.ARCHIVE_PARTS, "value", "text", WF.ARCHIVE_READ_SCHEMA)
    run_log = PackedTable(f"{wh.run_log}/events", ["log_date"], "event_id")
    hour = F.make_timestamp_ntz(*(F.col(part).cast("int") for part in WF.ARCHIVE_PARTS), F.lit(0), F.lit(0))
    packed = []
    for name, table, start in (("weather_archive", archive, hour), ("run_log", run_log, F.col("log_date").cast("timestamp_ntz"))):
        packed.append(pack_folders(spark, table).select(F.lit(name).alias("dataset"), start.alias("folder_start"), "stored_rows",
                                                        "files_before", "files_after"))
    return packed[0].unionByName(packed[1])


def weather_impact_export_job(spark: SparkSession, mart: DataFrame, as_of: dt.date, wh: J.Warehouse,
                              texts: Mapping[str, str] = L.REPORT_TEXTS) -> DataFrame:
    """Export the weather impact report of ``as_of`` with display text in place
    of its codes, and read it back in its order.

    A code that ``texts`` lacks stays as it is.
    """
    report = A.weather_impact_report(mart, as_of)
    schema = report.schema
    report = report.replace(dict(texts), subset=["correlation_strength", "recommendation"])
    return R.export_ordered(report, schema, wh.path("reports/weather_impact"), as_of)


def warehouse_rebuild_job(spark: SparkSession, sources: Mapping[str, DataFrame], wh: J.Warehouse, start, end,
                          as_of, now: dt.datetime) -> DataFrame:
    """Build a whole warehouse from raw data and return its mart.

    ``wh`` names an empty folder, so the warehouse in use is never half-built:
    readers move to the new one when this returns.  ``sources`` holds the raw
    tables by name.
    """
    if WH.exists(spark, wh.root):
        raise ValueError(f"{wh.root} is not empty: rebuild into a new folder")
    WH.write_version(sources["shops"], wh.stores)
    WH.write_version(sources["goods"], wh.products)
    dimension_sync_job(spark, sources["shop_feed"], sources["goods_feed"], wh, now)
    J.load_sale_days(spark, sources["receipt_lines"], wh, J.days_between(start, end), f"rebuild_{now:%Y%m%d}", now)
    J.seed_table(sources["weather_daily_prior"], wh.weather_daily, "date", WEATHER_DAILY)
    J.stage_weather(spark, sources["weather_payloads"], wh, now, archive=False)
    J.weather_daily_rollup_job(spark, wh, sources["city_aliases"], as_of, now)
    weather = precipitation_fill_job(spark, sources["forecast_payloads"], sources["city_aliases"],
                                     sources["weather_daily_prior"], wh, now)
    mart = J.sales_weather_mart_job(spark, J.read_ods_sales(spark, wh), WH.read_current(spark, wh.stores, STORES),
                                    WH.read_current(spark, wh.products, PRODUCTS), weather, wh, now)
    J.export_all_daily_reports(spark, mart, wh)
    return mart
