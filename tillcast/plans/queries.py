"""Named queries: each takes ``(spark, folder)`` where ``folder`` holds the
source tables as ``<name>.parquet``, and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Jobs that write
use a fresh folder under the session's shared root (``spark.checkpoint.dir``)
and return what they wrote, read back.  Fixed run parameters (the day a
nightly run processes, the clock) are module constants so that results are
reproducible.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillcast.operators import dimensions as D
from tillcast.operators import identity as ID
from tillcast.operators import mart as M
from tillcast.operators import monitoring as MON
from tillcast.operators import quality as Q
from tillcast.operators import sales as S
from tillcast.operators import weather as W
from tillcast.plans import jobs as J
from tillcast.plans import upkeep as U
from tillcast.schemas import MART, STORES, PRODUCTS, SALES_EXPORT, WEATHER_DAILY
from tillcast.session import cut_lineage, read_table, run_folder
from tillcast.sources import run_log
from tillcast.sources import warehouse as WH

NIGHTLY_RUN_AT = dt.datetime(2024, 5, 1, 2, 0, 0)
SALE_DAY = dt.date(2024, 4, 15)
AS_OF = dt.date(2024, 4, 30)
MONITOR_NOW = dt.datetime(2024, 4, 30, 23, 0, 0)
SPAN = dt.date(2024, 1, 1), dt.date(2024, 4, 30)
LAST_RUN = dt.datetime(2024, 4, 30, 2, 0, 0)
SECOND_WEATHER_RUN = "2024-03-15 12:00:00"
SOURCE = "sales_transform"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _clean(spark: SparkSession, folder: str, batch_id: str = "ods_full") -> DataFrame:
    return S.clean_sales(_t(spark, folder, "receipt_lines"), SOURCE, batch_id, NIGHTLY_RUN_AT)


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged readings of every landed document, computed without writing."""
    return W.stage_readings(_t(spark, folder, "weather_payloads"), NIGHTLY_RUN_AT)


def _daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    return W.daily_weather(W.reading_arrivals(_t(spark, folder, "weather_payloads")), _t(spark, folder, "city_aliases"))


def _warehouse(spark: SparkSession, name: str) -> J.Warehouse:
    return J.Warehouse(run_folder(spark, name))


# ---------------------------------------------------------------- sales lines

def clean_sales(spark, folder):
    return _clean(spark, folder)


def scan_sales_day(spark, folder):
    return S.scan_sales_day(_t(spark, folder, "receipt_lines"), SALE_DAY)


def enrich_sales_lines(spark, folder):
    return S.enrich_sales_lines(_clean(spark, folder), _t(spark, folder, "shops"), _t(spark, folder, "goods"))


def daily_store_sales(spark, folder):
    return S.daily_store_sales(_clean(spark, folder), _t(spark, folder, "shops"))


def approx_daily_store_sales(spark, folder):
    return S.approx_daily_store_sales(_clean(spark, folder), _t(spark, folder, "shops"))


def category_sales(spark, folder):
    return S.category_sales(_clean(spark, folder), _t(spark, folder, "goods"))


def top_category(spark, folder):
    return S.top_category(S.category_sales(_clean(spark, folder), _t(spark, folder, "goods")))


def sales_summary(spark, folder):
    return S.sales_summary(_clean(spark, folder))


def store_totals(spark, folder):
    return S.store_totals(_clean(spark, folder))


def late_line_days(spark, folder):
    return S.late_line_days(_t(spark, folder, "receipt_lines"))


# ---------------------------------------------------------------- weather

def extract_weather_fields(spark, folder):
    return W.extract_weather_fields(_t(spark, folder, "weather_payloads"))


def normalize_city(spark, folder):
    return W.city_names(_t(spark, folder, "weather_payloads"), _t(spark, folder, "city_aliases"))


def weather_reading_quarantine(spark, folder):
    return W.quarantine(_t(spark, folder, "weather_payloads"))


def daily_weather(spark, folder):
    return _daily_weather(spark, folder)


def dominant_weather(spark, folder):
    return W.dominant_weather(_readings(spark, folder), _t(spark, folder, "city_aliases"))


def unmatched_weather_cities(spark, folder):
    return W.unmatched_weather_cities(_readings(spark, folder), _t(spark, folder, "city_aliases"),
                                      _t(spark, folder, "shops"))


def with_row_id(spark, folder):
    weather = _t(spark, folder, "weather_payloads").select(
        F.lit("weather").alias("source"), F.col("payload_id").alias("ref"),
        W.body_identity(F.col("body")).alias("row_id"))
    events = _t(spark, folder, "task_events").select(
        F.lit("event").alias("source"), F.col("log_id").cast("string").alias("ref"),
        ID.content_id(ID.EVENT_CONTENT).alias("row_id"))
    return weather.unionByName(events)


def weather_ingestion_job(spark, folder):
    wh = _warehouse(spark, "weather_ingestion_job")
    out = J.weather_ingestion_job(spark, _t(spark, folder, "weather_payloads"), wh, NIGHTLY_RUN_AT)
    return out.select(*W.READING_COLUMNS)


def purge_expired_readings(spark, folder):
    wh = _warehouse(spark, "purge_expired_readings")
    J.stage_weather(spark, _t(spark, folder, "weather_payloads"), wh, NIGHTLY_RUN_AT, archive=False)
    out = J.purge_staged_readings(spark, wh, AS_OF, 30)
    return out.select("raw_json", "city_name", "extraction_timestamp")


def weather_daily_rollup_job(spark, folder):
    wh = _warehouse(spark, "weather_daily_rollup_job")
    J.seed_table(_t(spark, folder, "weather_daily_prior"), wh.weather_daily, "date", WEATHER_DAILY)
    J.stage_weather(spark, _t(spark, folder, "weather_payloads"), wh, NIGHTLY_RUN_AT, archive=False)
    return J.weather_daily_rollup_job(spark, wh, _t(spark, folder, "city_aliases"), AS_OF, NIGHTLY_RUN_AT)


def weather_job(spark, folder):
    """The weather chain in two runs, split by landing time, with the documents behind each city-day."""
    wh = _warehouse(spark, "weather_job")
    J.seed_table(_t(spark, folder, "weather_daily_prior"), wh.weather_daily, "date", WEATHER_DAILY)
    payloads, aliases = _t(spark, folder, "weather_payloads"), _t(spark, folder, "city_aliases")
    first = F.col("landed_at") < F.lit(SECOND_WEATHER_RUN).cast("timestamp_ntz")
    for landed in (payloads.where(first), payloads.where(~first)):
        J.weather_job(spark, landed, wh, aliases, AS_OF, NIGHTLY_RUN_AT)
    return J.weather_coverage(spark, wh, aliases).drop("etl_created_at")


# ---------------------------------------------------------------- mart

def attach_weather(spark, folder):
    shops = _t(spark, folder, "shops")
    daily = S.daily_store_sales(_clean(spark, folder), shops) \
        .join(shops.select("store_id", "city_name"), "store_id", "inner")
    out = M.attach_weather(daily, _daily_weather(spark, folder))
    return out.select("report_date", "store_id", "city_name", "total_sales", *M.WEATHER_COLUMNS)


def sales_weather_mart(spark, folder):
    """The flagship mart rows, computed without writing."""
    return M.build_mart_rows(_clean(spark, folder), _t(spark, folder, "shops"), _t(spark, folder, "goods"),
                             _daily_weather(spark, folder))


def sales_weather_mart_job(spark, folder):
    wh = _warehouse(spark, "sales_weather_mart_job")
    out = J.sales_weather_mart_job(spark, _clean(spark, folder), _t(spark, folder, "shops"),
                                   _t(spark, folder, "goods"), _daily_weather(spark, folder), wh,
                                   NIGHTLY_RUN_AT)
    return out.drop("etl_created_at", "etl_updated_at")


def refresh_sales_totals(spark, folder):
    wh = _warehouse(spark, "refresh_sales_totals")
    J.seed_table(_t(spark, folder, "mart_snapshot"), wh.mart, "report_date", MART)
    day = S.clean_sales(S.scan_sales_day(_t(spark, folder, "receipt_lines"), SALE_DAY), SOURCE,
                        "ods_20240415", NIGHTLY_RUN_AT)
    shops = _t(spark, folder, "shops")
    rows = cut_lineage(M.sales_totals_rows(day, shops))
    target = WH.read_partitions(spark, wh.mart, MART, "report_date", rows)
    merged = M.refresh_sales_totals(target, rows, NIGHTLY_RUN_AT)
    WH.rewrite_partitions_safely(merged, wh.mart, "report_date")
    return J.read_mart(spark, wh)


def backfill_weather(spark, folder):
    """Seed a mart from the snapshot, fill in weather, read the mart back."""
    wh = _warehouse(spark, "backfill_weather")
    J.seed_table(_t(spark, folder, "mart_snapshot"), wh.mart, "report_date", MART)
    J.backfill_weather_job(spark, wh, _daily_weather(spark, folder), NIGHTLY_RUN_AT)
    out = J.read_mart(spark, wh)
    return out.select("report_date", "store_id", "city_name", "total_sales", *M.WEATHER_COLUMNS,
                      "etl_updated_at")


def mart_revenue_reconciliation(spark, folder):
    computed = S.daily_store_sales(_clean(spark, folder), _t(spark, folder, "shops"))
    return M.revenue_reconciliation(_t(spark, folder, "mart_snapshot"), computed)


# ---------------------------------------------------------------- analytics


def daily_report_job(spark, folder):
    wh = _warehouse(spark, "daily_report_job")
    status = J.daily_report_job(spark, _t(spark, folder, "mart_snapshot"), SALE_DAY, wh)
    if status.status == "no_data":
        return spark.createDataFrame([], J.REPORT_SCHEMA)
    return J.read_report(spark, status.location)


def export_all_daily_reports(spark, folder):
    wh = _warehouse(spark, "export_all_daily_reports")
    return J.export_all_daily_reports(spark, _t(spark, folder, "mart_snapshot"), wh)


# ---------------------------------------------------------------- quality

def find_orphans(spark, folder):
    return Q.find_orphans(_t(spark, folder, "receipt_lines"), _t(spark, folder, "shops"), _t(spark, folder, "goods"))


def expect_unique(spark, folder):
    return Q.expect_unique(_t(spark, folder, "receipt_lines"), ["transaction_id", "store_id", "product_id"])


STAGED_LINE_RULES = [
    Q.ColumnRule("transaction_id_not_null", "transaction_id"),
    Q.ColumnRule("store_id_not_null", "store_id"),
    Q.ColumnRule("quantity_range", "quantity", "range", 0, 1000),
    Q.ColumnRule("unit_price_min", "unit_price", "range", 0, None),
]


def expect_columns(spark, folder):
    return Q.expect_columns(_t(spark, folder, "receipt_lines"), STAGED_LINE_RULES)


def enforce_constraints(spark, folder):
    """Split staged lines; accepted rows go to the target, rejects to quarantine."""
    wh = _warehouse(spark, "enforce_constraints")
    lines = _t(spark, folder, "receipt_lines").select(*SALES_EXPORT.fieldNames())
    Q.load_with_constraints(lines, wh.path("accepted"), wh.path("quarantine"))
    return spark.read.parquet(wh.path("quarantine"))


def assert_metric(spark, folder):
    lines = _t(spark, folder, "receipt_lines")
    metrics = [
        Q.Metric("line_count", 1, "gte", value=F.count(F.lit(1))),
        Q.Metric("negative_quantity", 0, "EQ", 0.5, value=F.count_if(F.col("quantity") < 0)),
        Q.Metric("price_sum", (0, 1e12), "between", value=F.sum("unit_price")),
        Q.Metric("store_minus5_max_price", 0, "eq", value=F.max(F.when(F.col("store_id") == -5, F.col("unit_price")))),
    ]
    return Q.assert_metrics(spark, lines, metrics)


def run_checks(spark, folder):
    wh = _warehouse(spark, "run_checks")
    verdicts = Q.run_checks(_clean(spark, folder), NIGHTLY_RUN_AT)
    # Stored first; raising on failure is the job's decision (see plans.jobs).
    WH.replace_partitions(Q.check_results_rows(verdicts, "ods_sales", SALE_DAY, NIGHTLY_RUN_AT, "ods_full"),
                          wh.check_results, "check_day")
    return spark.read.parquet(wh.check_results).select(
        "check_name", F.col("actual_value").alias("actual"), "passed", "details")


def daily_quality_checks(spark, folder):
    wh = _warehouse(spark, "daily_quality_checks")
    verdicts = Q.daily_quality_checks(_t(spark, folder, "receipt_lines"), _t(spark, folder, "shops"),
                                      _t(spark, folder, "goods"), SALE_DAY, NIGHTLY_RUN_AT)
    (Q.check_results_rows(verdicts, "ods_sales", SALE_DAY, NIGHTLY_RUN_AT, "ods_20240415", "actual_value")
     .write.mode("append").partitionBy("check_day").parquet(wh.check_results))
    return spark.read.parquet(wh.check_results).select("check_name", "actual_value", "expected_value", "passed")


# ---------------------------------------------------------------- monitoring

def recent_failures(spark, folder):
    return MON.recent_failures(_t(spark, folder, "task_events"), MONITOR_NOW)


def slow_runs(spark, folder):
    return MON.slow_runs(_t(spark, folder, "task_events"), MONITOR_NOW)


def recent_check_failures(spark, folder):
    return MON.recent_check_failures(_t(spark, folder, "check_runs"), MONITOR_NOW)


def stale_ingestion(spark, folder):
    return MON.stale_ingestion(_t(spark, folder, "task_events"), MONITOR_NOW)


def run_event_log_append(spark, folder):
    wh = _warehouse(spark, "run_event_log_append")
    run_log.append_events(spark, _t(spark, folder, "task_events"), wh.run_log)
    return run_log.read_events(spark, wh.run_log)


# ---------------------------------------------------------------- dimensions

def store_dimension_sync(spark, folder):
    wh = _warehouse(spark, "store_dimension_sync")
    result, rejected = D.sync_dimension(_t(spark, folder, "shops"), _t(spark, folder, "shop_feed"),
                                        D.STORES_SPEC, NIGHTLY_RUN_AT, on_conflict="set_aside")
    rejected.write.mode("append").parquet(wh.path("rejected/stores"))
    WH.write_version(result, wh.path("ods/stores"))
    return WH.read_current(spark, wh.path("ods/stores"), STORES)


def product_dimension_sync(spark, folder):
    wh = _warehouse(spark, "product_dimension_sync")
    result, rejected = D.sync_dimension(_t(spark, folder, "goods"), _t(spark, folder, "goods_feed"),
                                        D.PRODUCTS_SPEC, NIGHTLY_RUN_AT, on_conflict="set_aside")
    rejected.write.mode("append").parquet(wh.path("rejected/products"))
    WH.write_version(result, wh.path("ods/products"))
    return WH.read_current(spark, wh.path("ods/products"), PRODUCTS)


# ---------------------------------------------------------------- nightly sales

def sales_transform_job(spark, folder):
    """One nightly run for the sale day; returns the ODS rows written for it.

    A failed blocking check stops the run after the verdicts are stored and
    before the mart is touched; the ODS day is still what was written.
    """
    wh = _warehouse(spark, "sales_transform_job")
    J.seed_table(_t(spark, folder, "mart_snapshot"), wh.mart, "report_date", MART)
    try:
        J.sales_transform_job(spark, _t(spark, folder, "receipt_lines"), _t(spark, folder, "shops"), wh,
                              SALE_DAY, "ods_20240415", NIGHTLY_RUN_AT, SOURCE)
    except Q.ChecksFailed:
        pass
    return J.read_ods_days(spark, wh, [SALE_DAY])


def load_stats(spark, folder):
    wh = _warehouse(spark, "load_stats")
    J.seed_table(_t(spark, folder, "mart_snapshot"), wh.mart, "report_date", MART)
    run = J.sales_transform_job(spark, _t(spark, folder, "receipt_lines"), _t(spark, folder, "shops"), wh,
                                SALE_DAY, "ods_20240415", NIGHTLY_RUN_AT, SOURCE, block_on_failure=False)
    return spark.createDataFrame([("ods_sales", run.ods_rows), ("daily_sales_weather", run.mart_rows)],
                                 "table_name string, rows_written bigint")


# ---------------------------------------------------------------- calendar

def sale_calendar(spark, folder):
    from tillcast.operators import calendar as C
    return C.sale_calendar(_t(spark, folder, "receipt_lines"), AS_OF)


def archive_paths(spark, folder):
    from tillcast.operators import calendar as C
    return C.archive_paths(_t(spark, folder, "weather_payloads"))


# ---------------------------------------------------------------- upkeep

def weather_late_days(spark, folder):
    return W.late_days(W.reading_arrivals(_t(spark, folder, "weather_payloads")))


def weather_gap_report(spark, folder):
    return W.missing_hours(W.reading_arrivals(_t(spark, folder, "weather_payloads")), _t(spark, folder, "city_aliases"),
                           _t(spark, folder, "shops"), *SPAN)


def dimension_sync_job(spark, folder):
    wh = _warehouse(spark, "dimension_sync_job")
    WH.write_version(_t(spark, folder, "shops"), wh.stores)
    WH.write_version(_t(spark, folder, "goods"), wh.products)
    return U.dimension_sync_job(spark, _t(spark, folder, "shop_feed"), _t(spark, folder, "goods_feed"), wh,
                                NIGHTLY_RUN_AT)


def daily_checks_job(spark, folder):
    wh = _warehouse(spark, "daily_checks_job")
    results = U.daily_checks_job(spark, _t(spark, folder, "receipt_lines"), _t(spark, folder, "shops"),
                                 _t(spark, folder, "goods"), wh, *SPAN, NIGHTLY_RUN_AT, "daily_checks_20240501")
    return results.select("check_day", "check_name", "table_name", "operator", "expected_value", "actual_value",
                          "passed", "checked_at")


def late_data_repair_job(spark, folder):
    wh = _warehouse(spark, "late_data_repair_job")
    J.seed_table(_t(spark, folder, "mart_snapshot"), wh.mart, "report_date", MART)
    tables = [_t(spark, folder, name) for name in ("receipt_lines", "weather_payloads", "shops", "goods", "city_aliases")]
    return U.late_data_repair_job(spark, *tables, wh, LAST_RUN, NIGHTLY_RUN_AT).drop("etl_created_at", "etl_updated_at")


def _filled_weather(spark, folder, name):
    """The daily weather table after a roll-up over its earlier state and the precipitation fill."""
    wh = _warehouse(spark, name)
    prior, aliases = _t(spark, folder, "weather_daily_prior"), _t(spark, folder, "city_aliases")
    J.seed_table(prior, wh.weather_daily, "date", WEATHER_DAILY)
    J.stage_weather(spark, _t(spark, folder, "weather_payloads"), wh, NIGHTLY_RUN_AT, archive=False)
    J.weather_daily_rollup_job(spark, wh, aliases, AS_OF, NIGHTLY_RUN_AT)
    return U.precipitation_fill_job(spark, _t(spark, folder, "forecast_payloads"), aliases, prior, wh, NIGHTLY_RUN_AT)


def precipitation_fill_job(spark, folder):
    return _filled_weather(spark, folder, "precipitation_fill_job").drop("etl_created_at")


def price_outlier_report(spark, folder):
    return S.price_outliers(_t(spark, folder, "receipt_lines"), _t(spark, folder, "goods"))


def product_pairs_report(spark, folder):
    return S.product_pairs(_t(spark, folder, "receipt_lines"), _t(spark, folder, "goods"))


def product_price_history_job(spark, folder):
    return U.product_price_history_job(spark, _clean(spark, folder), _t(spark, folder, "goods"), _t(spark, folder, "goods_feed"),
                                       _warehouse(spark, "product_price_history_job"))


def return_rate_report(spark, folder):
    return S.return_rates(_t(spark, folder, "receipt_lines"), _t(spark, folder, "goods"))


def store_period_reach(spark, folder):
    """Distinct receipts and products per month and quarter, from stored store-day summaries."""
    wh = _warehouse(spark, "store_period_reach")
    sketches = wh.path("ods/store_day_sketches")
    WH.replace_partitions(S.store_day_sketches(_clean(spark, folder), _t(spark, folder, "shops")), sketches, "sale_date")
    return S.period_reach(spark.read.parquet(sketches))


def monthly_sales_digest_job(spark, folder):
    return U.monthly_sales_digest_job(spark, _clean(spark, folder), _t(spark, folder, "shops"), _warehouse(spark, "monthly_sales_digest_job"))


def resent_line_cleanup_job(spark, folder):
    return U.resent_line_cleanup_job(spark, _t(spark, folder, "receipt_lines"),
                                     _warehouse(spark, "resent_line_cleanup_job"))


def weather_impact_export_job(spark, folder):
    return U.weather_impact_export_job(spark, _t(spark, folder, "mart_snapshot"), AS_OF,
                                       _warehouse(spark, "weather_impact_export_job"))


def warehouse_rebuild_job(spark, folder):
    names = ("receipt_lines", "shops", "shop_feed", "goods", "goods_feed", "weather_payloads", "forecast_payloads",
             "city_aliases", "weather_daily_prior")
    mart = U.warehouse_rebuild_job(spark, {name: _t(spark, folder, name) for name in names},
                                   _warehouse(spark, "warehouse_rebuild_job"), *SPAN, AS_OF, NIGHTLY_RUN_AT)
    return mart.drop("etl_created_at", "etl_updated_at")


def typed_metric_checks(spark, folder):
    """Metrics that are dates, texts or whole rows, some of them meant to fail."""
    mart, shops, goods = (_t(spark, folder, name) for name in ("mart_snapshot", "shops", "goods"))
    dates = F.min("report_date").alias("first"), F.max("report_date").alias("last")
    checks = [
        Q.Metric("last_report_date", (dt.date(2024, 4, 1), dt.date(2024, 4, 30)), "between", rows=mart.agg(dates[1])),
        Q.Metric("first_city", "B", "LT", rows=shops.agg(F.min("city_name"))),
        Q.Metric("report_range", (dt.date(2024, 1, 1), dt.date(2024, 4, 19)), "eq", rows=mart.agg(*dates)),
        Q.Metric("store_counts", (60, 99), "gte",
                 rows=shops.agg(F.count(F.lit(1)), F.count_distinct("city_name"))),
        Q.Metric("product_name_type", 100, "gt", rows=goods.agg(F.max("product_name"))),
        Q.Metric("unknown_store", "none", "eq", rows=shops.where(F.col("store_id") == -5).select("store_name")),
    ]
    return Q.assert_metrics(spark, None, checks).select("check_id", "operator", "passed")
