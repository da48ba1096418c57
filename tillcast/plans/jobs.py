"""Scheduled jobs over a warehouse folder.

Layout under ``warehouse``:

    staging/weather_raw      readings, partitioned by reading_date
    staging/quarantine       documents that could not be staged
    archive/weather          JSON lines, year=/month=/day=/hour=
    ods/sales                cleaned lines, partitioned by sale_date
    ods/stores, ods/products dimensions, written as whole versions
    ods/weather_daily        city-days, partitioned by date
    ods/weather_day_parts    sums per load, day, city and condition, partitioned by date
    mart/daily_sales_weather store-days, partitioned by report_date
    audit/run_log            run events, partitioned by log_date
    audit/weather_loads      dates of each ingestion run; those rolled up are listed beside it
    audit/check_results      check verdicts, partitioned by check_day
    reports/daily            CSV per date, year=/month=/day=

Every write replaces exactly the partitions a run touches (or appends rows
not yet present), so a rerun leaves the same tables.  Only small verdicts and
counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import analytics as A
from tillcast.operators import mart as M
from tillcast.operators.upsert import upsert
from tillcast.operators import quality as Q
from tillcast.operators import sales as S
from tillcast.operators import weather as W
from tillcast.schemas import MART, ODS_SALES, WEATHER_DAILY, WEATHER_RAW
from tillcast.sources import reports as R
from tillcast.sources import run_log
from tillcast.sources import warehouse as WH
from tillcast.sources import weather_files as WF
from tillcast.session import cut_lineage, drop_scratch


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def weather_raw(self) -> str:
        return self.path("staging/weather_raw")

    @property
    def quarantine(self) -> str:
        return self.path("staging/quarantine")

    @property
    def archive(self) -> str:
        return self.path("archive/weather")

    @property
    def ods_sales(self) -> str:
        return self.path("ods/sales")

    @property
    def stores(self) -> str:
        return self.path("ods/stores")

    @property
    def products(self) -> str:
        return self.path("ods/products")

    @property
    def weather_daily(self) -> str:
        return self.path("ods/weather_daily")

    @property
    def weather_parts(self) -> str:
        return self.path("ods/weather_day_parts")

    @property
    def weather_loads(self) -> str:
        return self.path("audit/weather_loads")

    @property
    def weather_rolled(self) -> str:
        return self.path("audit/weather_loads_rolled_up")

    @property
    def mart(self) -> str:
        return self.path("mart/daily_sales_weather")

    @property
    def run_log(self) -> str:
        return self.path("audit/run_log")

    @property
    def check_results(self) -> str:
        return self.path("audit/check_results")

    @property
    def reports(self) -> str:
        return self.path("reports/daily")

    @property
    def progress(self) -> str:
        return self.path("audit/backfill_progress")


def observed_rows(obs: Observation) -> int:
    """Row count recorded by ``obs`` during a write.

    When the input turns out empty, adaptive execution replaces the plan by
    an empty relation and the observation records nothing: that is 0 rows.
    """
    try:
        return int(obs.get.get("n") or 0)
    except Py4JJavaError:
        return 0


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def log_run(spark: SparkSession, wh: Warehouse, dag: str, task: str, days, status: str,
            rows: Mapping[dt.date, int] | None = None, error: str | None = None) -> None:
    """Append one event of this job's own run for each day it handles."""
    rows_by_day = {day: (rows or {}).get(day, None if rows is None else 0) for day in _as_dates(days)}
    run_log.append_job_event(spark, run_log.job_events(spark, dag, task, status, rows_by_day, error), wh.run_log)


# ---------------------------------------------------------------- tables

def read_ods_sales(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return WH.read_or_empty(spark, wh.ods_sales, ODS_SALES)


def read_ods_days(spark: SparkSession, wh: Warehouse, days: Sequence[dt.date]) -> DataFrame:
    """ODS lines of the given sale days, read through partition pruning on
    ``sale_date`` (only those folders are listed and opened)."""
    if not WH.exists(spark, wh.ods_sales):
        return spark.createDataFrame([], ODS_SALES)
    df = spark.read.parquet(wh.ods_sales).where(F.col("sale_date").isin(list(days)))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in ODS_SALES.fields])


def read_readings(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return WH.read_or_empty(spark, wh.weather_raw, WEATHER_RAW)


def read_weather_daily(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return WH.read_or_empty(spark, wh.weather_daily, WEATHER_DAILY)


def read_mart(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return WH.read_or_empty(spark, wh.mart, MART)


def seed_table(df: DataFrame, path: str, partition_by: str, schema) -> None:
    """Load an existing table state (e.g. an earlier mart) into the warehouse."""
    WH.replace_partitions(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]),
                          path, partition_by)


# ---------------------------------------------------------------- weather

def merge_into_partitions(spark: SparkSession, new: DataFrame, path: str, schema, partition_by: str,
                          key: str) -> None:
    """Append rows whose ``key`` is not yet stored in the partitions they belong to.

    An anti join against the touched partitions only makes the append
    idempotent: a rerun adds
    nothing, and a rerun after a partly committed append adds the rest.
    """
    new = new.dropDuplicates([key])
    if WH.exists(spark, path):
        old = WH.only_touched(spark.read.parquet(path), new, [partition_by]).select(key, partition_by)
        new = new.join(old, [key, partition_by], "left_anti")
    WH.append_partitioned(new, path, partition_by)


def set_aside(spark: SparkSession, judged: DataFrame, key: str, path: str, now) -> None:
    """Append the rows that have a ``reason`` to a quarantine table, each ``key`` once."""
    rejected = (judged.where(F.col("reason").isNotNull())
                .withColumn("set_aside_at", F.lit(str(now)).cast("timestamp_ntz")))
    if WH.exists(spark, path):
        rejected = rejected.join(spark.read.parquet(path).select(key), key, "left_anti")
    rejected.write.mode("append").parquet(path)


def weather_ingestion_job(spark: SparkSession, payloads: DataFrame, wh: Warehouse,
                          now: dt.datetime | str | None = None) -> DataFrame:
    """Archive and stage each valid landed document once; set the rest aside.

    ``payloads`` has ``payload_id``, ``object_key`` and ``body``.  Returns the
    staging table.  Safe to rerun over the same or overlapping documents.
    """
    return stage_weather(spark, payloads, wh, now, archive=True)


def _unarchived(spark: SparkSession, readings: DataFrame, archive: str) -> DataFrame:
    """Readings whose document is not in the archive yet."""
    if not WH.exists(spark, archive):
        return readings
    lines = W.archive_rows(readings, keep=["ingestion_id"]).withColumn("line_id", F.sha2("value", 256))
    stored = WH.only_touched(WF.read_lines(spark, archive), lines, WF.ARCHIVE_PARTS)
    known = cut_lineage(lines.select("ingestion_id", "line_id")
                        .join(stored.select(F.sha2("value", 256).alias("line_id")), "line_id", "left_semi").select("ingestion_id"))
    return readings.join(known, "ingestion_id", "left_anti")


def stage_weather(spark: SparkSession, payloads: DataFrame, wh: Warehouse,
                  now: dt.datetime | str | None = None, archive: bool = True) -> DataFrame:
    """Stage valid documents (and archive them unless ``archive`` is false);
    set invalid ones aside in the quarantine table with their reason.

    Documents are made distinct by the hash of their text and clustered by
    hour in one scratch table, from which staging, archive and quarantine are
    written without another shuffle.  What the archive holds is not staged
    again, even after staging was purged.  Staging is written before the
    archive, so a run that stopped between both is completed by the next.

    The readings of a run share a ``load_id``.  It is logged with their dates
    before they are written, so the daily roll-up finds them all.
    """
    now = now or _now()
    judged = cut_lineage(W.distinct_documents(payloads, now).hint("rebalance", "reading_hour"))
    valid = judged.where("reason is null").select(*WEATHER_RAW.fieldNames(), "reading_date")
    new = _unarchived(spark, valid, wh.archive) if archive else valid
    unstaged = new
    if WH.exists(spark, wh.weather_raw):
        unstaged = WH.without_stored(new, WH.only_touched(spark.read.parquet(wh.weather_raw), new, ["reading_date"]), "ingestion_id")
    load_id = uuid.uuid4().hex
    dates = unstaged.select(F.lit(load_id).alias("load_id"), "reading_date").distinct()
    dates.coalesce(1).write.mode("append").parquet(wh.weather_loads)
    unstaged.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("reading_date").parquet(wh.weather_raw)
    if archive:
        WF.write_archive(spark, new, wh.archive, clustered=True)
    set_aside(spark, judged.select("payload_id", "object_key", "reason"), "payload_id", wh.quarantine, now)
    drop_scratch(spark, judged)
    return read_readings(spark, wh)


def purge_staged_readings(spark: SparkSession, wh: Warehouse, as_of, days: int = 30) -> DataFrame:
    """Drop readings before midnight of ``as_of - days`` from staging.

    That time is a midnight, so whole dates expire and their partitions are
    dropped; the files of other dates are not touched.  Purging twice gives
    the same table.
    """
    if WH.exists(spark, wh.weather_raw):
        WH.drop_partitions_before(spark, wh.weather_raw, "reading_date", _as_dates(as_of)[0] - dt.timedelta(days=days))
    return read_readings(spark, wh)


def _add_day_parts(spark: SparkSession, wh: Warehouse) -> tuple[list[str], DataFrame | None]:
    """Sum up the readings of all loads that the daily table lacks.

    Returns the loads and the dates they touch.  Only files of these loads are
    read: a file holds one load, which its statistics show.
    """
    if not WH.exists(spark, wh.weather_loads):
        return [], None
    loads = spark.read.parquet(wh.weather_loads)
    if WH.exists(spark, wh.weather_rolled):
        loads = loads.join(spark.read.parquet(wh.weather_rolled), "load_id", "left_anti")
    dates = cut_lineage(loads.distinct())
    new = [row.load_id for row in dates.select("load_id").distinct().collect()]
    if new:
        readings = WH.only_touched(spark.read.parquet(wh.weather_raw), dates, ["reading_date"]).where(F.col("load_id").isin(new))
        WH.append_partitioned(W.day_parts(readings), wh.weather_parts, "date")
    return new, dates.select(F.col("reading_date").alias("date")).distinct()


def weather_daily_rollup_job(spark: SparkSession, wh: Warehouse, aliases: DataFrame, as_of,
                             now: dt.datetime | str | None = None, days: int = 30) -> DataFrame:
    """Add readings staged since the last run to the daily table, keeping its
    precipitation, then purge expired readings.  Returns the daily table.

    Sums of each day are stored and outlive the purge, so a late reading is
    added to all earlier ones of its day without reading them again.  A load
    counts as done once the daily table is written; after a stop before that,
    its sums may be stored twice but count once.
    """
    ts = F.lit(str(now or _now())).cast("timestamp_ntz")
    loads, dates = _add_day_parts(spark, wh)
    if loads:
        parts = WH.only_touched(spark.read.parquet(wh.weather_parts), dates, ["date"])
        new = cut_lineage(W.daily_weather_from_parts(parts, aliases))
        target = WH.read_partitions(spark, wh.weather_daily, WEATHER_DAILY, "date", new)
        merged = upsert(target, new, ["date", "city_name"],
                        update_cols=["avg_temperature", "min_temperature", "max_temperature", "avg_humidity",
                                     "avg_pressure", "dominant_weather", "measurements_count"],
                        on_update={"etl_created_at": ts},
                        on_insert={"etl_created_at": ts, "total_precipitation": F.lit(0)},
                        check_unique=False)
        WH.rewrite_partitions_safely(merged, wh.weather_daily, "date")
        spark.createDataFrame([(load,) for load in loads], "load_id string").coalesce(1).write.mode("append").parquet(wh.weather_rolled)
        drop_scratch(spark, new)
    purge_staged_readings(spark, wh, as_of, days)
    return read_weather_daily(spark, wh)


# ---------------------------------------------------------------- sales

BLOCKING = ["negative_amounts", "null_store_ids", "future_transactions"]


@dataclass
class SalesRun:
    days: list[dt.date]
    ods_rows: int = 0
    mart_rows: int = 0
    failed: list[str] = field(default_factory=list)


def _as_dates(days) -> list[dt.date]:
    if isinstance(days, (str, dt.date)):
        days = [days]
    return sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})


def lines_of_days(lines: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Lines sold on ``days``.  A range on the sale time reaches the Parquet
    scan; when the table is partitioned by ``sale_date`` (staging is), that
    column is filtered too, so only those folders are read."""
    out = lines.where(S.sale_days_filter(days))
    if "sale_date" in lines.columns:
        out = out.where(F.col("sale_date").isin(list(days)))
    return out


def load_sale_days(spark: SparkSession, staged: DataFrame, wh: Warehouse, days, batch_id: str, now,
                   source: str = "sales_transform") -> tuple[dict[dt.date, int], list[str]]:
    """Clean the staged lines of ``days``, replace those days in the ODS table
    and store each day's verdicts of the blocking checks.

    Returns the lines written per day and the names of failed checks.
    """
    days = _as_dates(days)
    cleaned = S.clean_sales(lines_of_days(staged, days), source, batch_id, now) \
        .withColumn("sale_date", F.to_date("transaction_date"))
    WH.replace_partitions(cleaned, wh.ods_sales, "sale_date")
    written = read_ods_days(spark, wh, days)
    per_day = {r.day: r["count"] for r in written.groupBy(F.to_date("transaction_date").alias("day")).count().collect()}
    verdicts = cut_lineage(Q.run_checks_by_day(written, days, now))
    results = Q.check_results_rows(verdicts, "ods_sales", None, now, batch_id)
    results.write.mode("append").partitionBy("check_day").parquet(wh.check_results)
    failed = sorted(set(Q.failed_checks(verdicts, BLOCKING)), key=BLOCKING.index)
    drop_scratch(spark, verdicts)
    return per_day, failed


def sales_transform_job(spark: SparkSession, staged: DataFrame, stores: DataFrame, wh: Warehouse,
                        days, batch_id: str, now, source: str = "sales_transform",
                        block_on_failure: bool = True) -> SalesRun:
    """Nightly sales job for one or more sale days.

    Extract the days' staged lines, clean them and replace those days in the
    ODS table; run the blocking checks on the written rows and store the
    verdicts; if any failed, log FAILED and raise (the mart is not touched);
    else upsert the store-day totals into the mart and log SUCCESS.  A
    multi-day run equals the single-day runs one after another: every day gets
    its own verdicts and run events.  ``mart_rows`` counts the store-days
    updated or inserted, not the others that their date folders hold.
    """
    days = _as_dates(days)
    label = days[0] if len(days) == 1 else f"{days[0]}..{days[-1]}"
    run = SalesRun(days)
    log_run(spark, wh, "sales_transform", "transform", days, "STARTED")
    per_day, run.failed = load_sale_days(spark, staged, wh, days, batch_id, now, source)
    run.ods_rows = sum(per_day.values())
    if run.failed and block_on_failure:
        log_run(spark, wh, "sales_transform", "transform", days, "FAILED", per_day,
             f"checks failed for {label}: {', '.join(run.failed)}")
        raise Q.ChecksFailed(run.failed)
    written = read_ods_days(spark, wh, days)
    rows = cut_lineage(M.sales_totals_rows(written, stores))
    run.mart_rows = rows.count()
    target = WH.read_partitions(spark, wh.mart, MART, "report_date", rows)
    merged = M.refresh_sales_totals(target, rows, now)
    WH.rewrite_partitions_safely(merged, wh.mart, "report_date")
    drop_scratch(spark, rows)
    log_run(spark, wh, "sales_transform", "transform", days, "SUCCESS", per_day)
    return run


def sales_history_backfill(spark: SparkSession, staged: DataFrame, stores: DataFrame, wh: Warehouse,
                           start, end, now, days_per_run: int = 7, stop_after_runs: int | None = None
                           ) -> list[dt.date]:
    """Run the nightly job over [start, end] in ascending chunks of days.

    Finished days are recorded in a progress table after each run, so a
    restart resumes at the first unfinished day; checks report but do not
    stop the backfill.  ``stop_after_runs`` ends early (as a stop would).
    Returns the days finished by this call.
    """
    start, end = _as_dates(start)[0], _as_dates(end)[0]
    done: set[dt.date] = set()
    if WH.exists(spark, wh.progress):
        done = {r.day for r in spark.read.parquet(wh.progress).select("day").collect()}
    todo = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    todo = [d for d in todo if d not in done]
    finished: list[dt.date] = []
    for i in range(0, len(todo), days_per_run):
        if stop_after_runs is not None and i // days_per_run >= stop_after_runs:
            break
        chunk = todo[i:i + days_per_run]
        sales_transform_job(spark, staged, stores, wh, chunk, f"backfill_{chunk[0]:%Y%m%d}", now,
                            block_on_failure=False)
        spark.createDataFrame([(d,) for d in chunk], "day date").write.mode("append").parquet(wh.progress)
        finished.extend(chunk)
    return finished


def sales_weather_mart_job(spark: SparkSession, clean: DataFrame, stores: DataFrame, products: DataFrame,
                           weather_daily: DataFrame, wh: Warehouse, now, days=None) -> DataFrame:
    """Build mart rows for the given sale days (all when None) and upsert
    them, rewriting only the touched report dates.  Returns the mart."""
    lines = clean if days is None else lines_of_days(clean, _as_dates(days))
    rows = cut_lineage(M.build_mart_rows(lines, stores, products, weather_daily))
    target = WH.read_partitions(spark, wh.mart, MART, "report_date", rows)
    WH.rewrite_partitions_safely(M.upsert_mart(target, rows, now), wh.mart, "report_date")
    drop_scratch(spark, rows)
    return read_mart(spark, wh)


# ---------------------------------------------------------------- reports

@dataclass(frozen=True)
class ReportStatus:
    status: str
    location: str | None
    rows: int
    date: dt.date


def daily_report_job(spark: SparkSession, mart: DataFrame, day, wh: Warehouse) -> ReportStatus:
    """Export one date's report as CSV under year=/month=/day=, replacing it."""
    d = _as_dates(day)[0]
    report = A.daily_report(mart, d)
    obs = Observation("report_rows")
    R.export_reports(report.observe(obs, F.count(F.lit(1)).alias("n")), wh.reports)
    n = observed_rows(obs)
    if n == 0:
        return ReportStatus("no_data", None, 0, d)
    return ReportStatus("success", f"{wh.reports}/year={d:%Y}/month={d:%m}/day={d:%d}", n, d)


REPORT_SCHEMA = ("report_date date, city_name string, store_name string, total_sales decimal(14,2), "
                 "total_transactions int, avg_receipt decimal(10,2), avg_temperature_c decimal(5,2), "
                 "weather_condition string")


def read_report(spark: SparkSession, location: str) -> DataFrame:
    return (spark.read.schema(REPORT_SCHEMA).option("header", "true").option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(location))


def export_all_daily_reports(spark: SparkSession, mart: DataFrame, wh: Warehouse) -> DataFrame:
    """Export every date's report in one job; returns the manifest."""
    report = mart.select(*A.REPORT_COLUMNS)
    R.export_reports(report, wh.reports)
    return R.manifest(report, wh.reports)


def days_between(start, end) -> Iterable[dt.date]:
    s, e = _as_dates(start)[0], _as_dates(end)[0]
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def sales_staging_load_job(spark: SparkSession, csv_path: str, staging: str, now, batch_id: str
                           ) -> tuple[DataFrame, DataFrame]:
    """Load exported sales CSV files into the staging table.

    Files are read with the declared schema; lines that do not parse are set
    aside under ``<staging>_rejected`` with their file.  Parsed lines get the
    import columns and are appended partitioned by sale date.  Returns
    (staging table, rejected lines).
    """
    from tillcast.sources import sales_csv as CSV

    parsed, rejected = CSV.read_sales_csv(spark, csv_path)
    staged = CSV.to_staging(parsed, now, batch_id).withColumn("sale_date", F.to_date("transaction_date"))
    WH.append_partitioned(staged, staging, "sale_date")
    rejected.withColumn("_batch_id", F.lit(batch_id)).write.mode("append").parquet(staging + "_rejected")
    from tillcast.schemas import STAGING_SALES
    return (WH.read_or_empty(spark, staging, STAGING_SALES),
            spark.read.parquet(staging + "_rejected"))


def load_ods_batches(spark: SparkSession, batches: Sequence[DataFrame], wh: Warehouse) -> DataFrame:
    """Load cleaned batches in order; each replaces exactly the sale days it
    holds (an empty batch changes nothing).  Returns the ODS table."""
    for batch in batches:
        WH.replace_partitions(batch.withColumn("sale_date", F.to_date("transaction_date")), wh.ods_sales,
                              "sale_date")
    return read_ods_sales(spark, wh)


def weather_job(spark: SparkSession, payloads: DataFrame, wh: Warehouse, aliases: DataFrame, as_of,
                now: dt.datetime | str | None = None, days: int = 30) -> DataFrame:
    """Whole weather chain for one run: archive and stage the landed documents,
    add them to the daily table (keeping its precipitation), and purge readings
    past retention.  Returns the daily weather table.

    ``payloads`` is a table of documents, or ``landed_payloads`` of a folder.
    How documents are split over runs doesn't change the result, and a run
    without new ones changes nothing.
    """
    stage_weather(spark, payloads, wh, now, archive=True)
    return weather_daily_rollup_job(spark, wh, aliases, as_of, now, days)


def landed_payloads(spark: SparkSession, landing: str) -> DataFrame:
    """Landed files as documents; the path below ``landing`` is the document's id."""
    return WF.read_landed(spark, landing).withColumn("payload_id", F.col("object_key"))


def weather_coverage(spark: SparkSession, wh: Warehouse, aliases: DataFrame) -> DataFrame:
    """The daily weather table with the documents behind each city-day: how many
    are archived, and how many of them are still staged."""
    archived = WF.read_archive(spark, wh.archive).select(
        F.make_date(*(F.col(part).cast("int") for part in ("year", "month", "day"))).alias("date"), F.col("city").alias("city_name"),
        F.lit(1).alias("archived_documents"), F.lit(0).alias("staged_readings"))
    staged = read_readings(spark, wh).select(F.to_date("extraction_timestamp").alias("date"), "city_name",
                                             F.lit(0).alias("archived_documents"), F.lit(1).alias("staged_readings"))
    counts = (archived.unionByName(staged).groupBy("date", "city_name").agg(F.sum("archived_documents").alias("archived_documents"),
                                                                           F.sum("staged_readings").alias("staged_readings")))
    counts = W.normalize_city(counts, aliases).groupBy("date", "city_name").agg(
        *(F.sum(c).alias(c) for c in ("archived_documents", "staged_readings")))
    return (read_weather_daily(spark, wh).join(counts, ["date", "city_name"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("archived_documents", "staged_readings")}))


def backfill_weather_job(spark: SparkSession, wh: Warehouse, weather_daily: DataFrame, now) -> list[dt.date]:
    """Fill late or renamed weather into existing mart rows, inserting nothing.

    Only report dates with at least one mart row whose city has a weather
    row that day are read and rewritten; other dates are not touched.
    Returns the dates rewritten.  Rerunning gives the same rows.
    """
    if not WH.exists(spark, wh.mart):
        return []
    mart = read_mart(spark, wh)
    keys = weather_daily.select(F.col("date").alias("report_date"), "city_name").distinct()
    hit_dates = mart.select("report_date", "city_name").join(keys, ["report_date", "city_name"], "left_semi") \
        .select("report_date").distinct()
    days = sorted(r.report_date for r in hit_dates.collect())
    if not days:
        return []
    touched = WH.only_touched(mart, hit_dates, ["report_date"])
    WH.rewrite_partitions_safely(M.backfill_weather(touched, weather_daily, now), wh.mart, "report_date")
    return days
