"""Pipeline alerts as queries over the run log and the stored check results.

Each is a filter on a time window followed by a small aggregate; ``now`` is
passed in, never read from the clock, so the same inputs give the same alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_STATUSES = ["SUCCESS", "FAILED", "WARNING"]


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def _window(column: str, now, seconds: int) -> Column:
    end = _ts(now)
    start = end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(seconds)))
    return (F.col(column) >= start) & (F.col(column) <= end)


def recent_failures(log: DataFrame, now, minutes: int = 5) -> DataFrame:
    """Jobs (critical) and tasks (warning) with a FAILED event in the window."""
    failed = log.where((F.col("status") == "FAILED") & _window("log_timestamp", now, minutes * 60))
    per_task = failed.groupBy("dag_id", "task_id").agg(F.count(F.lit(1)).alias("failures"))
    per_job = (per_task.groupBy("dag_id").agg(F.sum("failures").alias("failures"))
               .select(F.lit("critical").alias("level"), "dag_id",
                       F.lit(None).cast("string").alias("task_id"), "failures"))
    return per_job.unionByName(per_task.select(F.lit("warning").alias("level"), "dag_id", "task_id",
                                               "failures"))


def slow_runs(log: DataFrame, now, seconds: int = 3600) -> DataFrame:
    """Runs (job, execution date) lasting longer than ``seconds``; a run with
    no end event is open and measured up to ``now``."""
    seen = log.where(F.col("log_timestamp") <= _ts(now))
    runs = (seen.groupBy("dag_id", "execution_date")
            .agg(F.min("log_timestamp").alias("started_at"),
                 F.max(F.when(F.col("status").isin(END_STATUSES), F.col("log_timestamp"))).alias("_end")))
    is_open = F.col("_end").isNull()
    ended = F.coalesce(F.col("_end"), _ts(now))
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    return (runs.withColumn("ended_at", ended).withColumn("is_open", is_open)
            .withColumn("_us", micros)
            .where(F.col("_us") > F.lit(seconds * 1_000_000))
            .select("dag_id", "execution_date", "started_at", "ended_at",
                    F.floor(F.col("_us") / F.lit(1_000_000)).cast("bigint").alias("duration_seconds"),
                    "is_open"))


def recent_check_failures(results: DataFrame, now, minutes: int = 10) -> DataFrame:
    """Checks with a failed result (``passed`` false, not NULL) in the window."""
    failed = results.where((F.col("passed") == F.lit(False)) & _window("checked_at", now, minutes * 60))
    return failed.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"),
                                            F.max("checked_at").alias("last_failed_at"))


def stale_ingestion(log: DataFrame, now, hours: int = 24) -> DataFrame:
    """Jobs that loaded no rows in the window, silent jobs included.

    A conditional sum per job keeps jobs with no matching event in the
    result with 0 rows loaded.
    """
    success = F.col("status") == "SUCCESS"
    in_window = success & _window("log_timestamp", now, hours * 3600)
    per_job = log.groupBy("dag_id").agg(
        F.coalesce(F.sum(F.when(in_window, F.col("rows_affected"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.max(F.when(success & (F.col("log_timestamp") <= _ts(now)), F.col("log_timestamp")))
        .alias("last_success_at"))
    return per_job.where(F.col("rows_loaded") == 0)
