"""The job run log: append-only events partitioned by log date.

Each event carries a content id, so replaying the same events adds nothing:
only events whose id is not yet in the touched log dates are appended.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.identity import EVENT_CONTENT, content_id
from tillcast.operators.quality import enforce_constraints
from tillcast.schemas import RUN_LOG, RUN_STATUSES
from tillcast.sources.warehouse import append_partitioned, exists, only_touched

def run_log_rules():
    """Constraints of the run log, in reporting order."""
    return [
        ("not_null_dag_id", F.col("dag_id").isNull()),
        ("not_null_task_id", F.col("task_id").isNull()),
        ("not_null_execution_date", F.col("execution_date").isNull()),
        ("not_null_status", F.col("status").isNull()),
        ("status_allowed", ~F.col("status").isin(RUN_STATUSES)),
    ]


def validate_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected with the names of broken rules)."""
    return enforce_constraints(events, run_log_rules())


def append_events(spark: SparkSession, events: DataFrame, root: str) -> None:
    """Validate and append events; rejects go to ``<root>/rejected``.

    Replay-safe: an anti join on the content id against the log dates the
    batch touches skips events already logged.  Repeats of an event under a
    new log_id are distinct content only if their content differs, so the
    id includes the log_id for incoming events (the log is append-only).
    """
    accepted, rejected = validate_events(events)
    keyed = accepted.withColumn("event_id", content_id(["log_id"] + EVENT_CONTENT)) \
        .withColumn("log_date", F.to_date("log_timestamp"))
    log_path, rej_path = f"{root}/events", f"{root}/rejected"
    if exists(spark, log_path):
        seen = only_touched(spark.read.parquet(log_path), keyed, ["log_date"]).select("event_id")
        keyed = keyed.join(seen, "event_id", "left_anti")
    append_partitioned(keyed.dropDuplicates(["event_id"]), log_path, "log_date")
    rej = rejected.withColumn("event_id", content_id(["log_id"] + EVENT_CONTENT))
    if exists(spark, rej_path):
        rej = rej.join(spark.read.parquet(rej_path).select("event_id"), "event_id", "left_anti")
    rej.dropDuplicates(["event_id"]).write.mode("append").parquet(rej_path)


def append_job_event(spark: SparkSession, event: DataFrame, root: str) -> None:
    """Append an event produced by a running job (one small write)."""
    (event.withColumn("event_id", content_id(["log_id"] + EVENT_CONTENT))
     .withColumn("log_date", F.to_date("log_timestamp"))
     .coalesce(1).write.mode("append").partitionBy("log_date").parquet(f"{root}/events"))


def read_events(spark: SparkSession, root: str) -> DataFrame:
    if not exists(spark, f"{root}/events"):
        return spark.createDataFrame([], RUN_LOG)
    return spark.read.parquet(f"{root}/events").select(*RUN_LOG.fieldNames())


def job_events(spark: SparkSession, dag_id: str, task_id: str, status: str,
               rows_by_day: Mapping[dt.date, int | None], error: str | None = None) -> DataFrame:
    """One run event for each day that a job handled (as many rows as days)."""
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log_id = int(at.timestamp() * 1_000_000)
    return spark.createDataFrame(
        [(log_id + i, dag_id, task_id, dt.datetime.combine(day, dt.time()), status, rows, error, at)
         for i, (day, rows) in enumerate(rows_by_day.items())], RUN_LOG)
