"""Calendar views: which report windows and archive folders a row falls in.

These pin the date semantics the reports rely on: day and month truncation,
day and month arithmetic relative to an as-of date, ISO week days, and the
zero-padded UTC hour folders of the weather archive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators import weather as W


def sale_calendar(lines: DataFrame, as_of: dt.date | str, impact_days: int = 90, read_months: int = 3,
                  shown_months: int = 2) -> DataFrame:
    """One row per sale day with its line count and the report windows
    (relative to ``as_of``) that include it, and the time of its nightly load."""
    as_of_c = F.lit(str(as_of)).cast("date")
    d = F.col("sale_date")
    daily = lines.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(F.count(F.lit(1)).alias("lines"))
    return daily.select(
        "sale_date", "lines",
        F.trunc(d, "month").alias("month_start"),
        (F.weekday(d) + 1).alias("iso_weekday"),
        F.datediff(as_of_c, d).alias("days_before_as_of"),
        (d >= F.date_sub(as_of_c, impact_days)).alias("in_impact_window"),
        (d >= F.trunc(F.add_months(as_of_c, -read_months), "month")).alias("in_ranking_read"),
        (d >= F.trunc(F.add_months(as_of_c, -shown_months), "month")).alias("in_ranking_shown"),
        (F.date_add(d, 1).cast("timestamp_ntz") + F.expr("INTERVAL 2 HOURS")).alias("nightly_load_at"),
    )


HOUR_FOLDER = r"year=\d{4}/month=\d{2}/day=\d{2}/hour=\d{2}"


def archive_paths(payloads: DataFrame) -> DataFrame:
    """Each valid document's UTC extraction hour, its archive folder, the
    hour folder it landed under, and whether the two agree."""
    valid = W.classify_payloads(payloads.select("payload_id", "object_key", "body")).where(F.col("reason").isNull())
    ts = F.col("extraction_timestamp")
    parts = valid.select("payload_id", "object_key", F.col("_extracted_at").alias("extraction_timestamp")).select(
        "payload_id", "extraction_timestamp",
        F.date_format(ts, "yyyy").alias("year"), F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"), F.date_format(ts, "HH").alias("hour"),
        F.nullif(F.regexp_extract("object_key", HOUR_FOLDER, 0), F.lit("")).alias("landed_folder"))
    folder = F.format_string("year=%s/month=%s/day=%s/hour=%s", "year", "month", "day", "hour")
    return (parts.withColumn("archive_folder", folder)
            .withColumn("same_hour", F.coalesce(F.col("archive_folder") == F.col("landed_folder"), F.lit(False)))
            .select("payload_id", "extraction_timestamp", "year", "month", "day", "hour", "archive_folder",
                    "landed_folder", "same_hour"))
