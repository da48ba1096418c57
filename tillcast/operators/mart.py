"""The daily store-weather mart: one row per store and sale day.

Shape of the flagship plan: aggregate the lines to store-days first (the only
step that grows with the data), then attach the top category (aggregated to
the same key, so the join reuses the hash partitioning on
(report_date, store_id)) and the city weather (cities x days rows, small
enough for Spark to broadcast).  Weather never meets individual lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators import sales as S
from tillcast.operators.upsert import upsert
from tillcast.schemas import MART

WEATHER_TO_MART = {
    "avg_temperature_c": "avg_temperature",
    "min_temperature_c": "min_temperature",
    "max_temperature_c": "max_temperature",
    "avg_humidity": "avg_humidity",
    "precipitation_mm": "total_precipitation",
    "weather_condition": "dominant_weather",
}
WEATHER_COLUMNS = list(WEATHER_TO_MART)
SALES_MEASURES = ["total_sales", "total_transactions", "avg_receipt", "unique_products_sold"]


def _ts(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def weather_for_mart(weather_daily: DataFrame) -> DataFrame:
    """Daily city weather renamed to the mart's columns, keyed by (report_date, city_name)."""
    return weather_daily.select(F.col("date").alias("report_date"), "city_name",
                                *[F.col(src).alias(dst) for dst, src in WEATHER_TO_MART.items()])


def attach_weather(daily: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """Left join on (date, city): the city's weather that day, or NULLs.

    (date, city_name) is unique in the daily weather table, so no store-day
    is repeated.
    """
    return daily.join(weather_for_mart(weather_daily), ["report_date", "city_name"], "left")


def attach_top_category(daily: DataFrame, top: DataFrame) -> DataFrame:
    """Left join on (date, store); 'undetermined' when no line had a known product."""
    return (daily.join(top, ["report_date", "store_id"], "left")
            .withColumn("top_category", F.coalesce(F.col("top_category"), F.lit("undetermined"))))


def build_mart_rows(clean: DataFrame, stores: DataFrame, products: DataFrame,
                    weather_daily: DataFrame) -> DataFrame:
    """Mart rows (without audit times) for every active store-day with sales."""
    active = S.active_stores(stores).select("store_id", "store_name", "city_id", "city_name")
    daily = S.daily_store_sales(clean, active)
    top = S.top_category(S.category_sales(clean.join(active.select("store_id"), "store_id", "left_semi"),
                                          products))
    rows = attach_top_category(daily, top).join(active, "store_id", "inner")
    rows = attach_weather(rows, weather_daily)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in MART.fields
                         if f.name not in ("etl_created_at", "etl_updated_at")])


def upsert_mart(target: DataFrame, rows: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Full mart upsert: measures, top category and weather change; names,
    city id and creation time stay."""
    return upsert(target, rows, ["report_date", "store_id"],
                  update_cols=SALES_MEASURES + ["top_category"] + WEATHER_COLUMNS,
                  on_update={"etl_updated_at": _ts(now)},
                  on_insert={"etl_created_at": _ts(now), "etl_updated_at": _ts(now)})


def sales_totals_rows(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales-only mart rows of every known store (active or not) with names."""
    dims = stores.select("store_id", "store_name", "city_id", "city_name")
    return S.daily_store_sales(clean, dims).join(dims, "store_id", "inner")


def refresh_sales_totals(target: DataFrame, totals: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Sales-only refresh by the stored rows of ``sales_totals_rows``: matched rows take only total_sales and
    total_transactions; new store-days come in with all four measures,
    category 'undetermined' and no weather."""
    rows = totals.withColumn("top_category", F.lit("undetermined"))
    return upsert(target, rows, ["report_date", "store_id"],
                  update_cols=["total_sales", "total_transactions"],
                  on_update={"etl_updated_at": _ts(now)},
                  on_insert={"etl_created_at": _ts(now), "etl_updated_at": _ts(now)})


def backfill_weather(mart: DataFrame, weather_daily: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Set weather on existing mart rows that have a matching city-day.

    Inserts nothing: a left join from the mart, then a per-column choice on
    the match flag (NULL weather values overwrite too).
    """
    w = weather_for_mart(weather_daily).withColumn("_hit", F.lit(True))
    w = w.select("report_date", "city_name", "_hit", *[F.col(c).alias(f"_w_{c}") for c in WEATHER_COLUMNS])
    joined = mart.join(w, ["report_date", "city_name"], "left")
    hit = F.col("_hit").isNotNull()
    changes = {c: F.when(hit, F.col(f"_w_{c}")).otherwise(F.col(c)) for c in WEATHER_COLUMNS}
    changes["etl_updated_at"] = F.when(hit, _ts(now)).otherwise(F.col("etl_updated_at"))
    return joined.withColumns(changes).select(*mart.columns)


def revenue_reconciliation(mart: DataFrame, computed: DataFrame) -> DataFrame:
    """Mart store-days whose revenue or receipt count differs from the lines,
    or that exist on one side only, over the mart's report dates."""
    dates = mart.select("report_date").distinct()
    m = mart.select("report_date", "store_id", F.col("total_sales").alias("mart_sales"),
                    F.col("total_transactions").alias("mart_transactions"), F.lit(True).alias("_m"))
    c = (computed.join(dates, "report_date", "left_semi")
         .select("report_date", "store_id", F.col("total_sales").alias("line_sales"),
                 F.col("total_transactions").alias("line_transactions"), F.lit(True).alias("_c")))
    j = m.join(c, ["report_date", "store_id"], "full_outer")
    differs = (F.col("_m").isNull() | F.col("_c").isNull()
               | ~F.col("mart_sales").eqNullSafe(F.col("line_sales"))
               | ~F.col("mart_transactions").eqNullSafe(F.col("line_transactions")))
    return j.where(differs).select(
        "report_date", "store_id", "mart_sales", "line_sales", "mart_transactions", "line_transactions",
        (F.col("mart_sales") - F.col("line_sales")).cast("decimal(15,2)").alias("sales_difference"))
