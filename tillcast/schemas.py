"""Schemas of the warehouse tables, their keys, defaults and constraints.

Every table is written with an explicit schema.  Timestamps carry no zone
(``timestamp_ntz``) and hold UTC wall-clock times.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
           "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
           "double": T.DoubleType()}


def _ddl(text: str) -> T.StructType:
    """``"a int, b decimal(10,2)"`` -> StructType (nullable), without a session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", text.strip()):
        name, typ = part.strip().split(None, 1)
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", typ.strip())
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[typ.strip()]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)

STAGING_SALES = _ddl(
    "transaction_id string, store_id int, product_id int, quantity int, "
    "unit_price decimal(10,2), transaction_date timestamp_ntz, "
    "_imported_at timestamp_ntz, _source_file string, _batch_id string"
)

SALES_BUSINESS_COLUMNS = [
    "transaction_id", "store_id", "product_id", "quantity", "unit_price", "transaction_date",
]

SALES_EXPORT = _ddl(
    "transaction_id string, store_id int, product_id int, quantity int, "
    "unit_price decimal(10,2), transaction_date timestamp_ntz"
)

ODS_SALES = _ddl(
    "transaction_id string, store_id int, product_id int, quantity int, "
    "unit_price decimal(10,2), total_amount decimal(12,2), transaction_date timestamp_ntz, "
    "etl_created_at timestamp_ntz, etl_source string, etl_batch_id string"
)

STORES = _ddl(
    "store_id int, store_name string, city_id int, city_name string, store_type string, "
    "opening_date date, is_active boolean, etl_created_at timestamp_ntz, "
    "etl_updated_at timestamp_ntz"
)

PRODUCTS = _ddl(
    "product_id int, product_name string, category string, subcategory string, "
    "base_price decimal(10,2), is_active boolean, etl_created_at timestamp_ntz, "
    "etl_updated_at timestamp_ntz"
)

WEATHER_RAW = _ddl(
    "ingestion_id string, city_name string, raw_json string, "
    "extracted_temperature decimal(5,2), extracted_humidity int, extracted_pressure int, "
    "weather_main string, weather_description string, wind_speed decimal(5,2), "
    "extraction_timestamp timestamp_ntz, ingested_at timestamp_ntz"
)

WEATHER_DAILY = _ddl(
    "date date, city_name string, avg_temperature decimal(5,2), min_temperature decimal(5,2), "
    "max_temperature decimal(5,2), avg_humidity int, avg_pressure int, "
    "total_precipitation decimal(6,2), dominant_weather string, measurements_count int, "
    "etl_created_at timestamp_ntz"
)

MART = _ddl(
    "report_date date, city_id int, city_name string, store_id int, store_name string, "
    "total_sales decimal(14,2), total_transactions int, avg_receipt decimal(10,2), "
    "unique_products_sold int, top_category string, avg_temperature_c decimal(5,2), "
    "min_temperature_c decimal(5,2), max_temperature_c decimal(5,2), avg_humidity int, "
    "precipitation_mm decimal(6,2), weather_condition string, etl_created_at timestamp_ntz, "
    "etl_updated_at timestamp_ntz"
)

RUN_LOG = _ddl(
    "log_id bigint, dag_id string, task_id string, execution_date timestamp_ntz, "
    "status string, rows_affected int, error_message string, log_timestamp timestamp_ntz"
)

CHECK_RESULTS = _ddl(
    "result_id bigint, check_name string, table_name string, check_day date, operator string, "
    "expected_value bigint, actual_value bigint, passed boolean, details string, "
    "checked_at timestamp_ntz, batch_id string"
)

# Allowed values of constrained text columns.
STORE_TYPES = ["supermarket", "hypermarket", "convenience", "discount"]
RUN_STATUSES = ["STARTED", "SUCCESS", "FAILED", "WARNING"]

# Defaults a table fills in when a load leaves the column out.
# "now" stands for the load time passed by the caller.
DEFAULTS = {
    "stores": {"is_active": True, "etl_created_at": "now", "etl_updated_at": "now"},
    "products": {"is_active": True, "etl_created_at": "now", "etl_updated_at": "now"},
    "ods_sales": {"etl_created_at": "now"},
    "weather_daily": {"total_precipitation": 0, "etl_created_at": "now"},
    "mart": {"etl_created_at": "now", "etl_updated_at": "now"},
    "weather_raw": {"ingested_at": "now"},
}

TABLE_SCHEMAS = {
    "stores": STORES,
    "products": PRODUCTS,
    "ods_sales": ODS_SALES,
    "weather_daily": WEATHER_DAILY,
    "mart": MART,
    "weather_raw": WEATHER_RAW,
    "staging_sales": STAGING_SALES,
    "run_log": RUN_LOG,
}


def conform(df, table: str, now):
    """Cast ``df`` to a table's schema, in its column order.

    Columns the input lacks get the table's default (load time ``now``,
    ``is_active`` true, precipitation 0) or NULL; explicit NULLs in the input
    are kept.
    """
    from pyspark.sql import functions as F

    schema = TABLE_SCHEMAS[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            v = defaults[f.name]
            lit = F.lit(str(now)) if v == "now" else F.lit(v)
            cols.append(lit.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
