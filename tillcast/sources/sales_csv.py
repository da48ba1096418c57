"""Sales lines as CSV files with a header, read with a declared schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.schemas import SALES_EXPORT, STAGING_SALES

CORRUPT = "_corrupt_record"


def write_sales_csv(df: DataFrame, path: str) -> None:
    """Write the six business columns as CSV with a header; NULL is an empty field.

    Files stay small, as a file whose texts may hold line breaks is read by one task.
    """
    (df.select(*SALES_EXPORT.fieldNames()).write.mode("overwrite").option("maxRecordsPerFile", 1_000_000)
     .option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_sales_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read CSV lines with the declared schema; returns (parsed, rejected).

    Lines that do not fit the schema are kept aside whole in
    ``_corrupt_record`` (PERMISSIVE mode) instead of failing the load.
    """
    schema = T.StructType(SALES_EXPORT.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    df = (spark.read.schema(schema).option("header", "true").option("multiLine", "true").option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("columnNameOfCorruptRecord", CORRUPT)
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
          .csv(path)
          .withColumn("_source_file", F.col("_metadata.file_path")))
    parsed = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    # All schema columns are selected so every field is parsed (the reader
    # only parses the columns a query needs) and a bad field marks its line.
    rejected = df.where(F.col(CORRUPT).isNotNull()).select(CORRUPT, *SALES_EXPORT.fieldNames(), "_source_file")
    return parsed, rejected


def to_staging(lines: DataFrame, now: dt.datetime | str, batch_id: str) -> DataFrame:
    """Add the import columns: load time, source file and batch id."""
    return lines.select(
        *SALES_EXPORT.fieldNames(),
        F.lit(str(now)).cast("timestamp_ntz").alias("_imported_at"),
        F.col("_source_file"),
        F.lit(batch_id).alias("_batch_id"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in STAGING_SALES.fields])
