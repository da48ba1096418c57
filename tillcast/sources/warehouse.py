"""Warehouse tables on Parquet.

* Fact tables are partitioned by a date column.  Loads replace exactly the
  partitions present in the batch (dynamic partition overwrite), so reruns are
  idempotent and other days are untouched; an empty batch changes nothing.
* When a job rewrites partitions that its own input reads (an upsert), the
  new rows are first checkpointed to the reliable checkpoint folder, which
  cuts the lineage back to the files about to be replaced.
* Small dimensions are written whole as a new version; readers take the
  newest committed version, so a reader never sees a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.session import cut_lineage, drop_scratch


SORTED_AT_ONCE = 8 << 20


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one data file.

    Asks the file system directly (no listing of partitions, no footers).
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with ``schema``, or an empty frame if absent."""
    if exists(spark, path):
        df = spark.read.parquet(path)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return spark.createDataFrame([], schema)


def writer_tasks(spark: SparkSession) -> int:
    """Tasks used to write a partitioned table.

    An explicit count keeps adaptive execution from coalescing the
    clustering shuffle into one task when the rows are few but the partition
    folders many (one task would then create every folder in turn).
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def replace_partitions(df: DataFrame, path: str, partition_by: str | list[str],
                       max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` replacing only the partitions it contains.

    Rows are clustered by partition value, so each date has few files, and
    adaptive execution splits a date that is large for one task over several.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.hint("rebalance", *cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*cols)
     .parquet(path))


def save_bucketed(df: DataFrame, table: str, bucket_by: str, buckets: int, partition_by: str) -> None:
    """Replace the partitions of ``df`` in a catalog table whose rows are kept in buckets by a join key.

    Aggregates and joins on that key then read each bucket in one task and
    don't shuffle the table.  Each partition gets one file per bucket.
    """
    rows = df.repartition(buckets, bucket_by)
    if df.sparkSession.catalog.tableExists(table):
        rows.select(*df.sparkSession.table(table).columns).write.insertInto(table, overwrite=True)
    else:
        (rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
         .bucketBy(buckets, bucket_by).sortBy(bucket_by).saveAsTable(table))


def append_partitioned(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Append rows, clustered by partition value.

    Each task sorts its rows in memory, where repeated texts such as file names
    take many times their shuffled size, so tasks get ``SORTED_AT_ONCE`` of shuffled data at most.
    """
    cols, spark = [partition_by] if isinstance(partition_by, str) else list(partition_by), df.sparkSession
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before) > SORTED_AT_ONCE:
        spark.conf.set(setting, SORTED_AT_ONCE)
    try:
        df.hint("rebalance", *cols).write.mode("append").partitionBy(*cols).parquet(path)
    finally:
        spark.conf.set(setting, before)


def rewrite_partitions_safely(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Replace partitions with rows computed from the same table.

    The new rows are first written to a scratch table, so the overwrite
    reads nothing it is about to delete; the scratch table is dropped after.
    """
    staged = cut_lineage(df)
    replace_partitions(staged, path, partition_by)
    drop_scratch(df.sparkSession, staged)


def only_touched(table: DataFrame, new: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of a partitioned ``table`` in the partitions that ``new`` touches.

    The smallest and largest value of each partition column (two values per
    column, whatever the batch) bound the folders that are listed and read; a
    semi join then keeps exactly the touched partitions.  NULL is a partition
    value like any other.
    """
    bounds = new.agg(*[f(c).alias(f"{n}_{c}") for c in cols for n, f in (("low", F.min), ("high", F.max))],
                     *[F.count_if(F.isnull(c)).alias(f"nulls_{c}") for c in cols]).first()
    for c in cols:
        near = F.lit(False) if bounds[f"low_{c}"] is None else F.col(c).between(bounds[f"low_{c}"], bounds[f"high_{c}"])
        table = table.where(near | F.isnull(c) if bounds[f"nulls_{c}"] else near)
    touched = new.select(*[F.col(c).alias(f"touched_{c}") for c in cols]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"touched_{c}")) for c in cols]
    return table.join(touched, same, "left_semi")


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str,
                    values: DataFrame) -> DataFrame:
    """Rows of the table whose ``column`` is among the values in ``values``."""
    table = read_or_empty(spark, path, schema)
    if not exists(spark, path):
        return table
    return only_touched(table, values, [column])


def without_stored(new: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` whose ``key`` is not among the stored ones.

    Only keys are shuffled to find those that both sides have.  Their list is
    written, so Spark knows its size and can send it to the rows instead of
    shuffling them, as long as few of them are stored already.
    """
    known = cut_lineage(new.select(key).join(stored.select(key), key, "left_semi"))
    return new.join(known, key, "left_anti")


DROPPED_AT_ONCE = 25


def drop_partitions_before(spark: SparkSession, path: str, column: str, first_kept) -> list[str]:
    """Drop the date partitions before ``first_kept`` from the table at ``path``.

    Only expired folders, empty ones too, become partitions of a managed
    catalog table, from which Spark drops them.  The catalog never
    knows the others, so a run that fails midway leaves every kept file as it
    was and the rest for the next run.  Returns the dropped dates.
    """
    table, prefix = f"tillcast_expired_{uuid.uuid4().hex}", f"{column}="
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    dates = [name.removeprefix(prefix) for name in (entry.getPath().getName() for entry in entries) if name.startswith(prefix)]
    expired = sorted(date for date in dates if date[:1].isdigit() and date < str(first_kept))
    spark.sql(f"CREATE TABLE {table} (stored_row string, {column} date) USING parquet PARTITIONED BY ({column})")
    for start in range(0, len(expired), DROPPED_AT_ONCE):
        specs = {date: f"PARTITION ({column} = DATE'{date}')" for date in expired[start:start + DROPPED_AT_ONCE]}
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"{spec} LOCATION '{path}/{prefix}{date}'" for date, spec in specs.items()))
        spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(specs.values()))
    spark.sql(f"DROP TABLE {table}")
    return expired


# ---------------------------------------------------------------- versioned tables

def _commits(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def current_version(spark: SparkSession, path: str) -> int | None:
    if not exists(spark, _commits(path)):
        return None
    row = spark.read.parquet(_commits(path)).agg(F.max("version").alias("v")).first()
    return None if row is None or row.v is None else int(row.v)


def write_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of a whole-table dimension.

    Data goes to ``version=N`` first; the version becomes visible only when a
    row is appended to the commit log afterwards.
    """
    spark = df.sparkSession
    v = (current_version(spark, path) or 0) + 1
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/data/version={v}")
    spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(_commits(path))
    return v


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of a dimension, or an empty frame."""
    v = current_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(f"{path.rstrip('/')}/data/version={v}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
