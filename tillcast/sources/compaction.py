"""Pack the many small files that frequent runs leave in partition folders.

A packed folder's rows are first saved in a copy beside the table, which a log
names before the folder is replaced.  If a run stops while it replaces
folders, the next one finds that copy and puts its rows back first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import cut_lineage, delete_folder
from tillcast.sources.warehouse import exists

FULL_FILE = 128 << 20


@dataclass(frozen=True)
class PackedTable:
    """A partitioned table whose files can be packed.

    ``key`` tells its rows apart; no two stored rows share it.  ``schema`` is
    needed where the files don't hold one.
    """

    path: str
    parts: Sequence[str]
    key: str
    format: str = "parquet"
    schema: str | None = None

    @property
    def log(self) -> str:
        return f"{self.path}_packing/log"

    def copy(self, copy_id: str) -> str:
        return f"{self.path}_packing/copy-{copy_id}"

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return reader.format(self.format).load(self.path)


def folder_files(table: DataFrame, parts: Sequence[str]) -> DataFrame:
    """``stored_rows``, ``files`` and ``bytes`` of each partition folder."""
    files = (table.select(*parts, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
             .groupBy(*parts, "file", "size").agg(F.count(F.lit(1)).alias("rows")))
    return files.groupBy(*parts).agg(F.sum("rows").alias("stored_rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def _unfinished(spark: SparkSession, table: PackedTable) -> list[str]:
    """Copies that were saved but whose folders may not all have been replaced."""
    if not exists(spark, table.log):
        return []
    states = spark.read.parquet(table.log).groupBy("copy_id").agg(F.bool_or("done").alias("done"))
    return [row.copy_id for row in states.where("not done").collect()]


def _log(spark: SparkSession, table: PackedTable, copy_id: str, done: bool) -> None:
    spark.createDataFrame([(copy_id, done)], "copy_id string, done boolean").coalesce(1).write.mode("append").parquet(table.log)


def _replace_folders(spark: SparkSession, table: PackedTable, rows: DataFrame) -> None:
    """Replace the folders of ``rows`` by them, with as few files as their size allows."""
    copy_id = uuid.uuid4().hex
    rows.hint("rebalance", *table.parts).write.parquet(table.copy(copy_id))
    _log(spark, table, copy_id, done=False)
    # The copy's files hold whole folders, unless they are large, so this needs no shuffle.
    (spark.read.parquet(table.copy(copy_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*table.parts).format(table.format).save(table.path))
    _log(spark, table, copy_id, done=True)
    delete_folder(spark, table.copy(copy_id))


def restore_unfinished(spark: SparkSession, table: PackedTable) -> None:
    """Put back rows that a stopped run had saved but not yet returned to their folders."""
    for copy_id in _unfinished(spark, table):
        saved = spark.read.parquet(table.copy(copy_id))
        current = table.read(spark)
        current = current.join(saved.select(*table.parts).distinct(), list(table.parts), "left_semi")
        _replace_folders(spark, table, saved.unionByName(current).dropDuplicates([*table.parts, table.key]))
        _log(spark, table, copy_id, done=True)


def pack_folders(spark: SparkSession, table: PackedTable, full_file: int = FULL_FILE) -> DataFrame:
    """Pack every folder that has more files than full ones would need.

    Returns the packed folders with ``stored_rows``, ``files_before`` and
    ``files_after``.  Rows stay as they are, and other folders are not touched.
    """
    restore_unfinished(spark, table)
    before = folder_files(table.read(spark), table.parts).where(F.col("files") > F.greatest(F.lit(1), F.ceil(F.col("bytes") / full_file)))
    before = cut_lineage(before.select(*table.parts, "stored_rows", F.col("files").alias("files_before")))
    if before.isEmpty():
        return before.withColumn("files_after", F.col("files_before"))
    rows = table.read(spark)
    _replace_folders(spark, table, rows.join(before.select(*table.parts), list(table.parts), "left_semi"))
    after = folder_files(table.read(spark), table.parts).select(*table.parts, F.col("files").alias("files_after"))
    return before.join(after, list(table.parts))
