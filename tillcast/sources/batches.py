"""Many daily batch files read as one frame.

A single multi-path Parquet read lists and plans all files at once, where a
union of one DataFrame per file would grow the plan with every batch.  The
Parquet reader matches columns by name, so batches written with their columns
in different orders line up without reordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.schemas import STAGING_SALES


def read_batch_files(spark: SparkSession, paths: Sequence[str], schema: T.StructType = STAGING_SALES) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    # Listing folders recursively leaves their names out: a batch is its files, however they are nested.
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
