"""Content identities that are stable on replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def content_id(cols: Sequence[str]) -> Column:
    """SHA-256 of the JSON of the given columns, NULLs written out.

    Equal content (NULL equal to NULL) gives equal ids; ids do not depend on
    row order, partitioning or any surrogate key.  Times count to the microsecond.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": MICROSECONDS, "timestampNTZFormat": MICROSECONDS}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), options), 256)


def with_row_id(df: DataFrame, cols: Sequence[str], name: str = "row_id") -> DataFrame:
    return df.withColumn(name, content_id(cols))


EVENT_CONTENT = ["dag_id", "task_id", "execution_date", "status", "rows_affected", "error_message",
                 "log_timestamp"]
