"""Upsert (insert or update by key) as a DataFrame operation.

Parquet has no MERGE, so an upsert is a full outer join of the target rows
with the source rows on the key, followed by a per-column choice: matched keys
take the source value for the updated columns (a NULL in the source does
overwrite) and keep the target value otherwise; new keys are inserted from the
source; untouched target rows pass through.  The join shuffles both sides on
the key once; callers restrict the target to the partitions the source touches
before calling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKeys(ValueError):
    """Two source rows share a key, which an upsert cannot order."""


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when ``source`` repeats a key.  Runs one aggregate; only a flag
    reaches the driver."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateSourceKeys(f"source has repeated keys on {list(keys)}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
           on_update: Mapping[str, Column] | None = None,
           on_insert: Mapping[str, Column] | None = None,
           check_unique: bool = True) -> DataFrame:
    """Rows of ``target`` after upserting ``source`` by ``keys``.

    update_cols -- columns a matched row takes from the source.
    on_update   -- columns set to an expression on matched rows (e.g. a load time).
    on_insert   -- columns set to an expression on inserted rows; other
                   columns missing from the source are NULL.
    Output columns are the target's, in its order and types.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    on_update = dict(on_update or {})
    on_insert = dict(on_insert or {})
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns]).withColumn("t__hit", F.lit(True))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in source.columns]).withColumn("s__hit", F.lit(True))
    cond = [F.col(f"t__{k}").eqNullSafe(F.col(f"s__{k}")) for k in keys]
    joined = t.join(s, cond, "full_outer")
    matched = F.col("t__hit").isNotNull() & F.col("s__hit").isNotNull()
    inserted = F.col("t__hit").isNull()
    out = []
    for f in target.schema.fields:
        c = f.name
        old = F.col(f"t__{c}")
        src = F.col(f"s__{c}") if c in source.columns else F.lit(None)
        if c in keys:
            val = F.when(inserted, src).otherwise(old)
        else:
            new_on_insert = on_insert.get(c, src)
            new_on_update = on_update.get(c, src if c in update_cols else old)
            val = F.when(inserted, new_on_insert).when(matched, new_on_update).otherwise(old)
        out.append(val.cast(f.dataType).alias(c))
    return joined.select(*out)
