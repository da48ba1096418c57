"""Dimension sync: apply a feed of changes to a dimension, without history.

Changes for one key apply in ascending ``changed_at``.  Each change of an
existing row overwrites the same set of columns, so the sequential result is
the last change's values for those columns; a new key takes all its values
from its first change and the updatable columns from its last.  That turns the
ordered replay into one aggregate per key (first and last by ``changed_at``)
followed by a single upsert -- no loop over changes, and a key with many
changes is reduced by partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.upsert import upsert
from tillcast.schemas import STORE_TYPES


class ConflictingChanges(ValueError):
    """Two different accepted changes share a key and a change time."""


@dataclass(frozen=True)
class DimensionSpec:
    key: str
    updated: Sequence[str]
    rules: Callable[[], Sequence[tuple[str, Column]]]


def _store_rules():
    return [("missing_name", F.col("store_name").isNull()),
            ("unknown_store_type",
             F.col("store_type").isNotNull() & ~F.col("store_type").isin(STORE_TYPES))]


def _product_rules():
    return [("negative_price", F.col("base_price") < 0)]


STORES_SPEC = DimensionSpec("store_id", ["store_name", "city_name", "store_type"], _store_rules)
PRODUCTS_SPEC = DimensionSpec("product_id", ["product_name", "category", "base_price"], _product_rules)


def judge_changes(feed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct changes with ``reject_reason``, NULL where the change applies.

    Two different changes of one key at one time cannot be ordered, so both
    are rejected as ``conflicting_change`` rather than guessing a winner.
    """
    reason = F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in spec.rules()])
    changes = feed.distinct().withColumn("reject_reason", reason)
    clashes = (changes.where(F.col("reject_reason").isNull()).groupBy(spec.key, "changed_at").count()
               .where(F.col("count") > 1).select(spec.key, "changed_at", F.lit("conflicting_change").alias("_clash")))
    return (changes.join(clashes, [spec.key, "changed_at"], "left")
            .withColumn("reject_reason", F.coalesce("reject_reason", "_clash")).drop("_clash"))


def net_changes(accepted: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per key: first-change values, with updatable columns from the last change."""
    cols = [c for c in accepted.columns if c not in (spec.key, "changed_at")]
    first = F.min_by(F.struct(*cols), F.col("changed_at"))
    last = F.max_by(F.struct(*spec.updated), F.col("changed_at"))
    agg = accepted.groupBy(spec.key).agg(first.alias("_first"), last.alias("_last"))
    return agg.select(spec.key, *[(F.col(f"_last.{c}") if c in spec.updated else F.col(f"_first.{c}")).alias(c)
                                  for c in cols])


def sync_dimension(target: DataFrame, feed: DataFrame, spec: DimensionSpec, now,
                   on_conflict: str = "fail") -> tuple[DataFrame, DataFrame]:
    """(dimension after all accepted changes, rejected changes with reasons).

    on_conflict -- ``fail`` raises when two different accepted changes share a
    key and change time; ``set_aside`` rejects both and applies the rest.
    """
    if on_conflict not in ("fail", "set_aside"):
        raise ValueError(f"on_conflict must be 'fail' or 'set_aside', not {on_conflict!r}")
    judged = judge_changes(feed, spec)
    if on_conflict == "fail" and not judged.where(F.col("reject_reason") == "conflicting_change").isEmpty():
        raise ConflictingChanges(f"two different changes share {spec.key} and changed_at")
    return apply_changes(target, judged, spec, now), judged.where(F.col("reject_reason").isNotNull())


def apply_changes(target: DataFrame, judged: DataFrame, spec: DimensionSpec, now) -> DataFrame:
    """The dimension after all changes that were not rejected."""
    accepted = judged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    changes = net_changes(accepted, spec)
    ts = F.lit(str(now)).cast("timestamp_ntz")
    return upsert(target, changes, [spec.key], update_cols=list(spec.updated),
                  on_update={"etl_updated_at": ts},
                  on_insert={"etl_created_at": ts, "etl_updated_at": ts},
                  check_unique=False)
