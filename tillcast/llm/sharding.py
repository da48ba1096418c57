"""Shards of near-equal size through a fixed set of virtual slots and a stored, versioned slot map."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillcast.llm.common import ROW_KEY, free_names, row_key

SLOTS = 4096
ROW_OVERHEAD = 16


@dataclass(frozen=True)
class SlotMap:
    """Which shard each virtual slot belongs to; ``shard_of[slot]`` is the shard."""

    version: int
    shards: int
    shard_of: Sequence[int]


def slot(slots: int = SLOTS, id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Virtual slot of a row, from the hash of its id and text, so that a repeated id does not fill one slot."""
    return F.pmod(row_key(id_column, text_column)[0], F.lit(slots)).cast("int")


def record_size(text: Column | str) -> Column:
    """Bytes that a record takes: its UTF-8 text (none if null) and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def slot_sizes(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot, from columns ``slot`` and ``size``; as many entries as slots at most."""
    totals = records.groupBy("slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    return {row["slot"]: (row["size"], row["rows"]) for row in totals.collect()}


def edit_map(sizes: Mapping[int, int], shards: int, old: SlotMap | None = None, slots: int = SLOTS,
             tolerance: float = 0.01) -> SlotMap:
    """Next version of a slot map, moving only the slots that balance needs.

    Slots without a shard (all of them at first, later those of removed
    shards) and slots taken from shards over the mean size go, largest first,
    to the shard that is smallest at that time.  Shards within ``tolerance``
    of the mean keep their slots.
    """
    shard_of = list(old.shard_of) if old else [-1] * slots
    size = lambda s: sizes.get(s, 0)
    load, held = [0] * shards, [[] for _ in range(shards)]
    loose = []
    for s, shard in enumerate(shard_of):
        if 0 <= shard < shards:
            load[shard] += size(s)
            held[shard].append(s)
        else:
            loose.append(s)
    mean = sum(map(size, range(len(shard_of)))) / shards
    for shard in range(shards):
        if load[shard] > mean * (1 + tolerance):
            for s in sorted(held[shard], key=size, reverse=True):
                if load[shard] - size(s) >= mean:
                    load[shard] -= size(s)
                    loose.append(s)
    lightest = [(load[shard], shard) for shard in range(shards)]
    heapq.heapify(lightest)
    for s in sorted(loose, key=lambda s: (-size(s), s)):
        total, shard = heapq.heappop(lightest)
        shard_of[s] = shard
        heapq.heappush(lightest, (total + size(s), shard))
    return SlotMap(old.version + 1 if old else 1, shards, tuple(shard_of))


def store_map(spark: SparkSession, folder: str, slot_map: SlotMap) -> None:
    """Write a version of the map; a version that exists is never replaced."""
    rows = [(s, shard, slot_map.shards) for s, shard in enumerate(slot_map.shard_of)]
    (spark.createDataFrame(rows, "slot int, shard int, shards int").coalesce(1)
     .write.mode("error").parquet(f"{folder}/version={slot_map.version}"))


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """Read a version of the map, the latest by default."""
    stored = spark.read.parquet(folder)
    version = version or stored.agg(F.max("version")).first()[0]
    rows = stored.where(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(version, rows[0].shards, tuple(row.shard for row in rows))


def _map_table(spark: SparkSession, slot_map: SlotMap, rows: Mapping[int, int]) -> DataFrame:
    """``slot, shard, first``: ``first`` is the number of rows in earlier slots of the same shard."""
    before, table = [0] * slot_map.shards, []
    for s, shard in enumerate(slot_map.shard_of):
        table.append((s, shard, before[shard]))
        before[shard] += rows.get(s, 0)
    return spark.createDataFrame(table, "slot int, shard int, first long")


def number_in_shards(records: DataFrame, slot_map: SlotMap, rows: Mapping[int, int]) -> DataFrame:
    """Add ``shard`` and ``place``, which counts each shard's rows from 0 without gaps.

    Rows are numbered within their slot and moved up by the rows of the
    shard's earlier slots, so no task has to see a whole shard.
    """
    table = _map_table(records.sparkSession, slot_map, rows)
    within = Window.partitionBy("slot").orderBy(*ROW_KEY)
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(table), "slot").withColumn("place", F.col("place") + F.col("first")).drop("first"))


def assign_shards(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add the column ``shard`` (replacing one of that name) to every row, null texts and ids included."""
    [name] = free_names(documents.drop("shard"), "slot")
    table = documents.sparkSession.createDataFrame(list(enumerate(slot_map.shard_of)), f"{name} int, shard int")
    placed = documents.drop("shard").withColumn(name, slot(len(slot_map.shard_of)))
    return placed.join(F.broadcast(table), name).drop(name)
