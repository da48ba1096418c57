"""From raw documents to shards of training text, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  ``folder``
holds the tables ``labels`` and ``benchmark``.  Null or empty texts, null ids,
repeated rows, empty tables and extra columns are handled as the operators'
docstrings say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import decontamination, mixing, quality_model, sharding, simhash
from tillcast.session import cut_lineage, drop_scratch, read_table, run_folder

SHARDS = 40


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    network = quality_model.fit(docs, read_table(spark, folder, "labels"), held_out=F.lit(False))
    return docs.where(quality_model.quality(F.col("text"), network) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that mixes the sources to their weights."""
    return mixing.in_mixed_order(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard, and where it stood in the mixed order.

    ``mix_part`` and ``mix_row`` are the file and row that the document was
    read from: the mixed order within a shard is the order by both.
    """
    records = docs.select(sharding.slot().alias("slot"), sharding.record_size("text").alias("size"))
    sizes = {slot: size for slot, (size, _) in sharding.slot_sizes(records).items()}
    slot_map = sharding.edit_map(sizes, SHARDS)
    sharding.store_map(spark, run_folder(spark, "shard-map"), slot_map)
    ordered = docs.withColumns({"mix_part": F.col("_metadata.file_name"), "mix_row": F.col("_metadata.row_index")})
    return sharding.assign_shards(ordered, slot_map)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to all that the one before it kept.

    The copy that a stage read is deleted once the next one is written.
    """
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        kept = cut_lineage(stage(spark, docs, folder))
        drop_scratch(spark, docs)
        docs = kept
    return docs
