"""Corpus queries over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (decontamination, mixing, page_text, quality_model, secret_scan, sharding, simhash, source_terms,
                          text_rules, token_alignment, token_lengths, toxicity_model)
from tillcast.llm.common import in_fold, row_key
from tillcast.llm.tokenizers import read_ranks
from tillcast.session import cut_lineage, read_table, run_folder

SHARDS = 40
ENGLISH_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and the place of each."""
    found = read_table(spark, folder, "documents").select(
        "doc_id", secret_scan.secrets(F.col("text"), read_ranks(ENGLISH_RANKS)).alias("found"))
    joined = lambda kept: f"array_join(transform({kept}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select("doc_id", *(F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
                                    for kind in secret_scan.PATTERNS),
                        F.sha2(F.expr(joined("filter(found, s -> s.kind <> 'guess')")), 256).alias("base_sha256"),
                        F.expr(joined("found")).alias("spans"), F.expr("transform(found, s -> s.guesses)").alias("log10_guesses"))


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document and its place in the shard; the slot map is stored as version 1 of a new map."""
    documents = read_table(spark, folder, "documents")
    records = cut_lineage(documents.select(
        "doc_id", *row_key(), sharding.slot().alias("slot"), sharding.record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")))
    totals = sharding.slot_sizes(records)
    slot_map = sharding.edit_map({s: size for s, (size, _) in totals.items()}, SHARDS)
    sharding.store_map(spark, run_folder(spark, "shard-map"), slot_map)
    placed = sharding.number_in_shards(records, slot_map, {s: rows for s, (_, rows) in totals.items()})
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a stream that mixes the sources to their weights."""
    return mixing.mix(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_turn", "mix_row")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a network that never saw the held-out third."""
    documents, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    network = quality_model.fit(documents, read_table(spark, folder, "labels"), held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_model.quality(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and repeat counts of every document, its vocabulary fit, and whether it is kept."""
    rules = text_rules.text_rules(F.col("text"), read_ranks(MULTILINGUAL_RANKS))
    return read_table(spark, folder, "documents").select("doc_id", rules.alias("rules")).select("doc_id", "rules.*")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def context_limit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that each context limit keeps."""
    histogram = token_lengths.length_histogram(read_table(spark, folder, "documents"), read_ranks(ENGLISH_RANKS))
    return token_lengths.context_limits(cut_lineage(histogram))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out fifth."""
    documents, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 5, 0)
    model = toxicity_model.fit(documents, read_table(spark, folder, "labels"), held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_model.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary correspond in every document."""
    aligned = token_alignment.align(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = token_alignment.with_corpus_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that set each apart."""
    return source_terms.divergence(read_table(spark, folder, "documents"))
