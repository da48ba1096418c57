"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import ROW_KEY, free_names, row_key
from tillcast.llm.components import components
from tillcast.session import cut_lineage

BITS = 64
SEED = 42
CHUNK = 1 << 16
#: Fingerprints of a bucket up to which comparing them gives fewer rows than meeting at centres.
PAIRED = 32
#: Beyond it, masks and centres become too many.
MAX_RADIUS = 6


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words are runs without ASCII white space, and a text
    shorter than a shingle is one shingle.  A bit is set if it is set in over
    half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, np.dtype("<u8"), min(CHUNK, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """``fingerprint_of`` as a column."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, shingle_words) for text in texts], dtype="int64")

    return simhash(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one misses any ``radius`` differing bits.

    Bit i gets a vector of radius + 1 binary digits, and each non-zero vector
    v gives a mask of the bits whose vector has an odd overlap with v.  Any
    ``radius`` vectors leave some v with an even overlap with all of them, so
    fingerprints that differ in those bits agree under the mask of v.
    """
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(radius: int) -> list[tuple[int, int, bool]]:
    """For each mask, the changes to the bits it misses: ``(mask, flip, near)``.

    A flip changes at most half of the radius, rounded up; ``near`` marks those of at most half, rounded down.
    """
    found = []
    for number, mask in enumerate(covering_masks(radius)):
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        for size in range((radius + 1) // 2 + 1):
            found += [(number, _signed(sum(bits)), size <= radius // 2) for bits in combinations(free, size)]
    return found


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` (a > b) that join all fingerprints within ``radius`` differing bits of each other.

    Fingerprints that agree under a covering mask share a bucket, and any two
    within the radius share one.  In a bucket of up to ``PAIRED`` fingerprints
    each is compared with the others.  In a larger one they meet at a centre
    instead: a value that one of them reaches by changing half of the radius,
    rounded down, of the bits that the mask misses, and the other by half,
    rounded up.  All around a centre are linked to its smallest near one, so a
    large bucket gives links in proportion to its size, not pairs.
    """
    if not 1 <= radius <= MAX_RADIUS:
        raise ValueError(f"the maximum bit distance is 1 to {MAX_RADIUS}")
    tables = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for i, m in enumerate(covering_masks(radius))))
    keyed = prints.select("print", F.inline(tables))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("prints_there"))
    shared = lambda some: keyed.join(sizes.where(some), ["mask", "key"])

    close = F.expr(f"""flatten(transform(prints, a -> transform(
        filter(prints, b -> b < a and bit_count(a ^ b) <= {radius}), b -> struct(a as a, b as b))))""")
    paired = (shared(F.col("prints_there").between(2, PAIRED)).groupBy("mask", "key")
              .agg(F.collect_list("print").alias("prints")).select(F.inline(close)))

    flips = prints.sparkSession.createDataFrame(_flips(radius), "mask int, flip long, near boolean")
    around = (shared(F.col("prints_there") > PAIRED).join(F.broadcast(flips), "mask")
              .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("centre"))
              .agg(F.collect_set("print").alias("prints"), F.min(F.when(F.col("near"), F.col("print"))).alias("least")))
    centred = (around.where("least is not null").select(F.explode("prints").alias("print"), "least").where("print <> least")
               .select(F.greatest("print", "least").alias("a"), F.least("print", "least").alias("b")))
    return paired.union(centred).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row for each document with its fingerprint and group of near-duplicates.

    Returns ``doc_id``, the row's key (``row_hash``, ``row_check``),
    ``print`` (the fingerprint), ``group_print`` (the smallest fingerprint of
    the group, never null) and ``component_id`` (the smallest ``doc_id`` of
    the group).  Documents belong together if a chain of fingerprints with at
    most ``radius`` differing bits connects them.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Null ids take part but never name a group that has another id.  Repeated
    rows stay repeated.  An empty table gives an empty result.  Other columns
    of ``documents`` are ignored.
    """
    rows = cut_lineage(documents.select("doc_id", *row_key(), fingerprint(F.col("text"), shingle_words).alias("print")))
    first = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(_links(first.select("print"), radius))
    placed = first.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("group_print"))
    named = placed.groupBy("group_print").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(named, "group_print").select("print", "group_print", "component_id")
    return rows.join(groups, "print").select("doc_id", *ROW_KEY, "print", "group_print", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of each group: the one with the smallest id (rows without an id come last).

    All columns stay as they are.  Repeated rows of the kept document are
    dropped as well.
    """
    groups = near_duplicates(documents, shingle_words, radius)
    kept = groups.groupBy("group_print").agg(F.min(F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)).alias("row"))
    names = free_names(documents, *ROW_KEY)
    keys = [key.alias(name) for key, name in zip(row_key(), names, strict=True)]
    kept = kept.select(*(F.col(f"row.{key}").alias(name) for key, name in zip(ROW_KEY, names, strict=True)))
    return (documents.select("*", *keys).join(kept, names, "left_semi")
            .dropDuplicates(names).drop(*names))
