"""Pieces that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ("row_hash", "row_check")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def row_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Two hashes (96 bits) that name a row by its id and text and are never null.

    Ids may be null or repeated, so an id alone cannot carry a decision back
    to its row.  Rows equal in id and text share a key.
    """
    return [F.xxhash64(id_column, text_column).alias(ROW_KEY[0]),
            F.hash(text_column, id_column).alias(ROW_KEY[1])]


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, each lengthened until ``df`` has no such column."""
    taken = {name.lower() for name in df.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        found.append(name)
        taken.add(name.lower())
    return found


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the id, written as text, falls in the given fold (null ids: fold of '')."""
    as_text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(as_text.cast("binary")) % folds == fold


def training_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: Column,
                    rows_per_class: int, max_chars: int) -> list[tuple[str, int]]:
    """Texts and labels to fit a classifier on, a bounded number for each class.

    The rows are drawn from ``labels`` first, in the order of a hash of their
    ids, so the documents are only scanned and joined with a few thousand ids.
    An id that several documents share gives one text, the first in order.
    Rows in ``held_out`` never take part, nor do texts over ``max_chars``
    (their number is unbounded memory on the driver) or null labels.
    """
    known = (labels.where(~held_out & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = [known.where(F.col("label") == value).orderBy(*order).limit(rows_per_class) for value in (0, 1)]
    chosen = drawn[0].unionByName(drawn[1])
    rows = (documents.select("doc_id", "text").where(F.length("text") <= max_chars)
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect())
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return [(row.text, row.label) for row in rows]


def class_odds(labels: DataFrame, label: str, held_out: Column) -> float:
    """Odds of label 1 among all labels that may be learned from; one of each is added."""
    known = labels.where(~held_out & F.col(label).isin(0, 1))
    ones, rows = known.agg(F.count_if(F.col(label) == 1), F.count("*")).first()
    return (ones + 1) / (rows - ones + 1)


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Ranges of neighbouring rows whose sizes add up to about ``limit``; a larger row has a range of its own."""
    block = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)] if len(sizes) else []
    return (slice(first, last) for first, last in zip(cuts, cuts[1:], strict=False))
