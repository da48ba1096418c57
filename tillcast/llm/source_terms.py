"""How the sources of a language differ in their words, counted by sorting pointers to word starts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.common import slices
from tillcast.session import cut_lineage

#: What a byte becomes in a term: a-z, with A-Z lower-cased, and all bytes beyond ASCII; 0 ends a term.
LETTERS = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 0 for b in range(256)], np.uint8)
#: Keeps the first n bytes of an eight-byte key.
FIRST_BYTES = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(9)], np.uint64)
SLICE_BYTES = 1 << 22
DEEPEST = 64
CELLS = 1 << 17
UNIT = 1_000_000_000


def sorted_pointers(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms that start at ``starts``, and the places in it where a new term begins.

    A multikey sort that takes eight bytes for one character: pointers are
    sorted by their first eight bytes, and those that still tie by the next
    eight.  Ties after ``DEEPEST`` bytes are settled by the rest as a whole.
    Equal terms keep the order in which they came.  ``data`` must end with
    eight spare bytes.
    """
    keys = np.ndarray(len(data) - 7, ">u8", data.data, strides=(1,))
    order, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    tied, depth = np.arange(len(starts)), 0
    while len(tied):
        members, runs = order[tied], run[tied]
        if depth < DEEPEST:
            left = np.clip(sizes[members] - depth, 0, 8)
            key = keys[np.where(left > 0, starts[members] + depth, 0)].astype(np.uint64) & FIRST_BYTES[left]
        else:
            rest = [data[start + depth:start + size].tobytes() for start, size in zip(starts[members], sizes[members], strict=True)]
            key = np.unique(np.array(rest, object), return_inverse=True)[1]
        by = np.lexsort((key, runs)) if depth else np.argsort(key, kind="stable")
        members, key = members[by], key[by]
        order[tied] = members
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (runs[1:] != runs[:-1])]))
        lengths = np.diff(first, append=len(tied))
        run[tied] = np.repeat(tied[first], lengths)
        depth += 8
        if depth > DEEPEST:
            break
        goes_on = (lengths > 1) & np.logical_or.reduceat(sizes[members] > depth, first)
        tied = tied[np.repeat(goes_on, lengths)]
    return order, np.flatnonzero(run == np.arange(len(run)))


def _count_terms(text: pa.Array, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents, from the texts of one slice and the group of each."""
    text = pa.concat_arrays([text.cast(pa.large_string())])
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = LETTERS[np.frombuffer(text.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = data[:size + 1] > 0
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (edge | ~before))
    sizes = np.flatnonzero(before & (edge | ~inside)) - starts
    document = np.searchsorted(offsets, starts, "right") - 1
    together = np.argsort(group[document].astype(np.min_scalar_type(max(group, default=0))), kind="stable")
    starts, sizes, document = starts[together], sizes[together], document[together]
    order, first = sorted_pointers(data, starts, sizes)
    document = document[order]
    of_group = group[document]
    new = np.zeros(len(order), bool)
    new[first] = True
    new[1:] |= of_group[1:] != of_group[:-1]
    rows = np.flatnonzero(new)
    if not len(rows):
        return group[:0], pa.array([], pa.string()), rows, rows
    new_document = new.copy()
    new_document[1:] |= document[1:] != document[:-1]
    at = order[rows]
    terms = [data[start:start + length].tobytes() for start, length in zip(starts[at].tolist(), sizes[at].tolist(), strict=True)]
    return of_group[rows], pa.array(terms, pa.binary()).cast(pa.string()), np.diff(rows, append=len(order)), np.add.reduceat(new_document.astype(np.int64), rows)


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term in a source, and documents that have it.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z
    lower-cased.  Each task sorts pointers into the text buffers that it gets
    from Spark, slice by slice, and sends one row for each run of equal terms.
    Null texts, languages and sources are ''; repeated rows count again.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            groups = pd.MultiIndex.from_arrays([batch.column("lang").to_pandas(), batch.column("source").to_pandas()])
            group, names = pd.factorize(groups)
            for part in slices(np.asarray(pa.compute.binary_length(text)) + 1, SLICE_BYTES):
                of, terms, n, docs = _count_terms(text[part.start:part.stop], group[part])
                lang, source = (pa.array(names.get_level_values(level).to_numpy(object)[of], pa.string()) for level in (0, 1))
                yield pa.RecordBatch.from_arrays([lang, source, terms, pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
                                                 ["lang", "source", "term", "n", "docs"])

    filled = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    return (filled.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of all occurrences in billionths, rounded down, plus 1; two are added to each term's count."""
    return F.call_function("div", (count + 2).cast("decimal(20,0)") * UNIT, total + 2 * terms) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Distances between all sources of one slice of a language's terms.

    Rows without a term name a source and the share of terms that it lacks.
    """
    plain = rows["term"].isna()
    sources = rows.loc[plain, ["source", "share"]].sort_values("source")
    names = pd.Index(sources["source"])
    held = rows[~plain]
    term, terms = pd.factorize(held["term"])
    shares = np.tile(sources["share"].to_numpy(np.int64), (len(terms), 1))
    shares[term, names.get_indexer(held["source"])] = held["share"].to_numpy(np.int64)
    found = []
    for at, name in enumerate(names):
        own = shares[:, at:at + 1]
        sums = ((shares - own) ** 2 // (shares + own)).sum(axis=0)
        found.append(pd.DataFrame({"lang": rows["lang"].iloc[0], "source": name, "item": names, "value": sums}).drop(index=at))
    return pd.concat(found)


def divergence(documents: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart.

    Returns ``lang, source, part, item, value, rank``.  For ``part`` 'pair',
    ``item`` is another source and ``value`` the sum of both sources' distance
    over all terms that at least ``least_docs`` documents of the language
    have.  For 'term', it is one of the ``top_terms`` terms that the source
    uses more than its language does.  The distance of two shares is their
    squared difference over their sum, in whole billionths.

    A source without terms is compared as well.  An empty table gives an empty result.
    """
    counts = cut_lineage(term_counts(documents))
    groups = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("all_docs")).where(F.col("all_docs") >= least_docs)
    kept = counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "all_n")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (kept.groupBy("lang", "term").agg(F.first("all_n").alias("n"))
             .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("all_total")))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(langs, "lang", "left")
    sources = cut_lineage(groups.join(totals, ["lang", "source"], "left").join(sizes, "lang").select(
        "lang", "source", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("total", "terms", "all_total")),
        F.expr(f"1 + coalesce(terms, 0) * sources div {CELLS}").alias("parts")))
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "parts", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("all_n"), F.col("all_total"), F.col("terms")).alias("all_share"))

    lacking = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    rows = shares.select("lang", F.pmod(F.hash("term"), F.col("parts")).alias("slice"), "source", "term", "share").unionByName(
        sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("slice"), "source",
                       F.lit(None).cast("string").alias("term"), lacking.alias("share")))
    pairs = (rows.groupBy("lang", "slice").applyInPandas(_pair_sums, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))
    terms = shares.where("share > all_share").select(
        "lang", "source", F.col("term").alias("item"), _distance(F.col("share"), F.col("all_share")).alias("value"), F.lit("term").alias("part"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", ranked).unionByName(terms.withColumn("rank", ranked).where(F.col("rank") <= top_terms))
            .select("lang", "source", "part", "item", "value", "rank"))
