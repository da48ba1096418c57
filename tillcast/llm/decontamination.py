"""Benchmark passages in training documents, found by winnowed word fingerprints.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import ROW_KEY, free_names, let, row_key
from tillcast.session import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 5
PLACE_BITS = 30
MAX_BROADCAST_GRAMS = 100_000
#: 64-bit words in the bitmap of known fingerprints: a million rows to broadcast, whatever the number of fingerprints.
BITMAP_WORDS = 1 << 20
#: Grams are below it.  Rows that carry no gram get numbers from it on, which spread them over all tasks.
NO_GRAM = 1 << 40


def words(text: Column | str) -> Column:
    """Lower-cased words of a text: ASCII letters and digits and everything beyond ASCII."""
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def _hash(tokens: Column, start: Column, size: int) -> Column:
    """Hash of ``size`` words from a place on; single look-ups, as ``slice`` would copy the whole list."""
    return F.xxhash64(*(F.get(tokens, start + i) for i in range(size)))


def _grams(tokens: Column, size: int) -> Column:
    """One number for each run of ``size`` words: 34 bits of its hash, then 30 bits of its place."""
    packed = F.transform(F.sequence(F.lit(0), F.size(tokens) - size), lambda i: F.shiftleft(
        _hash(tokens, i, size), PLACE_BITS).bitwiseOR(i.cast("long")))
    return F.when(F.size(tokens) >= size, packed).otherwise(F.array().cast("array<bigint>"))


def _winnowed(grams: Column, window: int) -> Column:
    """The smallest of every ``window`` neighbouring grams, each once."""
    least = F.transform(F.sequence(F.lit(0), F.size(grams) - window),
                        lambda i: F.least(*(F.get(grams, i + j) for j in range(window))))
    return F.when(F.size(grams) >= window, F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))


def _hash_and_place(packed: str) -> list[Column]:
    return [F.shiftright(packed, PLACE_BITS).alias("gram"),
            F.col(packed).bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("place")]


def _short_sizes(span: int) -> list[tuple[int, Column]]:
    """Gram sizes of the items shorter than a span, each with the items it is for."""
    count = F.size("tokens")
    return [(size, count == size) for size in range(1, GRAM)] + [(GRAM, (count >= GRAM) & (count < span))]


def _item_grams(items: DataFrame, span: int) -> DataFrame:
    """Fingerprints of the benchmark items with the words around each of them.

    Columns: ``gram``; ``near``, the item's words that a shared span around
    the gram can reach; ``at``, the gram's place among them; ``item_id``; and
    ``need``, the number of words that must agree (the whole item if it is
    shorter than ``span``).
    """
    reach = span - GRAM
    tokens = items.select("item_id", words("text").alias("tokens")).where(F.size("tokens") > 0).distinct()
    long = (tokens.where(F.size("tokens") >= span)
            .select("item_id", "tokens", F.explode_outer(let(_grams(F.col("tokens"), GRAM), lambda g: _winnowed(g, reach + 1))).alias("packed"))
            .select("item_id", "tokens", *_hash_and_place("packed"))
            .select("gram", F.expr(f"slice(tokens, greatest(1, place + 1 - {reach}), least(place, {reach}) + {GRAM + reach})").alias("near"),
                    F.least("place", F.lit(reach)).alias("at"), "item_id", F.lit(span).alias("need")))
    short = [tokens.where(least).select(
        F.shiftright(F.shiftleft(_hash(F.col("tokens"), F.lit(0), size), PLACE_BITS), PLACE_BITS).alias("gram"),
        F.col("tokens").alias("near"), F.lit(0).alias("at"), "item_id", F.size("tokens").alias("need"))
        for size, least in _short_sizes(span)]
    return reduce(DataFrame.union, short, long)


def _word(gram: Column) -> Column:
    return F.pmod(gram, F.lit(BITMAP_WORDS))


def _bit(gram: Column) -> Column:
    return F.pmod(F.shiftright(gram, 20), F.lit(64)).cast("int")


def _known_bits(grams: DataFrame) -> DataFrame:
    """Bitmap of the fingerprints, as ``word, known``: a Bloom filter with one hash and at most ``BITMAP_WORDS`` rows."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("gram")))
    return grams.groupBy(_word(F.col("gram")).alias("word")).agg(F.bit_or(bit).alias("known"))


def _search(documents: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """One row for each document and one for each passage in it, in a single pass over the texts.

    Columns: the row key; ``doc_id`` and ``n_words``, set on the document's
    own row only; ``start``, ``length`` and ``item_id``, set on passages only.
    """
    if span < GRAM:
        raise ValueError(f"a span has at least {GRAM} words")
    reach = span - GRAM
    grams = cut_lineage(_item_grams(items, span))
    few = grams.count() <= MAX_BROADCAST_GRAMS
    short = {row[0] for row in grams.where(F.col("need") < span).select(F.least("need", F.lit(GRAM))).distinct().collect()}
    tokens = F.col("tokens")
    wanted = [_grams(tokens, GRAM) if GRAM in short else let(_grams(tokens, GRAM), lambda g: _winnowed(g, reach + 1))]
    wanted += [_grams(tokens, size) for size in sorted(short) if size < GRAM]
    own_row = F.array(F.lit(None).cast("bigint"))
    marked = (documents.select("doc_id", *row_key(), words("text").alias("tokens"))
              .select("doc_id", *ROW_KEY, "tokens", F.concat(*wanted, own_row).alias("grams"))
              .select("doc_id", *ROW_KEY, "tokens", F.explode_outer("grams").alias("packed"))
              .select("doc_id", *ROW_KEY, "tokens", "packed", *_hash_and_place("packed")))

    own = [F.least("place", F.lit(reach)).alias("before"), F.when(F.isnull("packed"), F.size("tokens")).cast("long").alias("n_words"),
           F.expr(f"slice(tokens, greatest(place - {reach}, 0) + 1, least(place, {reach}) + {GRAM + reach})").alias("around")]
    if few:
        near = (marked.join(F.broadcast(grams), "gram", "left").where("packed is null or need is not null")
                .select("doc_id", *ROW_KEY, "item_id", "need", "near", "place", "at", *own))
    else:
        known = F.isnull("packed") | (F.getbit(F.coalesce("known", F.lit(0).cast("long")), _bit(F.col("gram"))) == 1)
        no_gram = F.col(ROW_KEY[0]).bitwiseAND(NO_GRAM - 1).bitwiseOR(NO_GRAM)
        near = (marked.withColumn("word", _word(F.col("gram"))).join(F.broadcast(_known_bits(grams)), "word", "left").where(known)
                .select("doc_id", *ROW_KEY, F.coalesce("gram", no_gram).alias("gram"), "place", *own)
                .join(grams, "gram", "left").where("n_words is not null or need is not null"))
    agree = F.expr("""
        filter(sequence(0, size(near) - need), i ->
            before - at + i >= 0 and before - at + i + need <= size(around)
            and slice(around, greatest(before - at + i, 0) + 1, need) = slice(near, i + 1, need))""")
    return (near.withColumn("i", F.explode_outer(agree)).where("i is not null or n_words is not null")
            .select(F.when(F.isnotnull("n_words"), F.col("doc_id")).alias("doc_id"), *ROW_KEY, "n_words",
                    (F.col("place") - F.col("at") + F.col("i")).alias("start"),
                    F.when(F.isnotnull("i"), F.col("need")).alias("length"), "item_id"))


def find_passages(documents: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """Where documents repeat benchmark items: ``row_hash, row_check, start, length, item_id``.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id``
    and ``text``.  A row says that ``length`` words from word ``start`` on are
    also consecutive words of the item: ``span`` of them, or the whole item if
    it is shorter.

    Winnowing keeps the smallest gram of every window of grams.  Two texts
    that share ``span`` words share such a window, so they share its smallest
    gram, and no shared span is missed.  Each hit is extended to both sides by
    comparing the words themselves, so a clash of hashes adds nothing.

    Up to ``MAX_BROADCAST_GRAMS`` fingerprints of the items are broadcast, so
    a document's words are compared where they are read and never shuffled.
    Of more, a bitmap of fixed size is broadcast; the few document grams that
    it lets through are joined by shuffle, each with the words around it.
    Either way the texts are read once.  Null and empty texts match nothing.

    The lists are unnested with ``explode_outer``: for ``explode``, Spark adds
    a filter on the list's size and moves it below the split into words, which
    then runs once for every word.
    """
    return _search(documents, items, span).where("length is not null").select(
        *ROW_KEY, "start", "length", "item_id").distinct()


def contamination(documents: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """One row for each document: how many of its words lie in benchmark passages, and which items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any passage that
    ``find_passages`` describes), ``item_ids`` (distinct, sorted as strings)
    and ``passages`` (their first word and length).  Documents without words
    or hits get zeros and empty lists; repeated rows each get the full result.
    Items without an id count as hits but are not listed.
    """
    covered = F.expr("""
        aggregate(passages, struct(0 as reached, 0L as hit), (a, p) -> struct(
            greatest(a.reached, p.start + p.length) as reached,
            a.hit + greatest(0, p.start + p.length - greatest(a.reached, p.start)) as hit), a -> a.hit)""")
    passage = F.when(F.isnotnull("length"), F.struct("start", "length"))
    return (_search(documents, items, span).groupBy(*ROW_KEY)
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
                 F.count("n_words").cast("int").alias("copies"),
                 F.array_sort(F.collect_set(passage)).alias("passages"),
                 F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
            .select("doc_id", "n_words", covered.alias("n_hit"), "item_ids", "passages",
                    F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .drop("col"))


def drop_contaminated(documents: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """Documents that repeat no benchmark passage, with all their columns."""
    names = free_names(documents, *ROW_KEY)
    keys = [key.alias(name) for key, name in zip(row_key(), names, strict=True)]
    found = find_passages(documents, items, span).select(*ROW_KEY).distinct().toDF(*names)
    return documents.select("*", *keys).join(found, names, "left_anti").drop(*names)
