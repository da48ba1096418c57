"""How many tokens a corpus has under every context limit, from one exact histogram."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tokenizers import clean, encoder

BAND = 1024


def token_count(text: Column | str, ranks: bytes) -> Column:
    """Number of tokens of the whole text; null and empty texts have none."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(ranks).encode
        return pd.Series([len(encode(clean(text))) for text in texts], dtype="int64")

    return count(text)


def length_histogram(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``n_tokens, n_docs``: how many documents have each encoded length."""
    return (documents.select(token_count(F.col("text"), ranks).alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps of the corpus, one row for each length that occurs.

    ``n_tokens`` is the limit.  ``docs_over`` and ``tokens_over`` count the
    documents longer than the limit and their tokens; ``truncated_tokens`` is
    the corpus total once every document is cut at the limit; ``quantile`` is
    the share of documents that fit.  The largest limit gives the totals.

    The sums over all longer documents are made within bands of lengths and
    over the bands' totals, so no task sorts all lengths.  An empty histogram
    gives an empty result.
    """
    banded = histogram.select("n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
                              F.expr(f"n_tokens div {BAND}").alias("band"))
    longer_bands = Window.partitionBy(F.lit(0)).orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    bands = (banded.groupBy("band").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("held"))
             .select("band", *(F.coalesce(F.sum(c).over(longer_bands), F.lit(0)).alias(f"{c}_above") for c in ("docs", "held")),
                     F.sum("docs").over(everything).alias("all_docs"), F.sum("held").over(everything).alias("all_tokens")))
    longer = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = banded.select("band", "n_tokens", "n_docs", *(
        F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_in_band") for c in ("n_docs", "tokens")))
    over = sums.join(bands, "band").withColumns({
        "docs_over": F.col("n_docs_in_band") + F.col("docs_above"),
        "tokens_over": F.col("tokens_in_band") + F.col("held_above")})
    return over.select("n_tokens", "n_docs", "docs_over", "tokens_over",
                       (F.col("all_tokens") - F.col("tokens_over") + F.col("n_tokens") * F.col("docs_over")).alias("truncated_tokens"),
                       (1 - F.col("docs_over") / F.col("all_docs")).alias("quantile"))
