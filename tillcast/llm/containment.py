"""Document fingerprints that tell how much of one text another one contains, however unequal their lengths.

A fingerprint holds every shingle hash below a fixed limit, so it grows with
the text.  Which hashes are below the limit doesn't depend on the text, so
fingerprints can be compared and merged without the texts.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
SHARE = 1 / 8
CHUNK = 1 << 16


def sketch_of(text: str | None, shingle_words: int = 5, share: float = SHARE) -> np.ndarray:
    """Distinct shingle hashes in the lowest ``share`` of their range, ascending.

    A-Z are lower-cased, words are runs without ASCII white space, and a text
    shorter than a shingle is one shingle.  A text without any hash below the
    limit keeps its smallest one, so that short texts differ.  Null and empty
    texts have no hash.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)), repeat(SEED))
    limit = np.uint64(int(share * 2**64) - 1) if share < 1 else np.uint64(2**64 - 1)
    below, least = [], np.uint64(2**64 - 1)
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, np.uint64, min(CHUNK, total - start))
        below.append(part[part <= limit])
        least = min(least, part.min())
    kept = np.unique(np.concatenate(below))
    # Half of the range is enough to tell hashes apart and keeps them positive as signed numbers.
    return np.unique((kept if len(kept) else np.array([least])) >> np.uint64(1)).astype(np.int64)


def sketch(text: Column | str, shingle_words: int = 5, share: float = SHARE) -> Column:
    """``sketch_of`` as a column: ``array<bigint>``."""
    @F.pandas_udf("array<bigint>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch_of(text, shingle_words, share) for text in texts], dtype="object")

    return hashes(text)


def merge(sketches: Column, share: float = SHARE) -> Column:
    """Sketch of several texts together, from the array of their sketches.

    It equals the sketch of all their shingles: a hash above the limit, which
    stands for a short text, stays only if there is no other.
    """
    together = F.array_sort(F.array_distinct(F.flatten(sketches)))
    below = F.filter(together, lambda value: value < int(share * 2**63))
    return F.when(F.size(below) > 0, below).otherwise(F.slice(together, 1, 1))


def containment(part: Column | str, whole: Column | str) -> Column:
    """Estimated share of one text's shingles that the other text has as well; 0 if either is empty."""
    part = F.col(part) if isinstance(part, str) else part
    return F.when(F.size(part) > 0, F.size(F.array_intersect(part, whole)) / F.size(part)).otherwise(0.0)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much of the smaller text the larger one contains, from 0 to 1.  Equal sketches, empty ones too, give 1."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    common = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.try_divide(common, F.least(F.size(a), F.size(b))), F.lit(0.0)).cast("double"))


def as_text(hashes: Column | str) -> Column:
    """The sketch as one string of 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""))
