import random

import xxhash
from pyspark.sql import functions as F

from tillcast.llm import containment


def plain_sketch(text, share=1 / 8):
    words = (text or "").encode().lower().split()
    size = min(5, len(words))
    hashes = {xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)} if words else set()
    return sorted({h >> 1 for h in hashes if h < share * 2**64} or {h >> 1 for h in sorted(hashes)[:1]})


def sample_texts():
    draw = random.Random(2)
    words = [f"w{draw.randrange(5000)}" for _ in range(70_000)]
    return [None, "", " \n", "One", "one", "É a b c d e", "word " * 3000, " ".join(words), " ".join(words[:2000]), " ".join(words[1000:1200])]


def test_sketch_holds_every_hash_below_the_limit():
    for text in sample_texts():
        assert containment.sketch_of(text).tolist() == plain_sketch(text)
        assert containment.sketch_of(text, share=1).tolist() == plain_sketch(text, 1)


def test_containment_of_unequal_texts(spark):
    texts = sample_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", containment.sketch("text").alias("s"))
    rows = rows.join(rows.select(F.col("id").alias("other"), F.col("s").alias("t"))).select(
        "id", "other", containment.containment("s", "t").alias("share"), containment.likeness("s", "t").alias("like"))
    found = {(r.id, r.other): (r.share, r.like) for r in rows.collect()}
    assert found[8, 7][0] == 1 and found[7, 8][0] < 0.1 and found[7, 8][1] == 1
    assert found[9, 8] == (1, 1) and found[9, 6] == (0, 0)
    assert found[0, 1] == (0, 1) and found[0, 7] == (0, 0) and found[3, 4] == (1, 1)
    assert all(0 <= share <= 1 and like == found[b, a][1] for (a, b), (share, like) in found.items())


def test_merged_sketches_are_the_sketch_of_all_shingles(spark):
    groups = [["one", "two"], ["a b c d e f g h i j", "one"], [None, "one"], [None], sample_texts()]
    rows = spark.createDataFrame([(i, t) for i, g in enumerate(groups) for t in g], "id int, text string")
    merged = rows.groupBy("id").agg(containment.merge(F.collect_list(containment.sketch("text"))).alias("s"))
    for row in merged.collect():
        hashes = {h for text in groups[row.id] for h in plain_sketch(text, 1)}
        assert row.s == (sorted(h for h in hashes if h < 2**60) or sorted(hashes)[:1])


def test_text_form(spark):
    row = spark.range(1).select(containment.as_text(F.array(F.lit(1), F.lit(2**62))).alias("a"), containment.as_text(F.array().cast("array<bigint>")).alias("b")).first()
    assert row.a == f"{1:016x}{2**62:016x}" and row.b == ""
