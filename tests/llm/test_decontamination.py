import random
import re

import pytest
from pyspark.sql import functions as F

from tillcast.llm.decontamination import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, span=10):
    expected = []
    for doc_id, text in documents:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            tokens = split(item)
            size = min(span, len(tokens))
            windows = {tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        expected.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(expected, key=repr)


@pytest.fixture(scope="module")
def case():
    """Few different words, so that spans repeat, overlap and tie often."""
    draw = random.Random(5)
    text = lambda n, kinds: " ".join(draw.choice(["Das", "b", "ç", "d4", "e", "F", "g", "h"][:kinds]) for _ in range(n))
    items = [(i, text(draw.choice([10, 11, 14, 30]), 8)) for i in range(25)]
    items += [(100, "one"), (101, "short item of five words here"), (102, "seven words"), (103, ""), (104, None),
              (105, "e e e e e e e e e e e e e"), (3, items[3][1]), (3, text(12, 8))]
    documents = [(i, text(draw.choice([0, 1, 9, 10, 40, 300]), draw.choice([1, 2, 8]))) for i in range(60)]
    for i in range(60, 120):
        words = items[draw.randrange(25)][1].split()
        cut = words[draw.randrange(5):][:draw.randrange(5, 30)]
        documents.append((i, f"{text(20, 8)} {', '.join(cut)}! {text(15, 8)}"))
    documents += [(500, "a ONE-word item"), (501, "A short; item of five\nwords here."), (502, None), (503, ""),
                  (504, "seven words"), (505, "e " * 5000), (505, "e " * 5000), (None, items[0][1])]
    return documents, items


def test_equals_brute_force(spark, documents_of, case):
    documents, items = case
    table = spark.createDataFrame(items, "item_id int, text string")
    rows = contamination(documents_of(documents), table).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows), key=repr)
    assert got == brute_force(documents, items)


def test_fingerprints_joined_by_shuffle_give_the_same(spark, documents_of, case, monkeypatch):
    documents, items = case
    monkeypatch.setattr("tillcast.llm.decontamination.MAX_BROADCAST_GRAMS", 40)
    table = spark.createDataFrame(items, "item_id int, text string")
    rows = contamination(documents_of(documents), table).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows), key=repr) == brute_force(documents, items)


def test_clean_documents_keep_their_columns(spark, documents_of, case):
    documents, items = case
    table = spark.createDataFrame(items, "item_id int, text string")
    source = documents_of(documents)
    kept = drop_contaminated(source, table)
    assert kept.columns == source.columns
    clean = [row[0] for row in brute_force(documents, items) if row[2] == 0]
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(clean, key=repr)


def test_empty_tables(spark, documents_of):
    none = spark.createDataFrame([], "item_id int, text string")
    assert contamination(documents_of([]), none).count() == 0
    [row] = contamination(documents_of([(1, "any words")]), none).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])


def test_a_million_fingerprints_need_one_pass_over_the_documents(spark, documents_of, tmp_path):
    """Made-up items of 1,200,000 numbered words in all, and documents that hold one passage each."""
    numbered = F.array_join(F.transform(F.sequence(F.col("id") * 3000, F.col("id") * 3000 + 2999), lambda i: F.concat(F.lit("w"), i)), " ")
    items = spark.range(400).select(F.col("id").alias("item_id"), numbered.alias("text"))
    rows = [(i, "some words before " + " ".join(f"w{i * 3000 + 40 + k}" for k in range(10 - i % 2)) + " and after") for i in range(50)]
    documents_of(rows).write.parquet(str(tmp_path / "documents"))
    found = contamination(spark.read.parquet(str(tmp_path / "documents")), items, span=10)
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in found.collect()} == {i: (0, []) if i % 2 else (10, [str(i)]) for i in range(50)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("n_chars") <= 1 and "Union" not in plan
