import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import quality_model, toxicity_model
from tillcast.llm.common import in_fold, training_sample

GOOD = "the river ran past old stone houses while people carried bread and talked about rain in early spring".split()


def texts(count, spoil, seed):
    """Made-up texts, every second one spoiled."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = [draw.choice(GOOD) for _ in range(draw.choice([20, 80, 400]))]
        rows.append((" ".join(spoil(words, draw) if i % 2 else words), i % 2))
    return rows


def junk(words, draw):
    return [word.upper() + draw.choice(["###", "!!", "$$$"]) for word in words]


def insulting(words, draw):
    for _ in range(3 + len(words) // 40):
        words.insert(draw.randrange(len(words)), draw.choice(["you idiot", "moron", "worthless scum"]))
    return words


@pytest.mark.parametrize("model, spoil", [(quality_model, junk), (toxicity_model, insulting)])
def test_held_out_accuracy(model, spoil):
    fitted = model.train(texts(160, spoil, 1))
    unseen = texts(80, spoil, 2)
    found = model.score([text for text, _ in unseen], fitted) >= 0.5
    assert np.mean(found == np.array([label for _, label in unseen])) >= 0.95


def test_whole_text_is_scored():
    fitted = quality_model.train(texts(160, junk, 1))
    clean = " ".join(GOOD * 400)
    spoiled = clean + " " + " ".join(junk(GOOD * 400, random.Random(1)))
    before, after = quality_model.score([clean, spoiled], fitted)
    assert before < 0.5 and after > before
    long = "a" * 700_000
    assert np.allclose(quality_model.score([long, "b", None, ""], fitted)[1:3], quality_model.score(["b", ""], fitted))


def test_isotonic_steps_rise():
    draw = np.random.default_rng(1)
    scores = draw.normal(size=300)
    ends, chances = toxicity_model.isotonic(scores, (scores + draw.normal(size=300) > 0).astype(int), np.ones(300))
    assert (np.diff(ends) > 0).all() and (np.diff(chances) >= -0.02).all() and 0 <= chances.min() <= chances.max() <= 1


@pytest.mark.parametrize("model, label, column", [(quality_model, "quality", quality_model.quality), (toxicity_model, "toxic", toxicity_model.toxicity)])
def test_fit_on_tables(spark, documents_of, model, label, column):
    documents = documents_of([(i, "words " * (i % 9)) for i in range(30)] + [(None, None), (3, "again")])
    for values in ([], [(1, 1)], [(i, i % 2) for i in range(20)] + [(21, None)]):
        labels = spark.createDataFrame(values, f"doc_id long, {label} int")
        fitted = model.fit(documents, labels, in_fold("doc_id", 3, 1))
        scores = [r.score for r in documents.select(column(F.col("text"), fitted).alias("score")).collect()]
        assert len(scores) == 32 and all(0 <= score <= 1 for score in scores)


def test_a_repeated_id_gives_one_text(spark, documents_of):
    documents = documents_of([(1, f"text {i}") for i in range(50)] + [(2, "other")])
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")
    assert training_sample(documents, labels, "quality", F.lit(False), 10, 100) == [("text 0", 0), ("other", 1)]
