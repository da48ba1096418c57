"""Text quality by a small convolutional network over a document's bytes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import class_odds, training_sample

CHUNK, STEP = 512, 448
STRIDE = 4
WIDTH = 2 * STRIDE
PAD = 256
BYTE_SIZE, FILTERS, HIDDEN = 8, 48, 24
AT_ONCE = 256


@dataclass
class Network:
    """Weights, and ``shift``, which moves the score from the sample's odds to those of all labels."""

    weights: dict[str, np.ndarray]
    shift: float = 0.0


def chunks_of(text: str | None) -> np.ndarray:
    """Overlapping chunks that cover all bytes of the text, the last one padded."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    count = max(1, -(-(len(data) - (CHUNK - STEP)) // STEP))
    padded = np.full((count - 1) * STEP + CHUNK, PAD, np.int16)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def _filtered(chunks: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of each filter in each chunk, and the place where it occurs."""
    blocks = w["bytes"][chunks].reshape(len(chunks), CHUNK // STRIDE, STRIDE * BYTE_SIZE)
    halves = w["filters"].reshape(2, STRIDE * BYTE_SIZE, FILTERS)
    response = (blocks @ halves[0])[:, :-1]
    response += (blocks @ halves[1])[:, 1:]
    where = response.argmax(axis=1)
    strongest = np.take_along_axis(response, where[:, None], 1)[:, 0] + w["filter_bias"]
    return np.maximum(strongest, 0), where


def _pool(hidden: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Largest and mean value over the chunks of each document."""
    sizes = np.diff(np.append(starts, len(hidden)))[:, None]
    return np.hstack([np.maximum.reduceat(hidden, starts), np.add.reduceat(hidden, starts) / sizes])


def score(texts: Sequence[str | None], network: Network) -> np.ndarray:
    """Probability of label 1 for each whole text; null counts as empty."""
    w = network.weights
    hidden, starts, waiting, held = [], [], [], 0

    def flush() -> None:
        for start in range(0, held, AT_ONCE):
            part = joined[start:start + AT_ONCE]
            hidden.append(np.maximum(_filtered(part, w)[0] @ w["hidden"] + w["hidden_bias"], 0))

    total = 0
    for number, text in enumerate(texts):
        chunks = chunks_of(text)
        starts.append(total)
        total += len(chunks)
        waiting.append(chunks)
        held += len(chunks)
        if held >= AT_ONCE or number == len(texts) - 1:
            joined = np.concatenate(waiting) if len(waiting) > 1 else chunks
            flush()
            waiting, held = [], 0
    if not starts:
        return np.zeros(0)
    logit = _pool(np.concatenate(hidden), np.array(starts)) @ w["out"] + w["out_bias"] + network.shift
    return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))


def _gradients(documents: list[np.ndarray], labels: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss; only the strongest place of each filter passes it on."""
    chunks = np.concatenate(documents)
    starts = np.cumsum([0, *map(len, documents[:-1])])
    sizes = np.array([len(d) for d in documents])
    pooled, where = _filtered(chunks, w)
    hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
    features = _pool(hidden, starts)
    error = (1 / (1 + np.exp(-np.clip(features @ w["out"] + w["out_bias"], -30, 30))) - labels) / len(labels)
    owner = np.repeat(np.arange(len(documents)), sizes)
    largest = hidden == features[owner, :HIDDEN]
    d_hidden = error[owner, None] * (largest * w["out"][:HIDDEN] + w["out"][HIDDEN:] / sizes[owner, None]) * (hidden > 0)
    d_pooled = (d_hidden @ w["hidden"].T) * (pooled > 0)
    seen = chunks[np.arange(len(chunks))[:, None, None], where[:, :, None] * STRIDE + np.arange(WIDTH)]
    values = w["bytes"][seen].reshape(len(chunks), FILTERS, -1)
    d_values = (d_pooled[:, :, None] * w["filters"].T).reshape(-1, BYTE_SIZE)
    d_bytes = np.stack([np.bincount(seen.reshape(-1), column, PAD + 1) for column in d_values.T], 1)
    d_filters = np.matmul(d_pooled.T[:, None], values.transpose(1, 0, 2))[:, 0].T
    return {"bytes": d_bytes, "filters": d_filters, "filter_bias": d_pooled.sum(0),
            "hidden": pooled.T @ d_hidden, "hidden_bias": d_hidden.sum(0),
            "out": features.T @ error, "out_bias": error.sum(keepdims=True)}


def train(sample: Sequence[tuple[str | None, int]], steps: int = 700, batch: int = 24, rate: float = 3e-3,
          most_chunks: int = 40) -> Network:
    """Fit the network to labelled texts by Adam steps on small batches.

    Of texts over ``most_chunks`` chunks, each step sees as many chunks, drawn
    over the whole text.  A sample without both labels gives a constant score
    by its odds.
    """
    draw = np.random.default_rng(7)
    normal = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
    w = {"bytes": normal(PAD + 1, BYTE_SIZE, scale=0.5), "filters": normal(WIDTH * BYTE_SIZE, FILTERS, scale=0.2),
         "filter_bias": np.zeros(FILTERS, np.float32), "hidden": normal(FILTERS, HIDDEN, scale=0.2),
         "hidden_bias": np.zeros(HIDDEN, np.float32), "out": normal(2 * HIDDEN, scale=0.1), "out_bias": np.zeros(1, np.float32)}
    labels = np.array([label for _, label in sample], np.float32)
    if len(set(labels.tolist())) < 2:
        w["out"][:] = 0
        return Network(w)
    texts = [chunks_of(text) for text, _ in sample]
    mean, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    order: list[int] = []
    for step in range(1, steps + 1):
        if len(order) < batch:
            order += draw.permutation(len(texts)).tolist()
        chosen, order = order[:batch], order[batch:]
        part = [c if len(c) <= most_chunks else c[np.sort(draw.choice(len(c), most_chunks, False))] for c in (texts[i] for i in chosen)]
        now = rate * (1 - step / (steps + 1))
        for name, gradient in _gradients(part, labels[chosen], w).items():
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.01 * (gradient**2 - square[name])
            w[name] -= (now * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return Network(w)


def fit(documents: DataFrame, labels: DataFrame, held_out: Column, rows_per_class: int = 1500,
        max_chars: int = 200_000) -> Network:
    """Learn ``labels.quality`` from a bounded sample; rows in ``held_out`` are never seen.

    The sample has up to ``rows_per_class`` texts of each label, none longer
    than ``max_chars``.  Without labels of both kinds the score follows the
    odds of the labels that there are.
    """
    sample = training_sample(documents, labels, "quality", held_out, rows_per_class, max_chars)
    network = train(sample)
    ones = sum(label for _, label in sample)
    drawn = (ones + 1) / (len(sample) - ones + 1)
    network.shift = float(np.log(class_odds(labels, "quality", held_out) / drawn))
    if ones in (0, len(sample)):
        network.shift += float(np.log(drawn))
    return network


def quality(text: Column | str, network: Network) -> Column:
    """Probability that a whole text is of good quality."""
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(score(texts.tolist(), network))

    return probability(text)
