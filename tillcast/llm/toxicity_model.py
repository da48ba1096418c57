"""Toxicity by boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import class_odds, training_sample

WORD = re.compile(r"\w+")
#: Bytes of letters (all those beyond ASCII count), and of signs that stand in for letters.
LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
STAND_INS = np.array([chr(b) in "*@$!#0123456789" for b in range(256)])
#: Common English insults; those of other languages are learned from the labels.
INSULTS = frozenset("""
    arrogant ass asshole bastard bitch brainless clown coward creep cretin crap damn despicable dirtbag disgusting douche dumb
    dumbass dunce fool freak garbage hate hateful idiot idiotic ignorant imbecile inferior jerk kill liar loser lunatic maggot
    moron moronic nasty pathetic parasite pig pervert psycho repulsive retard retarded rotten scum scumbag shit shut sick slut
    stupid subhuman suck sucks trash ugly useless vermin vile weak whore worm worthless
    """.split())
#: Words that address a reader: English, German, French, Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi ton ta tes vous votre vos tú ti te usted ustedes".split())
STEMS = range(4, 8)
NEAR = 5
FEATURES = 13
BINS = 32


@dataclass
class Tree:
    """A complete tree: the feature and bin of each inner node, and the value of each leaf."""

    features: np.ndarray
    bins: np.ndarray
    leaves: np.ndarray


@dataclass
class Model:
    """Terms learned from the labels, boosted trees, and the steps from their sum to a probability."""

    terms: frozenset[str] = frozenset()
    edges: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, 0)))
    trees: list[Tree] = field(default_factory=list)
    steps: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.full(1, 0.5))


def _terms(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return ["=" + word, *(word[:size] for size in STEMS if len(word) >= size)]


class Learned(dict):
    """Whether words begin with or equal a learned term; answers are kept, up to a bounded number."""

    def __init__(self, terms: frozenset[str], most: int = 300_000):
        super().__init__()
        self.terms, self.most = terms, most

    def __missing__(self, word: str) -> bool:
        if len(self) >= self.most:
            self.clear()
        self[word] = known = not self.terms.isdisjoint(_terms(word))
        return known


def learn_terms(texts: Sequence[str | None], labels: Sequence[int], most: int = 500, least_documents: int = 4) -> frozenset[str]:
    """Words and beginnings of words that toxic texts hold far more often than others."""
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels, strict=True):
        seen[label].update({term for word in set(WORD.findall((text or "").lower())) for term in _terms(word)})
    toxic, clean = max(1, sum(labels)), max(1, len(labels) - sum(labels))
    ratio = {term: (count / toxic) / ((seen[0][term] + 0.5) / clean) for term, count in seen[1].items()
             if count >= max(least_documents, toxic // 100)}
    return frozenset(sorted((t for t, r in ratio.items() if r >= 10), key=lambda t: (-seen[1][t], t))[:most])


def features_of(text: str | None, known: Learned) -> list[float]:
    """Densities of insults and learned terms, closeness to second persons, capitals, punctuation and hidden letters."""
    text = text or ""
    words = WORD.findall(text.lower())
    total, size = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    insults = {word: n for word, n in counts.items() if word in INSULTS}
    learned = {word: n for word, n in counts.items() if known[word]}
    close = 0
    if insults or learned:
        persons = [i for i, word in enumerate(words) if word in SECOND_PERSON]
        hits = [i for i, word in enumerate(words) if word in insults or word in learned]
        if persons:
            at = np.searchsorted(persons, hits)
            padded = np.array([-10**9, *persons, 10**9])
            close = int((np.minimum(padded[at + 1] - hits, hits - padded[at]) <= NEAR).sum())
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    ascii_counts = np.bincount(data, minlength=256)
    letter = LETTERS[data]
    hidden = letter[:-2] & STAND_INS[data[1:-1]] & letter[2:]
    same = (data[1:] == data[:-1]) & letter[1:]
    runs = same[:-2] & same[1:-1] & same[2:]
    return [sum(insults.values()), 100 * sum(insults.values()) / total, len(insults),
            sum(learned.values()), 100 * sum(learned.values()) / total, len(learned),
            close, sum(counts[p] for p in SECOND_PERSON) / total,
            ascii_counts[65:91].sum() / size, (ascii_counts[33] + ascii_counts[63]) / size,
            hidden.sum() / total, runs.sum() / total, np.log1p(len(words))]


def _grow(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, rate: float) -> tuple[Tree, np.ndarray]:
    """One tree on the gradient of the log loss, split level by level; returns it with each row's value."""
    node = np.zeros(len(binned), np.int64)
    features, bins = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, BINS, np.int64)
    for level in range(depth):
        first, width = 2**level - 1, 2**level
        local = node - first
        best = np.full(width, 1e-6)
        for feature in range(binned.shape[1]):
            cell = local * BINS + binned[:, feature]
            g, h = (np.bincount(cell, v, width * BINS).reshape(width, BINS).cumsum(1) for v in (gradient, weight))
            all_g, all_h = g[:, -1:], h[:, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            at = gain.argmax(1)
            better = gain[np.arange(width), at] > best
            best[better] = gain[np.arange(width), at][better]
            features[first:first + width][better], bins[first:first + width][better] = feature, at[better]
        node = 2 * node + 1 + (binned[np.arange(len(binned)), features[node]] > bins[node])
    leaf = node - (2**depth - 1)
    g, h = (np.bincount(leaf, v, 2**depth) for v in (gradient, weight))
    leaves = rate * g / (h + 1)
    return Tree(features, bins, leaves), leaves[leaf]


def _binned(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, values.T, strict=True)], 1)


def boost(values: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.15) -> tuple[np.ndarray, list[Tree]]:
    """Bin edges and boosted trees for the log loss."""
    edges = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="nearest").T
    edges[:6, 0] = 0
    edges = np.sort(edges, axis=1)
    binned, total, trees = _binned(values, edges), np.zeros(len(labels)), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        tree, step = _grow(binned, labels - chance, chance * (1 - chance) * 4, depth, rate * 4)
        trees.append(tree)
        total += step
    return edges, trees


def _sum_of_trees(values: np.ndarray, edges: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
    binned, rows, total = _binned(values, edges), np.arange(len(values)), np.zeros(len(values))
    for tree in trees:
        node = np.zeros(len(values), np.int64)
        while len(node) and node[0] < len(tree.features):
            node = 2 * node + 1 + (binned[rows, tree.features[node]] > tree.bins[node])
        total += tree.leaves[node - len(tree.features)]
    return total


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps closest to the labels: neighbours that fall are pooled until none does."""
    pools: list[list[float]] = []
    for x in sorted(set(scores.tolist())):
        at = scores == x
        pools.append([x, float((labels[at] * weights[at]).sum()), float(weights[at].sum())])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1][1] += last[1]
            pools[-1][2] += last[2]
            pools[-1][0] = last[0]
    ends, hits, sizes = np.array(pools).T
    return ends, (hits + 0.01) / (sizes + 0.02)


def train(sample: Sequence[tuple[str | None, int]], odds: float | None = None, folds: int = 4) -> Model:
    """Fit terms, trees and calibration to labelled texts.

    Each text's features for fitting use terms learned from the other folds,
    and the calibration uses trees fitted to the other folds, so neither sees
    how well a text fits itself.  ``odds`` are those of label 1 outside the
    sample.  Without both labels the score is the share of label 1.
    """
    texts, labels = [t for t, _ in sample], np.array([label for _, label in sample], np.int64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    if labels.sum() in (0, len(labels)):
        return Model(steps=(np.zeros(1), np.full(1, share)))
    fold = np.arange(len(labels)) % folds
    values = np.zeros((len(labels), FEATURES))
    for number in range(folds):
        others = np.flatnonzero(fold != number)
        known = Learned(learn_terms([texts[i] for i in others], labels[others].tolist()))
        for i in np.flatnonzero(fold == number):
            values[i] = features_of(texts[i], known)
    scores = np.zeros(len(labels))
    for number in range(folds):
        scores[fold == number] = _sum_of_trees(values[fold == number], *boost(values[fold != number], labels[fold != number]))
    drawn = labels.sum() / (len(labels) - labels.sum())
    weights = np.where(labels == 1, 1.0 if odds is None else odds / drawn, 1.0)
    edges, trees = boost(values, labels)
    return Model(learn_terms(texts, labels.tolist()), edges, trees, isotonic(scores, labels, weights))


def score(texts: Sequence[str | None], model: Model) -> np.ndarray:
    """Probability of label 1 for each whole text; null counts as empty."""
    if not len(texts) or not model.trees:
        return np.full(len(texts), model.steps[1][0])
    known = Learned(model.terms)
    values = np.array([features_of(text, known) for text in texts])
    ends, chances = model.steps
    return np.interp(_sum_of_trees(values, model.edges, model.trees), ends, chances)


def fit(documents: DataFrame, labels: DataFrame, held_out: Column, rows_per_class: int = 1500,
        max_chars: int = 200_000) -> Model:
    """Learn ``labels.toxic`` from a bounded sample; rows in ``held_out`` are never seen.

    The sample has up to ``rows_per_class`` texts of each label, none longer
    than ``max_chars``.
    """
    sample = training_sample(documents, labels, "toxic", held_out, rows_per_class, max_chars)
    return train(sample, class_odds(labels, "toxic", held_out))


def toxicity(text: Column | str, model: Model) -> Column:
    """Probability that a whole text is toxic."""
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(score(texts.tolist(), model))

    return probability(text)
