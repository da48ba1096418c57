"""Quality rules: how well a public vocabulary fits a text, beside counts of words, lines and repeats."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.llm.tokenizers import clean, encoder, parse_ranks

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
          "chars_per_token double, fallback_share double, token_entropy double, script string, base_failed boolean, kept boolean")


@dataclass(frozen=True)
class Band:
    """What a text in one script must show: bounds on characters per token, byte fallback and entropy (bits per token)."""

    chars_per_token: tuple[float, float]
    fallback_share: float
    token_entropy: float


#: First code point of each block of scripts, with the script's name.
BLOCKS = ((0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "other"), (0x3040, "east asian"),
          (0xD7B0, "other"), (0x20000, "east asian"), (0x32000, "other"))
#: Texts outside Latin script fall into bytes more often, as public vocabularies hold fewer of their words.
BANDS = {
    "latin": Band((2.05, 8.0), 0.1, 5.0),
    "greek": Band((0.6, 6.0), 0.7, 4.0),
    "cyrillic": Band((0.6, 7.0), 0.7, 4.0),
    "east asian": Band((0.3, 4.0), 0.9, 4.0),
    "other": Band((0.25, 7.0), 0.95, 3.5),
}


def main_script(text: str) -> str:
    """The script that most letters and marks of the text belong to; ASCII letters are Latin."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4") if not text.isascii() else np.zeros(0)
    beyond = points[points >= BLOCKS[1][0]]
    if not len(beyond):
        return BLOCKS[0][1]
    letters = ((points | 32) - 97 < 26).sum() + ((points >= 0xC0) & (points < BLOCKS[1][0])).sum()
    counts = Counter({BLOCKS[0][1]: int(letters)})
    blocks = np.bincount(np.searchsorted([first for first, _ in BLOCKS], beyond, "right"), minlength=len(BLOCKS) + 1)
    for (_, name), count in zip(BLOCKS, blocks[1:], strict=True):
        counts[name] += int(count)
    return counts.most_common(1)[0][0]


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three words that occur at least twice in the text."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    again = np.fromiter((counts[run] > 1 for run in runs), bool, len(runs))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(runs) + shift] |= again
    return int(covered.sum())


def fertility(text: str, ranks: bytes) -> tuple[int, float, float, float]:
    """Tokens, characters per token, share of tokens that are parts of a character, and entropy of the tokens in bits."""
    tokens = np.array(encoder(ranks).encode(text), np.int64)
    if not len(tokens):
        return 0, 0.0, 0.0, 0.0
    kinds, counts = np.unique(tokens, return_counts=True)
    parts = int(counts[_parts(ranks)[kinds]].sum())
    shares = counts / len(tokens)
    return len(tokens), len(text) / len(tokens), parts / len(tokens), float(-(shares * np.log2(shares)).sum())


@lru_cache(maxsize=4)
def _parts(ranks: bytes) -> np.ndarray:
    """For each token id, whether its bytes hold less than a whole character."""
    tokens = parse_ranks(ranks)
    parts = np.zeros(max(tokens.values()) + 1, bool)
    for content, token in tokens.items():
        parts[token] = content.decode("utf-8", "ignore").encode() != content
    return parts


def measure(text: str | None, ranks: bytes) -> tuple:
    """All fields of ``RESULT`` for one text."""
    text = clean(text)
    words = text.encode().split()
    lines = Counter(line for line in text.split("\n") if line.strip(SPACES))
    repeats = repeated_words(words)
    tokens, length, parts, entropy = fertility(text, ranks)
    script = main_script(text)
    band = BANDS[script]
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    fits = (band.chars_per_token[0] <= length <= band.chars_per_token[1]
            and parts <= band.fallback_share and entropy >= band.token_entropy)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            lines.total() - len(lines), repeats, tokens, length, parts, entropy, script, failed, fits and not failed)


def text_rules(text: Column | str, ranks: bytes) -> Column:
    """Struct of counts, vocabulary fit and verdict for a whole text; null counts as empty and is rejected."""
    names = [field.split()[0] for field in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def rules(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(text, ranks) for text in texts], columns=names)

    return rules(text)
