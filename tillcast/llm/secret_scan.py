"""Secrets in text: fixed patterns, and values near credential words that would take many guesses."""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate
from math import log10

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.llm.tokenizers import parse_ranks

#: Patterns by kind, with the group that holds the secret and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Up to four words in a row that announce a credential, and the value that follows the last.
CONTEXT = re.compile(r"""(?:(?:pass(?:word|wd|phrase|code)|(?<![a-z])pass(?=["'`]?\x20{0,3}[:=])|pwd|secret|token|credential"""
                     r"""|(?:api|access|private)[ _-]?key)s?["'`]?\x20{0,3}(?:\x20is\x20|\x20was\x20|:=|=>|[:=])"""
                     r"""[\x20\t]{0,8}(?:\r?\n[\x20\t]{0,8})?["'`]?){1,4}([^\s"'`<>]{6,})""", re.IGNORECASE | re.ASCII)
#: Parts of words, one of which every match of ``assign`` and ``CONTEXT`` holds.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key")
KINDS = (*PATTERNS, "guess")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)?\d\d)")
WALKS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "0123456789",
         "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm")
NEXT_KEYS = {pair for walk in WALKS for line in (walk, walk[::-1]) for pair in zip(line, line[1:], strict=False)}
SWAPS = str.maketrans("013457@$!", "oieastasi")
LONGEST_WORD = 20
#: Guesses (log10) from which an announced value counts: most random passwords of six characters take more, most ordinary words fewer.
LEAST_GUESSES = 6.5


def _one_case(value: str) -> bool:
    return value in (value.lower(), value.upper(), value.capitalize())


@lru_cache(maxsize=2)
def word_guesses(ranks: bytes) -> dict[str, float]:
    """Guesses (log10) for each word of a vocabulary that is ordered by frequency."""
    found: dict[str, float] = {}
    for token, rank in parse_ranks(ranks).items():
        word = token.decode("utf-8", "ignore").strip().lower()
        if len(word) >= 3 and word.isalpha():
            found[word] = min(found.get(word, 9.0), log10(rank + 1))
    return found


def _alphabet(char: str, letters: int) -> float:
    """Guesses (log10) for one character that follows no pattern."""
    if char.isdigit():
        return 1.0
    return log10(letters) if char.isalpha() and char.isascii() else log10(33)


def guess_cost(value: str, words: dict[str, float]) -> float:
    """Guesses (log10) that the cheapest way to build the value takes.

    The value is cut into words, dates, repeats of a character, keyboard walks
    and single characters; costs add up, and dynamic programming finds the cut
    with the smallest sum.  Capitals and digits for letters double a word's cost.
    Single letters are one of 52 in a value that mixes both cases.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    plain = lower.translate(SWAPS)
    letters = 26 if _one_case(value) else 52
    best = [0.0] + [float("inf")] * len(value)
    for start in range(len(value)):
        here = best[start]
        options = [(start + 1, _alphabet(value[start], letters))]
        for end in range(start + 3, min(len(value), start + LONGEST_WORD) + 1):
            for form in (lower, plain):
                if (guesses := words.get(form[start:end])) is not None:
                    extra = log10(2) * ((value[start:end] != lower[start:end]) + (form[start:end] != lower[start:end]))
                    options.append((end, guesses + extra))
        if value[start].isdigit() and (date := DATE.match(value, start)):
            options.append((date.end(), log10(365 * 100) if date.end() - start > 4 else 2.0))
        for follows in (lambda a, b: a == b, lambda a, b: (a, b) in NEXT_KEYS):
            end = start + 1
            while end < len(value) and end - start < 64 and follows(lower[end - 1], lower[end]):
                end += 1
            if end - start >= 3:
                options.append((end, log10(94 * (end - start))))
        for end, guesses in options:
            best[end] = min(best[end], here + guesses)
    return best[-1]


def find_secrets(text: str | None, words: dict[str, float], least_guesses: float = LEAST_GUESSES) -> list[tuple[str, int, int, float]]:
    """Spans ``(kind, start, end, guesses)`` in code points, by start and then kind.

    Every match of a pattern counts whatever its value.  A value announced by
    a credential word is added as kind ``guess`` if it takes at least
    10 ** ``least_guesses`` guesses and no pattern covers it yet.  Letters of
    one case may be a word that the vocabulary lacks, so they need ten times as many.
    """
    text = text or ""
    spans = []
    lower = text.lower()
    hinted = any(hint in lower for hint in HINTS)
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "assign" and not hinted:
            continue
        spans += [(kind, *match.span(), guess_cost(match[group], words))
                  for match in pattern.finditer(text) if len(match[group]) >= least]
    known = sorted((start, end) for _, start, end, _ in spans)
    reached = [0, *accumulate((end for _, end in known), max)]
    for match in CONTEXT.finditer(text) if hinted else ():
        value = match[1].rstrip(".,;:!?)")
        start, end = match.start(1), match.start(1) + len(value)
        if len(value) < 6 or reached[bisect_left(known, (end,))] > start:
            continue
        if (guesses := guess_cost(value, words)) >= least_guesses + (value.isalpha() and _one_case(value)):
            spans.append(("guess", start, end, guesses))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def secrets(text: Column | str, ranks: bytes, least_guesses: float = LEAST_GUESSES) -> Column:
    """``find_secrets`` as a column: an array of structs, empty for null and empty texts."""
    @F.pandas_udf("array<struct<kind:string,start:int,end:int,guesses:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        words = word_guesses(ranks)
        return pd.Series([[dict(zip(("kind", "start", "end", "guesses"), span, strict=True))
                           for span in find_secrets(text, words, least_guesses)] for text in texts], dtype="object")

    return scan(text)
