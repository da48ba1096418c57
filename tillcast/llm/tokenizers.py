"""Byte-pair vocabularies for use inside Spark tasks."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = 1000
#: White space as the pattern understands it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


def read_ranks(file_name: str, folder: str | None = None) -> bytes:
    """Content of a rank file, read where the job is planned; tasks get it with their function.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, lowest for the most frequent."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Encoder:
    """A byte-pair tokenizer that reads any text, however long its white space."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._split = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token ids of the text as ``SPLIT`` defines them.

        The pattern runs out of stack on about a million blanks.  It makes one
        piece of a run of white space, without the last sign if more text
        follows, so long runs are cut out and encoded as that piece.
        """
        if len(text) < LONG_RUN:
            return self._split.encode_ordinary(text)
        tokens, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            tokens += self._split.encode_ordinary(text[start:run.start()])
            tokens += self._whole.encode_ordinary(text[run.start():end])
            start = end
        return tokens + self._split.encode_ordinary(text[start:])


@lru_cache(maxsize=4)
def encoder(content: bytes) -> Encoder:
    """The tokenizer of a rank file, built once in each Python process."""
    return Encoder(parse_ranks(content))


def clean(text: str | None) -> str:
    """The text as UTF-8 can hold it; null is empty."""
    return (text or "").encode("utf-8", "replace").decode("utf-8")
