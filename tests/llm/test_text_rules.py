import random

import pytest
import tiktoken

from tillcast.llm.text_rules import RESULT, main_script, measure, repeated_words, text_rules
from tillcast.llm.token_lengths import context_limits, length_histogram
from tillcast.llm.tokenizers import SPLIT, encoder, parse_ranks, read_ranks

RANKS = read_ranks("byte_bpe_multi_50k.tiktoken")
NAMES = [field.split()[0] for field in RESULT.split(", ")]


def test_repeated_words_equal_brute_force():
    draw = random.Random(2)
    for size in range(0, 60):
        words = [draw.choice(b"a b c d".split()) for _ in range(size)]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + shift for i, run in enumerate(runs) if runs.count(run) > 1 for shift in range(3)}
        assert repeated_words(words) == len(covered)


def test_counts_of_words_symbols_and_lines():
    row = dict(zip(NAMES, measure("One twö x\n \n# $5\r\n# $5\r\n\n", RANKS), strict=True))
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"]) == (6, 14, 4, 1)
    assert row["base_failed"] and not row["kept"]


def test_verdicts():
    prose = ("The committee met on Tuesday to discuss the new bridge across the river, which has been delayed for years. Members heard "
             "from two engineers and a local farmer, who asked how trucks would reach his fields during the works. No decision was "
             "taken, but the chair promised an answer before winter and thanked everyone for coming despite the heavy rain.")
    kept = lambda text: measure(text, RANKS)[-1]
    assert kept(prose)
    assert not kept(prose.replace(" ", "$$$ ").upper())
    assert not kept("same words again " * 40) and not kept(None) and not kept("")
    assert main_script("Привет, как дела") == "cyrillic" and main_script("今天天气很好") == "east asian" and main_script("été") == "latin"


def test_column_handles_odd_rows(documents_of):
    rows = documents_of([(None, None), (1, ""), (1, "a b c"), (2, "word " * 100_000)])
    found = [r.r for r in rows.select(text_rules("text", RANKS).alias("r")).collect()]
    assert [r.n_words for r in found] == [0, 0, 3, 100_000] and not any(r.kept for r in found)


def test_context_limits_equal_brute_force(documents_of):
    draw = random.Random(4)
    texts = [None, "", "", *(" ".join(draw.choice(["tree", "xylophones", "ß"]) for _ in range(draw.choice([3, 40, 2000]))) for _ in range(80))]
    lengths = [len(encoder(RANKS).encode(text or "")) for text in texts]
    rows = context_limits(length_histogram(documents_of(list(enumerate(texts))), RANKS)).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        over = [n for n in lengths if n > r.n_tokens]
        assert (r.n_docs, r.docs_over, r.tokens_over) == (lengths.count(r.n_tokens), len(over), sum(over))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert abs(r.quantile - (1 - len(over) / len(lengths))) < 1e-9
    assert context_limits(length_histogram(documents_of([]), RANKS)).count() == 0


@pytest.mark.parametrize("text", ["a" + " " * 3000 + "b", " " * 3000, "x\n" + "\n" * 3000, "a" + "　 " * 2000 + "\tb " + " \n" * 900 + "é", "a" + "\x1c" * 2000 + " b"])
def test_long_white_space_has_the_tokens_of_the_pattern(text):
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    assert encoder(ranks).encode(text) == plain.encode_ordinary(text)


def test_millions_of_blanks_can_be_read():
    for sign in (" ", "\n"):
        assert len(encoder(read_ranks("byte_bpe_50k.tiktoken")).encode("a" + sign * 5_000_000 + "b")) > 1000
