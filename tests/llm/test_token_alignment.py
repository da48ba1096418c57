import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillcast.llm import queries, token_alignment


@pytest.fixture(scope="module")
def sides():
    files = [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") for name in (token_alignment.BYTE_BPE, token_alignment.PIECES)]
    return token_alignment._sides(*(file.read() for file in files))


def odd_texts():
    draw = random.Random(4)
    signs = " \n\t▁<>s|é中a b's12　\x1c\x85😀'll!?"
    return ["".join(draw.choice(signs) for _ in range(draw.randrange(40))) for _ in range(700)] + [
        None, "", " ", "  ", "a ", " a", "<s> <|endoftext|> </s><0x41>", "The price of tea, the price of tea.", "The price of tea, the price of tea."]


def plain_groups(texts, sides):
    """Groups of each text by whole-text encoding and the tokens' ends; none where a side loses bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_BPE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))
    for text in texts:
        tokens = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        held = [b"".join(side.content[t] for t in ids) for side, ids in zip(sides, tokens, strict=True)]
        groups = []
        if text and held[0] == held[1] == (" " + text).encode():
            ends, place, left = [], [0, 0], [0, 0]
            for side, ids in zip(sides, tokens, strict=True):
                total = 0
                ends.append([total := total + len(side.content[t]) for t in ids])
            for cut in sorted(set(ends[0]) & set(ends[1])):
                place = [e.index(cut) + 1 for e in ends]
                groups.append(tuple(ids[first:last] for ids, first, last in zip(tokens, left, place, strict=True)))
                left = place
        yield groups


def written(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


def test_groups_and_links_equal_brute_force(sides):
    texts = odd_texts()
    for groups, row in zip(plain_groups(texts, sides), token_alignment.align_texts(texts, *sides).to_pylist(), strict=True):
        pairs = Counter(a * token_alignment.BASE + b for ids in groups for a, b in product(*ids))
        assert row["groups"] == written(groups)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert dict(zip(row["pairs"], row["pair_links"], strict=True)) == pairs and row["n_links"] == pairs.total()


def test_wide_groups_are_summed_up_by_token(sides, monkeypatch):
    texts = odd_texts()
    narrow = token_alignment.align_texts(texts, *sides)
    monkeypatch.setattr(token_alignment, "WIDE", 1)
    assert token_alignment.align_texts(texts, *sides).equals(narrow)


def test_overlaps_are_all_pairs_that_share_bytes():
    import pandas as pd
    a = pd.DataFrame({"doc": [0, 0, 0, 1], "start": [0, 2, 5, 9], "end_a": [2, 5, 9, 12]})
    b = pd.DataFrame({"doc": [0, 0, 1, 1], "start": [0, 3, 9, 10], "end_b": [3, 9, 10, 12]})
    found = sorted(zip(*(token_alignment.overlaps(a, b)[name] for name in ("end_a", "end_b")), strict=True))
    spans = lambda rows: list(zip(*(rows[name] for name in rows), strict=True))
    assert found == sorted((x[2], y[2]) for x, y in product(spans(a), spans(b)) if x[1] < y[2] and y[1] < x[2])


def test_very_long_texts(sides):
    rows = token_alignment.align_texts(["a" * 300_000, " " * 1_000_000, "x\n" * 200_000], *sides).to_pylist()
    assert all(row["n_a"] and row["n_links"] >= row["n_a"] for row in rows)


@pytest.mark.parametrize("hot", [1, token_alignment.HOT_PAIRS])
def test_query_counts_links_over_the_corpus(spark, documents_of, sides, tmp_path, monkeypatch, hot):
    monkeypatch.setattr(token_alignment.with_corpus_counts, "__defaults__", (hot,))
    texts = [*odd_texts()[-40:], "tea", "price tea"]
    rows = [*((i, text) for i, text in enumerate(texts)), (None, "tea"), (3, "tea")]
    documents_of(rows).write.parquet(f"{tmp_path}/documents.parquet")
    groups = list(plain_groups([text for _, text in rows], sides))
    links = [Counter(pair for ids in g for pair in product(*ids)) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    expected = Counter((i, len(g), sum(n for p, n in found.items() if docs[p] == most[p[0]]), sum(n * docs[p] for p, n in found.items()),
                        hashlib.sha256(written(g).encode()).hexdigest() if g else "") for (i, _), g, found in zip(rows, groups, links, strict=True))
    got = queries.token_links(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.n_groups, r.n_best, r.count_sum, r.groups_sha256) for r in got) == expected


def test_empty_table(documents_of):
    assert token_alignment.with_corpus_counts(token_alignment.align(documents_of([]))).count() == 0
