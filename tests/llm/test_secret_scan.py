import random
import string
import time

import pytest

from tillcast.llm.secret_scan import find_secrets, guess_cost, secrets, word_guesses
from tillcast.llm.tokenizers import read_ranks

RANKS = read_ranks("byte_bpe_50k.tiktoken")
WORDS = word_guesses(RANKS)

# All credentials here are made up for the tests.


@pytest.mark.parametrize("weak, strong", [
    ("password1", "pqkzwvxm1"), ("monkey2019", "mzkqey7351"), ("aaaaaaaaaa", "akqzjwpxvb"), ("qwertyuiop", "qpwoeirutyz"),
    ("19990412", "73914826"), ("Summer", "Qzxvkj")])
def test_patterns_take_fewer_guesses(weak, strong):
    assert guess_cost(weak, WORDS) + 1 < guess_cost(strong, WORDS)


def test_spans_follow_the_patterns():
    text = 'é API_Key: "abcdefghijkl" token=short secret=token:abcdefghijklmn AKIAABCDEFGHIJKLMN 0123456789abcdef0'
    got = [(kind, text[start:end]) for kind, start, end, _ in find_secrets(text, WORDS)]
    assert got == [("assign", 'API_Key: "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef0")]


def test_hard_values_near_credential_words_are_added():
    spans = lambda text: [text[start:end] for kind, start, end, _ in find_secrets(text, WORDS) if kind == "guess"]
    assert spans("The password is v9$Kq2!xZ#, keep it.") == ["v9$Kq2!xZ#"]
    assert spans("The password is required, and the token: monkey12") == []
    assert spans("Number v9$Kq2!xZ# is no credential") == []


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_letters])
def test_short_random_passwords_are_found_and_words_are_not(letters):
    draw = random.Random(3)
    found = lambda value: bool(find_secrets(f"The password is {value} for now", WORDS))
    for length, least in ((6, 0.85), (7, 0.97), (8, 0.99), (9, 0.99), (10, 0.99), (11, 0.99)):
        made_up = ["".join(draw.choices(letters + string.digits, k=length)) for _ in range(500)]
        assert sum(map(found, made_up)) >= least * len(made_up)
    words = "required missing invalid optional expired encrypted rotated Summer2024 password1 localhost unchanged forgotten generated"
    assert not any(map(found, words.split()))


def test_column_handles_odd_rows(documents_of):
    rows = documents_of([(1, None), (2, ""), (None, "passwd=abcdefghijkl9"), (3, "x" * 200_000 + " token=abcdefghijkl9")])
    found = {r.doc_id: r.found for r in rows.select("doc_id", secrets("text", RANKS).alias("found")).collect()}
    assert found[1] == found[2] == []
    assert [s.start for s in found[None]] == [0] and [s.start for s in found[3]] == [200_001]


def test_announced_values_in_every_layout():
    """Made-up credentials after short names, tabs, line breaks and a second credential word."""
    for text, value in [("DB_PASS=zX9kQ2mw", "zX9kQ2mw"), ("pass: zX9kQ2mw", "zX9kQ2mw"), ("password:\tzX9kQ2mw", "zX9kQ2mw"),
                        ("password:\n  zX9kQ2mw\n", "zX9kQ2mw"), ("password:\r\nzX9kQ2mw", "zX9kQ2mw"),
                        ("password: secret: x9$Kq2!xZ#", "x9$Kq2!xZ#"), ("password: secret: token: x9$Kq2!xZ#", "x9$Kq2!xZ#")]:
        assert [text[start:end] for kind, start, end, _ in find_secrets(text, WORDS) if kind == "guess"] == [value], text
    for text in ("the compass: zX9kQ2mw", "the pass was zX9kQ2mw", "password:\n\nzX9kQ2mw"):
        assert find_secrets(text, WORDS) == []


@pytest.mark.parametrize("piece", ["token:", "password: secret: ", "token=abcdefghijkl9 pass=zX9kQ2mw ", "pass:\n"])
def test_long_texts_full_of_credential_words_take_linear_time(piece):
    started = time.process_time()
    find_secrets(piece * (200_000 // len(piece)), WORDS)
    assert time.process_time() - started < 30
