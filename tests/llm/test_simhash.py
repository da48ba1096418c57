import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tillcast.llm.simhash import _links, covering_masks, drop_near_duplicates, fingerprint_of, near_duplicates


def slow_fingerprint(text):
    words = [w for w in "".join(c if c not in "\t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in (None, "", " \n", "One", "one TWO", "É a b c d", "a b c a b c a b c", "x y\tz\vw\fv\ru" * 9):
        assert fingerprint_of(text) % 2**64 == slow_fingerprint(text)


def test_long_text_is_read_to_its_end():
    text = "word " * 70_000
    assert fingerprint_of(text + "another end") != fingerprint_of(text) or slow_fingerprint(text + "another end") == slow_fingerprint(text)
    assert fingerprint_of("a b c " * 50_000) % 2**64 == slow_fingerprint("a b c " * 50_000)


def test_some_mask_misses_any_two_bits():
    masks = covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def brute_force(rows):
    prints = {}
    for doc_id, text in rows:
        prints.setdefault(slow_fingerprint(text), []).append(doc_id)
    left, groups = set(prints), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            one = todo.pop()
            group.add(one)
            near = {p for p in left if (p ^ one).bit_count() <= 2}
            left -= near
            todo += near
        groups.append(group)
    return {p: min((i for q in g for i in prints[q] if i is not None), default=None) for g in groups for p in g}


def rows_with_chains():
    """Long texts whose copies differ in one word each, so that groups form chains of close fingerprints."""
    draw = random.Random(3)
    rows, number = [], 0
    for _ in range(12):
        words = [draw.choice("abcdefghijklmnopqrstuvwxyz") + str(draw.randrange(90)) for _ in range(400)]
        for _ in range(25):
            words[draw.randrange(400)] = "changed" + str(draw.randrange(99))
            rows.append((number := number + 1, " ".join(words)))
    return [*rows, (900, None), (901, ""), (902, "lone"), (902, "lone"), (None, "lone"), (None, "no id here at all")]


def test_groups_equal_brute_force(documents_of):
    rows = rows_with_chains()
    expected = brute_force(rows)
    got = near_duplicates(documents_of(rows)).collect()
    assert len(got) == len(rows)
    assert len({r.component_id for r in got}) < len({r.print for r in got})
    assert all(expected[r.print % 2**64] == r.component_id for r in got)


def test_one_document_of_each_group_stays(documents_of):
    rows = rows_with_chains()
    kept = drop_near_duplicates(documents_of(rows))
    assert kept.columns == documents_of([]).columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(set(brute_force(rows).values()), key=repr)


def test_empty_table(documents_of):
    assert near_duplicates(documents_of([])).count() == 0
    assert drop_near_duplicates(documents_of([])).count() == 0


def test_links_of_one_bit_are_those_of_brute_force(spark):
    draw = random.Random(5)
    prints = sorted({3, 4, 6, 7, -1, -2, -(1 << 63), 0} | {draw.randrange(64) << 20 for _ in range(30)})
    links = _links(spark.createDataFrame([(p,) for p in prints], "print long"), 1).collect()
    assert sorted((r.a, r.b) for r in links) == sorted((a, b) for a in prints for b in prints if a > b and ((a ^ b) % 2**64).bit_count() == 1)


@pytest.mark.parametrize("paired", [1, 32])
@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, radius, paired):
    """Fingerprints in tight groups, some in chains; compared in small buckets and joined at centres in large ones."""
    monkeypatch.setattr("tillcast.llm.simhash.PAIRED", paired)
    draw = random.Random(radius)
    prints = {0, 2**63 - 1, -(2**63), -1}
    for _ in range(8):
        one = draw.randrange(-(2**63), 2**63)
        for _ in range(12):
            prints.add(one)
            for _ in range(draw.randrange(1, radius + 2)):
                one ^= 1 << draw.randrange(63)
    near = {(a, b) for a in prints for b in prints if a > b and ((a ^ b) % 2**64).bit_count() <= radius}
    links = {(r.a, r.b) for r in _links(spark.createDataFrame([(p,) for p in prints], "print long"), radius).collect()}
    assert links <= near and (paired == 1 or links == near)
    assert grouped(prints, links) == grouped(prints, near)


def grouped(nodes, links):
    """The smallest node that each node is connected to."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_a_large_bucket_gives_links_in_proportion(spark):
    """All values of 11 neighbouring bits: 2,048 fingerprints, many of which share their buckets."""
    prints = spark.range(1 << 11).select(F.shiftleft("id", 20).alias("print"))
    links = {(r.a, r.b) for r in _links(prints, 2).collect()}
    assert len(links) < 40 * (1 << 11)
    assert set(grouped([n << 20 for n in range(1 << 11)], links).values()) == {0}
