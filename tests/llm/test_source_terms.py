import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillcast.llm import source_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(term):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in term)


def test_pointers_are_sorted_like_the_terms():
    draw = random.Random(1)
    terms = ["".join(draw.choice("ab") for _ in range(draw.choice([1, 2, 7, 8, 9, 16, 17]))) for _ in range(2000)]
    terms += ["a" * 64, "a" * 65, "a" * 64, "a" * 200 + "b", "a" * 200, "a" * 200 + "b", "é" * 40]
    held = [term.encode() for term in terms]
    data = np.frombuffer(b" ".join(held) + b" " * 8, np.uint8).copy()
    sizes = np.array([len(h) for h in held])
    order, first = source_terms.sorted_pointers(data, np.cumsum(sizes + 1) - sizes - 1, sizes)
    assert order.tolist() == sorted(range(len(held)), key=lambda i: (held[i], i))
    assert len(first) == len(set(held))


def rows():
    """Documents of a few languages; one source has a third of all rows, one has no terms."""
    draw = random.Random(7)
    words = ["tea", "Tea", "naïve", "ÉTÉ", "x", "internationally", "internationalisation", "中文", "don't", "a1b", *(f"w{'abcdefgh'[i % 8] * (i % 11 + 1)}" for i in range(40))]
    made = [(i, " ".join(draw.choice(words) for _ in range(draw.randrange(60))) + draw.choice(["", "\n", "."]), draw.choice(["en", "de", None, ""]),
             draw.choice(["hot", "hot", "b", "c", None, "ünï"])) for i in range(400)]
    return [*made, (1000, None, "en", "silent"), (1001, "", "en", "silent"), (1002, "rare words only", "lone", "one"), (None, "tea", "en", "b"), (None, "tea", "en", "b")]


def plain_divergence(documents, least_docs):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in documents:
        lang, source = lang or "", source or ""
        found = Counter(map(lower, TERM.findall(text or "")))
        groups[lang].add(source)
        counts[lang, source] += found
        docs[lang].update(found.keys())
    result = set()
    for lang, sources in groups.items():
        kept = [term for term, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept}

        own = {source: shares(counts[lang, source]) for source in sources}
        whole = shares(sum((counts[lang, source] for source in sources), Counter()))
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), other.encode(), other) for other, q in own.items() if other != source]
            terms = [(-far(p[t], whole[t]), t.encode(), t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                result |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return result


@pytest.mark.parametrize("limits", [(1 << 22, 1 << 17), (300, 20)])
def test_divergence_equals_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(source_terms, "CELLS", limits[1])
    documents = spark.createDataFrame([(*row, 5) for row in rows()], "doc_id long, text string, lang string, source string, term int")
    got = source_terms.divergence(documents).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain_divergence(rows(), 10)


def test_slices_do_not_change_the_counts():
    import pyarrow as pa
    texts, groups = [text or "" for _, text, _, _ in rows()], np.array([len(source or "") for *_, source in rows()])
    whole = source_terms._count_terms(pa.array(texts), groups)
    parts = [source_terms._count_terms(pa.array(texts[i:i + 50]), groups[i:i + 50]) for i in range(0, len(texts), 50)]

    def total(found):
        sums = Counter()
        for group, terms, n, docs in found:
            for g, term, *both in zip(group.tolist(), terms.to_pylist(), n.tolist(), docs.tolist(), strict=True):
                sums[g, term, "n"] += both[0]
                sums[g, term, "docs"] += both[1]
        return sums

    assert total(parts) == total([whole])


def test_empty_table(documents_of):
    assert source_terms.divergence(documents_of([])).count() == 0
