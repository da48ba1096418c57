from heapq import heappop, heappush
from random import Random

import pytest
from pyspark.sql import functions as F

from tillcast.llm import mixing
from tillcast.llm.mixing import SCALE, in_mixed_order, lanes, mix, schedule


def one_pass(shares, turns):
    """The schedule made turn by turn with a heap."""
    total, waiting, taken = sum(shares), [], []
    coming = sorted((nth * total // share, -(-(nth + 1) * total // share), lane, nth)
                    for lane, share in enumerate(shares) for nth in range(-(-turns * share // total)))
    coming.reverse()
    for turn in range(turns):
        while coming and coming[-1][0] <= turn:
            heappush(waiting, coming.pop()[1:])
        due, lane, nth = heappop(waiting)
        assert turn < due
        taken.append((turn, lane, nth))
    return taken


def furthest_off(weights, order):
    """Most blocks that any source is away from its target weight, after any of the turns."""
    total = sum(weights.values())
    done, off = dict.fromkeys(weights, 0), 0
    for turn, source in enumerate(order):
        share = weights[source] / total
        off = max(off, abs(done[source] - share * turn), abs(done[source] + 1 - share * (turn + 1)))
        done[source] += 1
    return max(off, *(abs(done[s] - weights[s] / total * len(order)) for s in weights))


def order_of(spark, weights, turns):
    """Source of each turn."""
    known, shares = lanes(spark.createDataFrame(list(weights.items()), "source string, weight double"))
    peers = {(r.lane, r.place): (r.source, r.peers) for r in known.collect()}
    width = {lane: peers[lane, place][1] for lane, place in peers}
    rows = sorted((r.turn, r.lane, r.nth) for r in schedule(spark, shares, turns).collect())
    assert [turn for turn, _, _ in rows] == list(range(len(rows))) and len(rows) >= turns
    return [peers[lane, nth % width[lane]][0] for _, lane, nth in rows]


@pytest.mark.parametrize("stretch, chain", [(64, 256), (8, 4)])
def test_stretches_give_the_schedule_of_one_pass(spark, monkeypatch, stretch, chain):
    monkeypatch.setattr(mixing, "STRETCH", stretch)
    monkeypatch.setattr(mixing, "CHAIN", chain)
    random = Random(7)
    for lane_count in (1, 5, 40):
        weights = [random.paretovariate(0.5) for _ in range(lane_count)]
        shares = [max(1, round(weight / sum(weights) * SCALE)) for weight in weights]
        got = sorted(tuple(r) for r in schedule(spark, shares, 700).select("turn", "lane", "nth").collect())
        assert got == one_pass(shares, len(got))


def test_random_weights_are_kept_within_a_block():
    """The schedule of one pass, which the stretches reproduce, for hundreds of weight sets."""
    random = Random(11)
    for _ in range(400):
        weights = {i: random.choice((random.random(), random.paretovariate(0.4), 10 ** -random.uniform(0, 4))) for i in range(random.randint(1, 30))}
        shares = [max(1, round(weight / sum(weights.values()) * SCALE)) for weight in weights.values()]
        assert furthest_off(weights, [lane for _, lane, _ in one_pass(shares, 600)]) < 1


def test_no_source_is_a_block_away_from_its_share(spark):
    sizes = {"large": 3_000_000} | {f"s{i}": 1200 + i % 7 for i in range(1, 5000)}
    for weights in ({"a": 1.001, "b": 0.0041, "c": 0.1243, "d": 0.851, "e": 0.701, "f": 0.0886, "g": 0.7554},
                    {source: size ** 0.7 for source, size in sizes.items()}):
        assert furthest_off(weights, order_of(spark, weights, 10_000)) < 1


def stream(rows, block_rows):
    """Blocks in their order, each with its turn and source; checks that blocks hold one source."""
    blocks = {}
    for r in rows:
        blocks.setdefault(r.mix_turn, []).append(r)
    for block in blocks.values():
        assert len({r.source for r in block}) == 1 and sorted(r.mix_row for r in block) == list(range(len(block)))
        assert len(block) <= block_rows
    return [(turn, blocks[turn][0].source) for turn in sorted(blocks)]


def test_all_documents_follow_the_weights(spark):
    rows = [(i, f"text {i}", "big" if i % 3 else "small", 5) for i in range(3000)] + [(9000, None, None, 5), (1, "text 1", "big", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_turn int").withColumn("lane", F.lit("x"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("", 0.01), ("absent", 2.0)], "source string, weight double")
    mixed = mix(documents, weights, block_rows=10)
    assert mixed.columns == ["doc_id", "text", "source", "lane", "mix_turn", "mix_row"]
    mixed = mixed.collect()
    assert sorted((r.doc_id, r.text or "") for r in mixed) == sorted((r[0], r[1] or "") for r in rows)
    early = [source for turn, source in stream(mixed, 10) if turn < 300]
    assert abs(early.count("big") - early.count("small")) <= 1
    assert {r.source for r in mix(documents, weights.where("source = 'small'")).collect()} == {"small"}


def test_written_order_is_the_stream(spark, documents_of):
    documents = documents_of([(i, f"t{i}") for i in range(200)])
    ordered = in_mixed_order(documents)
    assert ordered.columns == documents.columns
    places = {r.doc_id: (r.mix_turn, r.mix_row) for r in mix(documents).collect()}
    assert [r.doc_id for r in ordered.collect()] == sorted(places, key=places.get)
    assert mix(documents_of([])).count() == 0
