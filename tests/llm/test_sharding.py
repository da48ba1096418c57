from collections import Counter

from tillcast.llm.queries import shard_places
from tillcast.llm.sharding import assign_shards, edit_map, load_map, store_map


def test_shards_are_near_equal_and_growth_moves_few_slots():
    sizes = {slot: 50 + slot * 37 % 101 for slot in range(4096)}
    load = lambda m: Counter({s: 0 for s in range(m.shards)}) + Counter(
        {shard: sum(sizes[i] for i, s in enumerate(m.shard_of) if s == shard) for shard in range(m.shards)})
    first = edit_map(sizes, 40)
    assert max(load(first).values()) < 1.01 * min(load(first).values())
    assert edit_map(sizes, 40, first).shard_of == first.shard_of
    grown = edit_map(sizes, 41, first)
    moved = [new for old, new in zip(first.shard_of, grown.shard_of, strict=True) if old != new]
    assert grown.version == 2 and len(moved) < 4096 / 41 * 1.5
    assert max(load(grown).values()) < 1.05 * min(load(grown).values())
    fewer = edit_map(sizes, 39, grown)
    assert set(fewer.shard_of) == set(range(39))


def test_versions_are_kept(spark, tmp_path):
    first = edit_map({}, 3, slots=8)
    second = edit_map({0: 10, 1: 10}, 4, first)
    for slot_map in (first, second):
        store_map(spark, str(tmp_path / "map"), slot_map)
    assert load_map(spark, str(tmp_path / "map")) == second
    assert load_map(spark, str(tmp_path / "map"), 1) == first


def test_every_row_gets_a_shard(documents_of):
    rows = documents_of([(1, "a"), (1, "a"), (None, None), (2, "")]).withColumnRenamed("n_chars", "slot")
    placed = assign_shards(rows, edit_map({}, 2, slots=16))
    assert placed.columns == [*rows.columns, "shard"] and placed.where("shard in (0, 1)").count() == 4
    assert assign_shards(documents_of([]), edit_map({}, 2)).count() == 0


def test_places_have_no_gaps(spark, documents_of, tmp_path):
    rows = [(i, "text " * (i % 50)) for i in range(900)] + [(5000, None), (None, "x"), (7, "same"), (7, "same")]
    documents_of(rows).write.parquet(str(tmp_path / "documents.parquet"))
    placed = shard_places(spark, str(tmp_path)).collect()
    assert len(placed) == len(rows)
    for shard in range(40):
        here = sorted(r.slot for r in placed if r.shard == shard)
        assert here == list(range(len(here)))
    load = Counter()
    for r in placed:
        load[r.shard] += r.size
    assert len(load) == 40 and max(load.values()) < 1.1 * min(load.values())
