"""Interleave sources by target weight: every block has a release time and a deadline, and the earliest deadline goes first.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.common import ROW_KEY, free_names, let, row_key
from tillcast.session import cut_lineage

PARTS = 1024
#: Shares are whole multiples of 1 / SCALE, which shifts no block in a stream of less than 10^10 blocks.
SCALE = 1 << 36
#: Turns that are scheduled in one row, and stretches of turns that are chained in one.
STRETCH = 64
CHAIN = 256
SHARE = "decimal(12,0)"
BLOCKS = "array<struct<due: long, lane: int, nth: long, start: long>>"


def size_weights(documents: DataFrame, temperature: float = 0.7) -> DataFrame:
    """``source, weight``: each source's number of documents to the power ``temperature``.

    Below 1, small sources get more than their share.  A null source is the source ''.
    """
    return (documents.groupBy(F.coalesce("source", F.lit("")).alias("source"))
            .agg(F.pow(F.count("*"), F.lit(temperature)).alias("weight")))


def numbered(rows: DataFrame, group: str, number: str, order: list[Column], about: DataFrame | None = None) -> DataFrame:
    """Number the rows of each group from 0, in parts by the hash ``order[0]``, so that a large group is spread over many tasks.

    The columns of ``about``, which has one row for each group, are added;
    groups that it lacks are left out.
    """
    part, first = free_names(rows, "part", "first")
    keyed = rows.withColumn(part, F.pmod(order[0], F.lit(PARTS)))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(group, part).agg(F.count("*").alias("rows"))
              .select(group, part, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(first)))
    if about is not None:
        starts = starts.join(about, group)
    place = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    return keyed.withColumn(number, place).join(starts, [group, part]).withColumn(number, F.col(number) + F.col(first)).drop(part, first)


def lanes(weights: DataFrame) -> tuple[DataFrame, list[int]]:
    """``source, lane, share, peers, place`` of each source with a positive weight, and the shares of all lanes.

    Sources of equal weight share a lane and take turns in it, ``place`` among
    ``peers``.  That keeps each of them within a block of its share if the lane
    is.  The driver holds one number for each lane.  By default a weight
    depends on a source's number of documents alone, so n documents give at
    most sqrt(2 n) lanes, however many sources there are.
    """
    known = cut_lineage(weights.where("weight > 0").select("source", F.col("weight").cast("double").alias("weight")))
    groups = known.groupBy("weight").agg(F.count("*").alias("peers")).orderBy("weight").collect()
    total = sum(row.weight * row.peers for row in groups)
    shares = [max(1, round(row.weight * row.peers / total * SCALE)) for row in groups]
    about = known.sparkSession.createDataFrame([(row.weight, lane, share, row.peers) for lane, (row, share) in enumerate(zip(groups, shares, strict=True))],
                                               "weight double, lane int, share long, peers long")
    placed = numbered(known, "weight", "place", [F.xxhash64("source"), F.col("source")], about)
    return placed.select("source", "lane", F.col("share").cast(SHARE).alias("share"), "peers", "place"), shares


def _times(factor: Column, share: Column, by: Column, up: bool = False) -> Column:
    """``factor * share / by`` as a whole number, rounded down or up, without overflow."""
    product = factor.cast("decimal(19,0)") * share
    return F.call_function("div", product + by - 1 if up else product, by)


def _released(shares: list[int], first: Column, end: Column) -> Column:
    """Blocks of all lanes that are released in the turns from ``first`` to before ``end``.

    With the share s, a lane's nth block (from 0) is released at n / s and due
    by (n + 1) / s, rounded outwards to whole turns.
    """
    total = F.lit(sum(shares)).cast(SHARE)

    def blocks(share: Column, lane: Column) -> Column:
        low, high = _times(first, share, total, up=True), _times(end, share, total, up=True)
        return F.transform(F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<long>")), lambda nth: F.struct(
            _times(nth + 1, total, share, up=True).alias("due"), lane.alias("lane"), nth.alias("nth"), _times(nth, total, share).alias("start")))

    every = F.split(F.lit(",".join(map(str, shares))), ",").cast(f"array<{SHARE}>")
    return F.flatten(F.transform(every, blocks)).cast(BLOCKS)


def _none() -> Column:
    return F.array().cast(BLOCKS)


def _schedule_stretch(waiting: Column, shares: list[int]) -> Column:
    """``waiting, taken``: the stretch ``id`` scheduled turn by turn, given the blocks that wait at its start.

    Each turn takes the released block with the earliest deadline, or null if
    none waits.
    """
    first = F.col("id") * STRETCH

    def turns(released: Column) -> Column:
        def turn(state: Column, now: Column) -> Column:
            ready = F.concat(state["waiting"], F.filter(released, lambda block: block["start"] == now))
            return let(ready, lambda ready: let(F.array_min(ready), lambda chosen: F.struct(
                F.filter(ready, lambda block: block != chosen).alias("waiting"), F.concat(state["taken"], F.array(chosen)).alias("taken"))))

        return F.aggregate(F.sequence(first, first + STRETCH - 1), F.struct(waiting.alias("waiting"), _none().alias("taken")), turn)

    return let(_released(shares, first, first + STRETCH), turns)


def _pass_on(waiting: Column, part: Column) -> tuple[Column, Column]:
    """Blocks that still wait after a part, and those taken early in it, if ``waiting`` is added at its start.

    What was added takes the idle turns of the part first, then those of
    blocks that were taken early but have later deadlines.  Blocks due within
    the part keep their turns, since all deadlines can be met.
    """
    known = F.array_sort(F.concat(waiting, part["early"]))
    late = F.greatest(F.size(waiting) - part["idle"], F.lit(0))
    return F.concat(F.slice(known, F.size(known) - late + 1, late), part["waiting"]), F.slice(known, F.lit(1), F.size(known) - late)


def _chain(parts: Column) -> Column:
    """``waiting, early, idle`` of neighbouring parts taken as one."""
    def add(state: Column, part: Column) -> Column:
        waiting, early = _pass_on(state["waiting"], part)
        return F.struct(waiting.alias("waiting"),
                        F.filter(F.concat(state["early"], early), lambda block: block["due"] > part["end"]).alias("early"),
                        (state["idle"] + F.greatest(part["idle"] - F.size(state["waiting"]), F.lit(0))).alias("idle"))

    return F.aggregate(parts, F.struct(_none().alias("waiting"), _none().alias("early"), F.lit(0).alias("idle")), add)


def _waiting_before(parts: DataFrame, count: int) -> DataFrame:
    """``id, before``: blocks that wait at the start of each part when all parts run one after the other."""
    chains = parts.groupBy(F.expr(f"id div {CHAIN}").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("id", "end", "waiting", "early", "idle"))).alias("parts"))
    if count <= CHAIN:
        begun = chains.withColumn("before", _none())
    else:
        joined = chains.select("id", F.element_at("parts", -1)["end"].alias("end"), _chain(F.col("parts")).alias("whole"))
        begun = chains.join(_waiting_before(joined.select("id", "end", "whole.*"), -(-count // CHAIN)), "id")

    def add(state: Column, part: Column) -> Column:
        return F.struct(_pass_on(state["before"], part)[0].alias("before"),
                        F.concat(state["found"], F.array(F.struct(part["id"].alias("id"), state["before"].alias("before")))).alias("found"))

    found = F.array().cast(f"array<struct<id: long, before: {BLOCKS}>>")
    return begun.select(F.explode(F.aggregate("parts", F.struct(F.col("before"), found.alias("found")), add)["found"]).alias("found")).select("found.*")


def schedule(spark: SparkSession, shares: list[int], turns: int) -> DataFrame:
    """``lane, nth, turn``: the earliest-deadline-first schedule of at least the first ``turns`` turns.

    No lane is ever a whole block away from its share.  The turns are cut into
    stretches.  Each is scheduled alone first; what waits at its end, and what
    it took before time, tells how blocks left over from earlier stretches
    pass through it.  Chaining these few blocks gives the true start of every
    stretch, and all stretches are then scheduled at once.  The result is that
    of a single pass over all turns.
    """
    count = -(-turns // STRETCH)
    end = (F.col("id") + 1) * STRETCH
    tasks = max(1, min(count // 64, 4 * PARTS))
    alone = spark.range(0, count, 1, tasks).select("id", end.alias("end"), _schedule_stretch(_none(), shares).alias("run"))
    parts = cut_lineage(alone.select("id", "end", "run.waiting", F.filter("run.taken", lambda block: block["due"] > F.col("end")).alias("early"),
                                     F.size(F.filter("run.taken", lambda block: block.isNull())).alias("idle")))
    begun = _waiting_before(parts, count).repartition(tasks, "id")
    taken = begun.select("id", F.posexplode(_schedule_stretch(F.col("before"), shares)["taken"]).alias("at", "block"))
    return taken.where("block is not null").select("block.lane", "block.nth", (F.col("id") * STRETCH + F.col("at")).alias("turn"))


def mix(documents: DataFrame, weights: DataFrame | None = None, block_rows: int = 16) -> DataFrame:
    """Give every document its place in a stream that mixes the sources to their weights.

    Adds ``mix_turn`` (the turn of the document's block) and ``mix_row`` (its
    place in the block), replacing columns of these names; ordered by both,
    the documents form the stream.  ``weights`` has ``source`` and ``weight``,
    by default ``size_weights``; documents of a source without a positive
    weight are left out, as its share is zero.  A null source is the source ''.

    Until the first source runs out, every source is less than one block from
    its share after any turn.  No document is repeated or cut off: the turns
    of a source that has run out stay empty.  After as many turns as there are
    blocks, the blocks that are left follow in the order of the middle between
    their release and deadline.  Within a source the order is that of a hash,
    so each block is a random draw, and repeated rows stay repeated.
    """
    rows = documents.drop("mix_turn", "mix_row")
    origin, number, lane, share, peers, place, nth, turn, *keys = free_names(
        rows, "origin", "number", "lane", "share", "peers", "place", "nth", "turn", *ROW_KEY)
    known, shares = lanes(size_weights(documents) if weights is None else weights)
    known = cut_lineage(known.toDF(origin, lane, share, peers, place))
    keyed = rows.withColumns({origin: F.coalesce("source", F.lit(""))} | dict(zip(keys, row_key(), strict=True)))
    blocks = (keyed.groupBy(origin).agg(F.ceil(F.count("*") / block_rows).alias("blocks")).join(known.select(origin), origin)
              .agg(F.sum("blocks")).first()[0] or 0)
    turns = schedule(documents.sparkSession, shares or [SCALE], blocks).toDF(lane, nth, turn)
    placed = (numbered(keyed, origin, number, [F.col(key) for key in keys], known)
              .withColumn(nth, F.expr(f"{number} div {block_rows}") * F.col(peers) + F.col(place)).join(turns, [lane, nth], "left"))
    middle = _times(F.col(nth) * 2 + 1, F.lit(sum(shares)).cast(SHARE), F.col(share) * 2)
    rest = -(-blocks // STRETCH) * STRETCH + middle * len(shares) + F.col(lane)
    return (placed.withColumn("mix_turn", F.coalesce(turn, rest)).withColumn("mix_row", F.expr(f"cast({number} % {block_rows} as int)"))
            .select(*rows.columns, "mix_turn", "mix_row"))


def in_mixed_order(documents: DataFrame, weights: DataFrame | None = None, block_rows: int = 16) -> DataFrame:
    """The documents in the order of the mixed stream, with their own columns.

    Written to files, the stream reads on from row to row and from part to part.
    """
    mixed = mix(documents, weights, block_rows)
    return mixed.repartitionByRange("mix_turn", "mix_row").sortWithinPartitions("mix_turn", "mix_row").select(*documents.columns)
