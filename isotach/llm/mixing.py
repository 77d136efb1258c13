"""Interleave sources to target weights with Pfair scheduling, using only DataFrame functions.

Each source is shuffled and split into blocks. With a share ``w``, its block ``j`` is released at
slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Every slot goes to the released
block with the earliest deadline, so after any ``t`` slots each source is less than one block away
from ``w * t`` (Baruah et al., 1996).

With integer weights, the schedule's period is their sum. One period is computed in parallel
segments, and every block's slot is derived from it arithmetically.

Weights and blocks are measured in documents, unless ``size`` gives another per-row measure, such
as a token or character count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotach.functions.literals import format_literals
from isotach.llm.rows import MAX_LOOKUP_ROWS, skew_aware_left_join
from isotach.workspace import MaterializedFrame, materialize

MAX_PERIOD = 10_000
BLOCK_DOCUMENTS = 4
ROWS_PER_SORT = 500_000
SLOTS_PER_SEGMENT = 1000

Weights = Mapping[str | None, float]


class SourceAmounts(Mapping[str | None, int]):
    """Weights that also specify how much of each source to include. They are never rounded down.

    They are stored in a ``table`` of ``source`` and ``weight``, and collected to the driver only
    when read as a mapping. The key ``None`` refers only to the null source.
    """

    def __init__(self, table: MaterializedFrame) -> None:
        self.table = table

    def __getitem__(self, source: str | None) -> int:
        return self._fetched[source]

    def __iter__(self) -> Iterator[str | None]:
        return iter(self._fetched)

    def __len__(self) -> int:
        return self.table.count

    @cached_property
    def _fetched(self) -> dict[str | None, int]:
        return dict(self.table.rows.collect())


def compute_capped_weights(
    docs: DataFrame, max_ratio: float = 2.0, size: Column | None = None
) -> SourceAmounts:
    """Weight each source by its size, capped at ``max_ratio`` times the mean.

    Every source gets its own weight and counts toward the mean. Null sources are grouped as one.
    """
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(_row_size(size)).alias("amount")), "sources"
    )
    total = sizes.rows.agg(F.sum("amount")).first()[0] or 0
    weight = F.ceil(F.least("amount", F.lit(max_ratio * total / max(sizes.count, 1))))
    return SourceAmounts(
        MaterializedFrame(
            sizes.rows.select("source", weight.alias("weight")), sizes.count
        )
    )


def parse_weights(text: str) -> dict[str | None, float]:
    """Parse weights such as ``books=0.3,code=0.2,*=0.5``, where ``*`` means all other sources."""
    entries = (entry.strip().rpartition("=") for entry in text.split(","))
    return {
        None if source == "*" else source: float(weight)
        for source, _, weight in entries
    }


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_DOCUMENTS,
    epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Assign every row a position in the mix for each of up to ``epochs`` passes over its source.

    Columns: ``doc_id``, ``source``, its ``share``, ``epoch``, ``block``, that block's ``release``,
    ``deadline`` and ``slot``, the row's ``position``, and ``in_mix``. The mix ends at the first
    slot whose source is exhausted. A source's last block may be partial. A row belongs to the
    block where it starts and consumes as many blocks as its ``size`` (at least 1) spans.

    The ``None`` weight is shared by all unlisted sources, including null. Rows whose source has no
    weight get nulls and are not in the mix; a weight without rows is ignored. Weights are rounded
    down to ten-thousandths unless they are small integers. Deadline ties are broken by source
    name. Duplicate rows each get a position, and text content is not inspected.

    :class:`SourceAmounts` are instead rounded up to whole blocks, and the mix ends after exactly
    those blocks. With :func:`compute_capped_weights`, only capped sources therefore have rows outside
    the mix. Sources with equal block counts are scheduled together, round-robin in name order.
    """
    rows = docs.select(F.struct("doc_id", "source").alias("row"), _row_size(size))
    scheduled = _assign_mix_positions(rows, weights, block_size, epochs, seed)
    return scheduled.select("row.doc_id", "row.source", *scheduled.columns[1:])


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_DOCUMENTS,
    epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return the rows selected by :func:`schedule_sources`, in mix order, with all columns."""
    rows = docs.select(F.struct("*").alias("row"), _row_size(size))
    scheduled = _assign_mix_positions(rows, weights, block_size, epochs, seed)
    return scheduled.filter("in_mix").orderBy("position").select("row.*")


def build_period_schedule(spark: SparkSession, quotas: list[int]) -> DataFrame:
    """Return the period ``offset`` of each ``turn`` of each ``lane`` (an index into ``quotas``).

    Each segment is initialized with the turn counts at its start, so segments run in parallel.
    """
    period = sum(quotas)
    quota = f"{_bigint_array_sql(quotas)}[lane]"
    deadline = f"((turn + 1) * {period} + {quota} - 1) div {quota}"
    candidate = f"IF(turn * {period} < (slot + 1) * {quota}, struct({deadline}, lane AS lane), NULL)"
    next_lane = f"array_min(transform(state.turns, (turn, lane) -> {candidate})).lane"
    next_turns = "transform(state.turns, (turn, lane) -> turn + int(lane = won))"
    next_state = (
        f"struct({next_turns} AS turns, array_append(state.lanes, won) AS lanes)"
    )
    initial_state = "struct(taken AS turns, array_repeat(0, 0) AS lanes)"
    merge = f"(state, slot) -> transform(array({next_lane}), won -> {next_state})[0]"
    slots = f"sequence(begin, least(begin + {SLOTS_PER_SEGMENT}, {period}) - 1)"
    reverse_rank = F.row_number().over(
        Window.partitionBy("begin", "lane").orderBy(F.desc("offset"))
    )
    return (
        _split_period_into_segments(spark, quotas)
        .withColumn(
            "done",
            F.expr(f"explode(array(aggregate({slots}, {initial_state}, {merge})))"),
        )
        .selectExpr("begin", "done.turns", "posexplode(done.lanes) AS (step, lane)")
        .selectExpr("begin", "begin + step AS offset", "lane", "turns[lane] AS turns")
        .select("offset", "lane", (F.col("turns") - reverse_rank).alias("turn"))
    )


def _split_period_into_segments(spark: SparkSession, quotas: list[int]) -> DataFrame:
    """Return each segment's start slot (``begin``) and the per-lane turn counts there (``taken``).

    The quotas determine the backlog of released blocks at each slot. A block can still be pending
    only at a queue position no greater than the minimum backlog since its release. Blocks with the
    latest deadlines are served last, so they are assigned first, each to the highest such position
    that is free. Blocks left without a position have already been scheduled.
    """
    period = sum(quotas)
    n_partitions = spark.sparkContext.defaultParallelism
    released_sql = f"(quota * {{}} + {period - 1}) div {max(period, 1)}".format
    backlog = f"aggregate({_bigint_array_sql(quotas)}, -slot, (total, quota) -> total + {released_sql('slot')})"
    backlogs = f"transform(sequence(begin - {SLOTS_PER_SEGMENT - 1}, begin), slot -> {backlog})"
    wait_slots = (
        f"int(least(begin - (released - 1) * {period} div quota, {SLOTS_PER_SEGMENT}))"
    )
    min_backlog = (
        f"IF(released = 0, 0, array_min(slice(backlogs, -{wait_slots}, {wait_slots})))"
    )
    since_release = Window.partitionBy("lane", "released").orderBy("begin")
    last_blocks = (
        spark.range(0, period, SLOTS_PER_SEGMENT)
        .toDF("begin")
        .withColumn("backlogs", F.expr(f"explode(array({backlogs}))"))
        .selectExpr("*", f"posexplode({_bigint_array_sql(quotas)}) AS (lane, quota)")
        .withColumn("released", F.expr(released_sql("begin")))
        .withColumn(
            "due", F.expr(f"(released * {period} + quota - 1) div nullif(quota, 0)")
        )
        .selectExpr("begin", "due", "lane", "released", f"{min_backlog} AS room")
        .withColumn("room", F.min("room").over(since_release))
    )
    lane_turns = "struct(block.lane AS lane, block.released - int(place > 0) AS turns)"
    next_state = f"array_remove(state.free, place) AS free, array_append(state.lanes, {lane_turns}) AS lanes"
    highest_free = (
        "coalesce(array_max(filter(state.free, place -> place <= block.room)), 0)"
    )
    merge = f"(state, block) -> transform(array({highest_free}), place -> struct({next_state}))[0]"
    empty_lanes = "CAST(array() AS array<struct<lane: int, turns: bigint>>)"
    initial_state = f"struct(CAST(sequence(1, size(blocks)) AS array<int>) AS free, {empty_lanes} AS lanes)"
    sorted_lanes = f"sort_array(aggregate(sort_array(blocks, false), {initial_state}, {merge}).lanes)"
    return (
        last_blocks.repartition(n_partitions, "begin")
        .groupBy("begin")
        .agg(
            F.collect_list(F.struct("due", "lane", "released", "room")).alias("blocks")
        )
        .selectExpr("begin", f"{sorted_lanes}.turns AS taken")
    )


def _bigint_array_sql(numbers: list[int]) -> str:
    return f"CAST(array({format_literals(numbers)}) AS array<bigint>)"


def _row_size(size: Column | None) -> Column:
    min_size = F.lit(1).cast("bigint")
    return (
        min_size if size is None else F.greatest(size.cast("bigint"), min_size)
    ).alias("amount")


def _assign_mix_positions(
    rows: DataFrame, weights: Weights, block_size: int, epochs: int, seed: int
) -> DataFrame:
    sort_hash = F.xxhash64("row.doc_id", F.lit(seed))
    if is_absolute := isinstance(weights, SourceAmounts):
        ranked, sizes = _rank_in_groups(rows, F.struct("row.source"), sort_hash)
        assignments, quotas = _assign_lanes_by_quota(sizes, weights, block_size, epochs)
    else:
        source_names = sorted(source for source in weights if source is not None)
        source_index = F.array_position(
            F.lit(source_names).cast("array<string>"), F.col("row.source")
        )
        ranked, sizes = _rank_in_groups(
            rows, F.coalesce(source_index, F.lit(0)).cast("int"), sort_hash
        )
        assignments, quotas = _assign_lanes_by_name(
            sizes, [weights.get(name, 0) for name in [None, *source_names]]
        )
    period = sum(quotas)
    lane_lookup = materialize(assignments, "seats")
    schedule = materialize(build_period_schedule(rows.sparkSession, quotas), "period")

    def with_slots(blocks: DataFrame) -> DataFrame:
        groups_in_lane = f"{_bigint_array_sql(quotas)}[lane] div quota"
        return (
            blocks.withColumn(
                "turn", F.expr(f"block % quota * ({groups_in_lane}) + seat")
            )
            .join(schedule.for_lookup(MAX_LOOKUP_ROWS), ["lane", "turn"], "left")
            .withColumn("slot", F.expr(f"block div quota * {period} + offset"))
        )

    n_blocks = F.expr(f"(size * {epochs} + {block_size - 1}) div {block_size}")
    first_missing_blocks = lane_lookup.rows.withColumn("block", n_blocks)
    end_slot = (
        period
        if is_absolute
        else with_slots(first_missing_blocks).agg(F.min("slot")).first()[0] or 0
    )
    blocks = (
        skew_aware_left_join(ranked, lane_lookup, "group", "size")
        .withColumn("epoch", F.explode(F.lit(list(range(epochs)))))
        .withColumn("rank", F.expr("epoch * size + rank"))
        .withColumn("block", F.expr(f"rank div {block_size}"))
    )
    return with_slots(blocks).selectExpr(
        "row",
        f"quota / {max(period, 1)} AS share",
        "epoch",
        "block",
        f"block * {period} div quota AS release",
        f"((block + 1) * {period} + quota - 1) div quota AS deadline",
        "slot",
        f"slot * {block_size} + rank % {block_size} AS position",
        f"coalesce(slot < {end_slot}, false) AS in_mix",
    )


def _assign_lanes_by_name(
    sizes: DataFrame, weights: list[float]
) -> tuple[DataFrame, list[int]]:
    """Assign each numbered ``group`` its own ``lane`` at ``seat`` 0. Also return the lane quotas."""
    present_groups = {row.group for row in sizes.collect()}
    quotas = _weights_to_quotas(
        [weight if lane in present_groups else 0 for lane, weight in enumerate(weights)]
    )
    quota = f"nullif({_bigint_array_sql(quotas)}[`group`], 0) AS quota"
    return sizes.selectExpr("*", quota, "`group` AS lane", "0 AS seat"), quotas


def _assign_lanes_by_quota(
    sizes: DataFrame, amounts: SourceAmounts, block_size: int, epochs: int
) -> tuple[DataFrame, list[int]]:
    """Return each source's block ``quota``, ``lane`` and index in it (``seat``), plus lane quotas.

    Sources with equal quotas share one lane round-robin. Each turn still falls between the source's
    own release and deadline, and ``n`` blocks need fewer than ``sqrt(2 * n)`` lanes.
    """
    weights = amounts.table.rows.select(F.struct("source").alias("group"), "weight")
    quota = F.expr(f"(weight * {epochs} + {block_size - 1}) div {block_size}").alias(
        "quota"
    )
    weighted = (
        sizes.join(weights, "group").select("group", "size", quota).filter("quota > 0")
    )
    position_cols = {
        "part": F.spark_partition_id(),
        "id": F.monotonically_increasing_id(),
    }
    sources = materialize(
        weighted.orderBy("quota", "group").withColumns(position_cols), "quotas"
    ).rows
    partition_offsets = (
        sources.groupBy("quota", "part")
        .agg(F.count("*").alias("total"), F.min("id").alias("first_id"))
        .withColumn("earlier", _exclusive_prefix_sum("total", ["quota"], ["part"]))
    )
    sources_per_quota = dict(sorted(sources.groupBy("quota").count().collect()))
    lane = f"int(array_position({_bigint_array_sql(list(sources_per_quota))}, quota)) - 1 AS lane"
    assignments = sources.join(partition_offsets, ["quota", "part"]).selectExpr(
        "`group`", "size", "quota", lane, "earlier + id - first_id AS seat"
    )
    return assignments, [
        source_quota * count for source_quota, count in sources_per_quota.items()
    ]


def _rank_in_groups(
    rows: DataFrame, group: Column, sort_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with its ``group`` and ``rank``, and the ``size`` of each group.

    The rank is the total size of the preceding rows in a random ordering of the group. To avoid
    sorting a whole group in one task, each hash range is ranked separately and then offset by the
    total size of the preceding ranges.
    """
    range_bits = max(8, (rows.count() // ROWS_PER_SORT).bit_length())
    hashed = rows.select(
        "*", group.alias("group"), F.shiftrightunsigned(sort_hash, 1).alias("draw")
    )
    hashed = hashed.withColumn("range", F.shiftright("draw", 63 - range_bits))
    totals = hashed.groupBy("group", "range").agg(F.sum("amount").alias("total"))
    range_offset = _exclusive_prefix_sum("total", ["group"], ["range"])
    ranges = materialize(totals.withColumn("earlier", range_offset), "ranges")
    sizes = ranges.rows.groupBy("group").agg(F.sum("total").alias("size"))

    fields = rows.schema["row"].dataType.names
    tiebreakers = [
        f"row.{name}" for name in ("doc_id", "source", "text") if name in fields
    ]
    local_rank = _exclusive_prefix_sum(
        "amount", ["group", "range"], ["draw", "amount", *tiebreakers]
    )
    ranked = hashed.join(ranges.for_lookup(MAX_LOOKUP_ROWS), ["group", "range"])
    return (
        ranked.select("row", "group", (F.col("earlier") + local_rank).alias("rank")),
        sizes,
    )


def _exclusive_prefix_sum(
    column: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - F.col(column)


def _weights_to_quotas(weights: list[float]) -> list[int]:
    """Convert weights to proportional integer quotas that sum to at most ``MAX_PERIOD``."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    are_small_ints = sum(weights) <= MAX_PERIOD and all(
        weight == int(weight) for weight in weights
    )
    scale = 1 if are_small_ints else MAX_PERIOD / sum(weights)
    quotas = [int(round(weight * scale, 6)) for weight in weights]
    if any(weight and not quota for weight, quota in zip(weights, quotas)):
        raise ValueError(
            f"a share below 1/{MAX_PERIOD} cannot be kept; pool it under None"
        )
    divisor = math.gcd(*quotas) or 1
    return [quota // divisor for quota in quotas]
