"""Mix sources to target weights with Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Block j (zero-based) of a source with share w is released at floor(j / w) and due at ceil((j + 1) / w).
Each slot is assigned to the released block with the earliest deadline, so after any t slots a source's
block count differs from w * t by less than one. With integer weights the schedule repeats with a period
equal to their sum, so only one period is computed and used as a lookup table for all blocks.

A period can be as long as the corpus, so it is split into segments that are scheduled in parallel.
The blocks pending at the start of a segment can be derived from the releases alone, so the result
matches a sequential pass over all slots. Sources of equal weight have the same releases and deadlines,
and are served round-robin as one weight group (`team` in the SQL). The cost per slot therefore scales
with the number of distinct weights, not of sources. Everything is implemented with SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.llm.columns import private_name, with_offset
from reelwise.operators.frames import get_partition_count
from reelwise.operators.joins import lookup_join, with_totals
from reelwise.sources.scratch import materialize

# Slots and weights are 64-bit integers, so their products may need a wider type to avoid overflow.
_LONG_LIMIT = 2**63
_WIDE_DECIMAL = "decimal(19, 0)"

# Minimum segment length in slots. Controls work granularity and does not affect the schedule.
_STRETCH_SLOTS = 256

# The backlog (released but unscheduled blocks) at each slot, going back one segment length from `start`.
_BACKLOGS_SQL = """
transform(
    sequence(start, greatest(start - stretch + 1, 0), -1L),
    now -> aggregate(teams, -now, (blocks, team) -> blocks + team.size * ((now * team.weight + period - 1) div period))
)
"""

# The number of blocks still pending from each weight group's latest release. Pending blocks released up to
# that time are capped by `room`, the minimum backlog since then. The latest deadlines are left pending first.
_PENDING_BLOCKS_SQL = """
aggregate(
    sort_array(transform(teams, (team, n) -> named_struct('deadline', team.deadline, 'n', n, 'team', team)), false),
    transform(teams, team -> named_struct('release', team.release, 'room', team.room, 'waiting', 0L)),
    (state, next) -> transform(
        array(aggregate(
            state, next.team.size, (most, own) -> if(own.release >= next.team.release, least(most, own.room), most)
        )),
        staying -> transform(state, (own, n) -> named_struct(
            'release', own.release,
            'room', own.room - if(own.release >= next.team.release, staying, 0),
            'waiting', if(n = next.n, staying, own.waiting)
        ))
    )[0]
).waiting
"""

# Assign each slot of a segment to a weight group. `served` counts the blocks scheduled so far per group.
_EARLIEST_DEADLINE_FIRST_SQL = """
aggregate(
    sequence(start, least(start + stretch, span) - 1),
    named_struct('served', served, 'winners', cast(array() AS array<struct<team: int, served: bigint>>)),
    (state, now) -> transform(
        array(array_min(transform(teams, (team, n) -> if(
            (state.served[n] div team.size) * period div team.weight <= now,
            named_struct(
                'deadline', ((state.served[n] div team.size + 1) * period + team.weight - 1) div team.weight,
                'team', n
            ),
            NULL
        ))).team),
        winner -> named_struct(
            'served', transform(state.served, (blocks, n) -> if(n = winner, blocks + 1, blocks)),
            'winners', array_append(state.winners, named_struct('team', winner, 'served', state.served[winner]))
        )
    )[0]
).winners
"""


def fixed_weights(spark: SparkSession, shares: Mapping[str | None, float]) -> DataFrame:
    """Return integer weights exactly proportional to `shares`, rounding up only if needed to fit in 64 bits."""
    exact_shares = {source: Fraction(str(share)) for source, share in shares.items()}
    total = sum(exact_shares.values())
    if total <= 0 or min(exact_shares.values()) < 0:
        raise ValueError("shares must not be negative, and one must be positive")
    period = min(
        math.lcm(*((share / total).denominator for share in exact_shares.values())),
        _LONG_LIMIT // 2,
    )
    weights = {
        source: math.ceil(share * period / total)
        for source, share in exact_shares.items()
    }
    rows = (
        F.struct(
            F.lit(source).cast("string").alias("source"),
            F.lit(weight).cast("long").alias("weight"),
        )
        for source, weight in weights.items()
    )
    return spark.range(1).select(F.inline(F.array(*rows)))


def tempered_weights(
    docs: DataFrame,
    source: str = "source",
    exponent: float = 0.5,
    size: str | None = None,
    block_size: int = 1,
) -> DataFrame:
    """Return weights proportional to each source's size raised to `exponent`, capped to avoid upsampling.

    Large sources are downsampled and the rest are used in full. A source's weight is its target block
    count, at least one. Every source gets its own weight, however small, including the null source.
    """
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.sum(_row_size(size)).alias("size")
    )
    sizes = materialize(
        sizes.filter("size > 0").withColumn("pull", F.pow("size", exponent))
    )
    sizes_with_scale = with_totals(
        sizes, sizes.agg((F.sum("size") / F.sum("pull")).alias("per_pull"))
    )
    target_sql = "least(size, greatest(bigint(round(pull * per_pull)), 1))"
    return sizes_with_scale.selectExpr(
        "source", f"({target_sql} + {block_size} - 1) div {block_size} AS weight"
    )


def pfair_mix(
    docs: DataFrame,
    weights: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str | None = None,
    block_size: int = 1,
    seed: int = 0,
    name: str = "mix",
) -> DataFrame:
    """Add or replace the struct column `name` with each row's position in the mixed stream.

    `weights` has a `source` and an integer `weight`. Its null source is the fallback for rows whose
    source is null or unlisted. Sources without rows are skipped and their slots go to the others.

    Each source's rows are randomly ordered by `key` and `seed`, then split into blocks of `block_size`
    rows, or `block_size` units of the `size` column (at least 1 per row). A row belongs to the block in
    which it starts. Duplicate rows and null keys get no special treatment. Deadline ties go to the
    alphabetically first source, followed immediately by the other sources of the same weight.

    The struct fields are `lane` (the source the row counts toward), its `share`, `block`, `release`,
    `deadline`, `slot`, `horizon` (the slot at which the first source is exhausted) and `in_mixture`
    (true for slots before the horizon; later rows are surplus). Rows without a positive weight have no
    slot and are not in the mixture. Text and all other columns pass through unchanged, and empty input
    produces empty output.
    """
    lane_col, weight_col, offset_col, plan_col = map(
        private_name, ("lane", "weight", "offset", "plan")
    )
    weighted_docs = _with_lane(
        docs, _validate_weights(weights), source, lane_col, weight_col
    )
    by_lane = weighted_docs.filter(F.col(weight_col) > 0).groupBy(
        F.col(lane_col).alias("lane"), F.col(weight_col).alias("weight")
    )
    schedule = _schedule_period(
        by_lane.agg(F.ceil(F.sum(_row_size(size)) / block_size).alias("blocks"))
    )

    docs_with_offset = with_offset(
        weighted_docs, lane_col, key, _row_size(size), offset_col, seed
    )
    block = f"({offset_col} div {block_size})"
    period = f"{plan_col}.period"
    join_condition = F.expr(
        f"{lane_col} <=> {plan_col}.lane AND try_mod({block}, {weight_col}) = {plan_col}.turn"
    )
    scheduled = docs_with_offset.join(
        schedule.select(F.struct("*").alias(plan_col)), join_condition, "left"
    )
    nonzero_weight = f"nullif({weight_col}, 0)"
    wide_period = f"cast({period} AS {_WIDE_DECIMAL})"
    slot = f"{block} div {nonzero_weight} * {period} + {plan_col}.phase"
    fields = {
        "lane": lane_col,
        "share": f"coalesce({weight_col} / {period}, 0)",
        "block": block,
        "release": _release_time_sql(block, nonzero_weight, wide_period),
        "deadline": _deadline_sql(block, nonzero_weight, wide_period),
        "slot": slot,
        "horizon": f"{plan_col}.horizon",
        "in_mixture": f"coalesce({slot} < {plan_col}.horizon, false)",
    }
    mix_struct = F.struct(*(F.expr(sql).alias(field) for field, sql in fields.items()))
    return scheduled.withColumn(name, mix_struct).drop(
        lane_col, weight_col, offset_col, plan_col
    )


def mixed_stream(
    docs: DataFrame,
    weights: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str | None = None,
    **options,
) -> DataFrame:
    """Return the rows that `pfair_mix` includes in the mixture, unchanged and ordered by slot.

    Scheduling uses only keys, sources and sizes. Full rows are shuffled twice: once to join them to their
    slots and once to sort them. Slots are contiguous, so they are partitioned into equal ranges without
    the sampling pass that a global sort needs. There is one range per partition of `docs`.
    """
    mix_col = private_name("mix")
    join_col = private_name("alike")
    num_partitions = max(get_partition_count(docs), 1)
    join_key = F.struct(
        F.col(key).alias("key"),
        F.col(source).cast("string").alias("source"),
        _row_size(size).alias("n"),
    )
    keyed_docs = docs.withColumn(join_col, join_key)
    scheduled = pfair_mix(
        keyed_docs.select(f"{join_col}.*"), weights, "key", size="n", **options
    ).filter("mix.in_mixture")
    slots = scheduled.selectExpr(
        f"struct(key, source, n) AS {join_col}",
        f"struct(mix.slot, mix.horizon) AS {mix_col}",
    )
    mixture = _join_one_to_one(keyed_docs, slots, join_col, mix_col).drop(join_col)
    partitioned = mixture.repartitionById(
        num_partitions,
        F.expr(f"int({mix_col}.slot * {num_partitions} div {mix_col}.horizon)"),
    )
    return partitioned.sortWithinPartitions(f"{mix_col}.slot").drop(mix_col)


def _join_one_to_one(
    rows: DataFrame, values: DataFrame, by: str, value_col: str
) -> DataFrame:
    """Match each `value_col` in `values` to one row on the join key `by`, without fan-out on duplicate keys."""
    occurrence_col = private_name("copy")
    combined = rows.unionByName(values, allowMissingColumns=True).repartition(by)
    numbered = combined.withColumn(
        occurrence_col,
        F.row_number().over(
            Window.partitionBy(by, F.isnull(value_col)).orderBy(value_col)
        ),
    )
    matched_value = F.lead(value_col).over(
        Window.partitionBy(by, occurrence_col).orderBy(F.asc_nulls_first(value_col))
    )
    return (
        numbered.withColumn(value_col, matched_value)
        .filter(F.isnotnull(value_col))
        .drop(occurrence_col)
    )


def _row_size(size: str | None) -> Column:
    return F.greatest(F.col(size).cast("long"), F.lit(1)) if size else F.lit(1)


def _release_time_sql(
    block: str, weight: str = "weight", period: str = "period"
) -> str:
    return f"({block}) * {period} div {weight}"


def _deadline_sql(block: str, weight: str = "weight", period: str = "period") -> str:
    return f"(({block} + 1) * {period} + {weight} - 1) div {weight}"


def _validate_weights(weights: DataFrame) -> DataFrame:
    by_source = weights.groupBy(F.col("source").cast("string").alias("source"))
    weights = materialize(by_source.agg(F.sum("weight").alias("weight")))
    count_invalid = F.count_if(
        F.expr("weight IS NULL OR weight < 0 OR weight != floor(weight)")
    )
    period, num_invalid = weights.agg(
        F.sum(F.col("weight").try_cast("decimal(38, 0)")), count_invalid
    ).first()
    if num_invalid or (period or 0) >= _LONG_LIMIT:
        raise ValueError(
            f"weights must be whole, not negative, and at most {_LONG_LIMIT - 1} in sum"
        )
    return weights.withColumn("weight", F.col("weight").cast("long"))


def _with_lane(
    docs: DataFrame, weights: DataFrame, source: str, lane: str, weight: str
) -> DataFrame:
    """Add each row's matching source and weight from `weights`, falling back to the null source."""
    join_col = private_name("source")
    weight_lookup = (
        weights.filter("source IS NOT NULL")
        .select("source", "source", "weight")
        .toDF(join_col, lane, weight)
    )
    fallback_row = weights.filter("source IS NULL").first()
    joined = lookup_join(
        docs.withColumn(join_col, F.col(source).cast("string")), weight_lookup, join_col
    ).drop(join_col)
    return joined.withColumn(
        weight, F.coalesce(weight, F.lit(fallback_row["weight"] if fallback_row else 0))
    )


def _schedule_period(lanes: DataFrame) -> DataFrame:
    """Compute the slot within a period (`phase`) for each lane and `turn`. `horizon` is the first empty slot."""
    lanes = materialize(
        lanes.withColumn(
            "member", F.row_number().over(Window.partitionBy("weight").orderBy("lane"))
        )
    )
    assignments = _build_schedule_segments(lanes).selectExpr(
        "start",
        "bigint(period) AS period",
        f"""posexplode(transform({_EARLIEST_DEADLINE_FIRST_SQL}, won -> named_struct(
            'weight', bigint(teams[won.team].weight),
            'member', won.served % teams[won.team].size + 1,
            'turn', won.served div teams[won.team].size
        ))) AS (step, winner)""",
    )
    slots = assignments.selectExpr("winner.*", "start + step AS phase", "period")
    schedule = materialize(slots.join(lanes, ["weight", "member"]))
    first_empty_slot = F.expr("min(blocks div weight * period + phase) AS horizon")
    horizon = schedule.filter("turn = blocks % weight").agg(first_empty_slot)
    return with_totals(schedule.select("lane", "turn", "phase", "period"), horizon)


def _build_schedule_segments(lanes: DataFrame) -> DataFrame:
    """Return each segment's `start`, weight groups (`teams`) and blocks already scheduled per group (`served`)."""
    latest_releases = (
        _starts(lanes)
        .selectExpr("*", f"{_BACKLOGS_SQL} AS backlogs")
        .selectExpr("start", "stretch", "span", "period", "backlogs", "inline(teams)")
        .selectExpr("*", "(start * weight + period - 1) div period AS released")
        .selectExpr(
            "*",
            f"{_release_time_sql('released - 1')} AS release",
            f"{_deadline_sql('released - 1')} AS deadline",
        )
        .withColumn(
            "room",
            F.expr(
                "array_min(slice(backlogs, 1, int(least(start - release, stretch))))"
            ),
        )
    )
    release_window = Window.partitionBy("weight", "released").orderBy("start")
    group_struct = F.struct(
        "leader", "weight", "size", "released", "release", "deadline", "room"
    )
    return (
        latest_releases.withColumn("room", F.min("room").over(release_window))
        .repartition(_get_num_partitions(lanes.sparkSession), "start")
        .groupBy("start", "stretch", "span", "period")
        .agg(F.sort_array(F.collect_list(group_struct)).alias("teams"))
        .selectExpr(
            "*",
            f"zip_with(teams, {_PENDING_BLOCKS_SQL}, (own, rest) -> own.released * own.size - rest) AS served",
        )
    )


def _starts(lanes: DataFrame) -> DataFrame:
    """Return one row per segment of the `span`: a full period, or less if all lanes are exhausted earlier."""
    period, num_groups = lanes.agg(
        F.coalesce(F.sum("weight"), F.lit(0)), F.count_distinct("weight")
    ).first()
    numeric_type = "bigint" if period * (period + 2) < _LONG_LIMIT else _WIDE_DECIMAL
    # Segment setup is quadratic in the number of weight groups, so segments must be long enough to amortize it.
    segment_length = max(_STRETCH_SLOTS, 4 * num_groups)
    weight_groups = lanes.groupBy("weight").agg(
        F.min(F.struct("lane")).alias("leader"),
        F.count("*").alias("size"),
        F.max("blocks").alias("blocks"),
    )
    sorted_groups = F.sort_array(
        F.collect_list(
            F.struct(
                "leader", F.col("weight").cast(numeric_type).alias("weight"), "size"
            )
        )
    )
    last_deadline = F.max(
        F.expr(
            _deadline_sql(
                "least(blocks, weight - 1)", period=f"cast({period} AS {_WIDE_DECIMAL})"
            )
        )
    )
    return (
        weight_groups.agg(sorted_groups.alias("teams"), last_deadline.alias("span"))
        .withColumns(
            {
                "period": F.lit(period).cast(numeric_type),
                "stretch": F.lit(segment_length).cast("long"),
            }
        )
        .selectExpr("*", "explode(sequence(0L, span - 1, stretch)) AS start")
        .repartition(_get_num_partitions(lanes.sparkSession), "start")
    )


def _get_num_partitions(spark: SparkSession) -> int:
    """Return an explicit partition count. Segments are small but CPU-heavy, so Spark must not partition by size."""
    return 2 * spark.sparkContext.defaultParallelism
