"""Repair conversation structure with minimum-cost edits and report the faults found.

The rows of a conversation are ordered by ``turn`` (nulls first), then by ``role`` and ``text``. Each row is flagged
with the first fault that applies: *blank*, if it is empty or only ASCII whitespace; *duplicate*, if it has the role and
text of an earlier row; *truncated*, if the text does not end with ``.``, ``!`` or ``?``. Blank and duplicate rows are
deleted. The rest are kept, deleted or assigned another role, and empty turns are inserted, to make the role sequence
valid.

A task holds at most one *segment* of a conversation at a time. For a multi-segment conversation, the minimum-cost edits
between every pair of states are first computed per segment. These summaries are merged by a tree reduction, and each
segment's entry and exit states in the globally optimal repair are then propagated back down. The result is identical to
that of a single search over the whole conversation.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import turn_edits
from tallyloom.llm.columns import text_or_empty
from tallyloom.llm.scratch import stage_and_release
from tallyloom.llm.turn_edits import CLOSED, END, MUST_GO, OPENING, EditCosts
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_row_number, with_running_sums
from tallyloom.plans.sizing import num_shuffle_partitions
from tallyloom.plans.staging import stage_and_aggregate

SEGMENT_ROWS = 1024
FAULT_TYPES = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\v\f\r"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_SEGMENT_KEYS = ["key", "segment"]
_SHAPE_CACHE_SIZE = 4096


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Repair rows of ``conv_id, turn, role, text``. Returns one row per conversation, or several for a long one.

    Each output row has the ``conv_id``, a zero-based ``segment`` and ``is_last``. ``repaired`` lists the resulting
    turns, each with its original ``turn``, its ``role`` and its ``text``. ``cost`` is the total edit cost and ``audit``
    is the edit script, with one initial per edit: Keep, Rerole, Delete or Insert. Cost ties are broken by the
    lexicographically smallest audit. The remaining columns are counted before repair: ``gaps`` in the turn numbers,
    each of the ``FAULT_TYPES``, and ``illegal`` pairs of adjacent roles.

    Roles are compared by their initial. A null role or text is treated as empty, long texts are evaluated and kept in
    full, a repeated row counts as a duplicate, and rows with a null id form one conversation. Other columns are
    ignored. Empty input produces empty output.
    """
    if segment_rows < 2:
        raise ValueError("a segment must hold at least two rows")
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    lengths_df = keyed_df.groupBy("key").agg(F.count("*").alias("length"))
    long_keys_df, max_length = stage_and_aggregate(
        lengths_df.where(F.col("length") > segment_rows), F.max("length")
    )
    if not max_length:
        return _repair_segments(_group_short_conversations(keyed_df), costs)
    segments_df = stage_and_release(
        _segment_long_conversations(
            join_lookup(keyed_df, long_keys_df, ["key"], "inner"), segment_rows
        )
    )
    states_df = _resolve_boundary_states(
        _summarize_segments(segments_df, costs),
        (max_length - 1) // segment_rows + 1,
        segment_rows,
    )
    short_df = _group_short_conversations(
        join_lookup(keyed_df, long_keys_df, ["key"], "left_anti")
    )
    return _repair_segments(
        short_df.unionByName(segments_df.join(states_df, _SEGMENT_KEYS)), costs
    )


def build_repair_report(repairs_df: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output per conversation: fault counts, total ``cost`` and full ``audit``."""
    audits = F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"]
    totals = (
        F.sum(name).try_cast("long").alias(name)
        for name in ("gaps", *FAULT_TYPES, "illegal", "cost")
    )
    return repairs_df.groupBy("conv_id").agg(
        *totals, F.array_join(audits, "").alias("audit")
    )


def explode_repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output into rows of ``conv_id, turn, role, text``, renumbered from 0.

    ``source_turn`` is the original turn number, or null for an inserted turn.
    """
    turn_counts = {"turns": F.size("repaired").cast("long")}
    cumulative_df = with_running_sums(
        repairs_df.select("conv_id", "segment", "repaired"),
        ["conv_id"],
        ["segment"],
        turn_counts,
    )
    exploded_df = cumulative_df.select(
        "conv_id",
        (F.col("turns") - turn_counts["turns"]).alias("earlier"),
        F.posexplode("repaired"),
    )
    turn = (F.col("earlier") + F.col("pos")).alias("turn")
    return exploded_df.select(
        "conv_id", turn, "col.role", "col.text", F.col("col.turn").alias("source_turn")
    )


def _group_short_conversations(turns_df: DataFrame) -> DataFrame:
    """Group conversations that fit in one segment, using a single shuffle and flagging duplicates within each array."""
    grouped_df = turns_df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows")
    )
    messages_df = grouped_df.withColumn(
        "said", F.transform("rows", lambda row: row.dropFields("turn"))
    )
    duplicate_flags = F.transform(
        "said", lambda message, i: F.array_position("said", message) <= i
    ).alias("repeats")
    single_segment_columns = {
        "segment": F.lit(0).cast("long"),
        "is_last": F.lit(True),
        "entry": F.lit(OPENING),
        "exit": F.lit(CLOSED),
    }
    previous_turn = (
        F.lit(None).cast("struct<turn: bigint, role: string>").alias("before")
    )
    return messages_df.select(
        "key", "rows", duplicate_flags, previous_turn
    ).withColumns(single_segment_columns)


def _segment_long_conversations(turns_df: DataFrame, segment_rows: int) -> DataFrame:
    """Split long conversations into segments, each with the turn and role of the preceding row in ``before``."""
    position = F.col("place")
    dedup_keys = ["key", "role", "digest"]
    numbered_df = with_row_number(
        turns_df, ["key"], ["turn", "role", "text"], "place", start=0
    )
    numbered_df = stage_and_release(
        numbered_df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    occurrences_df = numbered_df.groupBy(*dedup_keys).agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    joined_df = join_lookup(
        numbered_df,
        stage_and_release(occurrences_df.where(F.col("first") < F.col("last"))),
        dedup_keys,
    )

    # Replicate the last row of each segment into the next segment.
    row_segment = F.expr(f"place div {segment_rows}")
    next_row_segment = F.expr(f"least(place + 1, length - 1) div {segment_rows}")
    segmented_df = joined_df.withColumn(
        "segment", F.explode(F.sequence(row_segment, next_row_segment))
    )
    is_own_segment = F.col("segment") == row_segment
    is_duplicate = F.coalesce(position > F.col("first"), F.lit(False)).alias("repeat")
    entry = F.struct(
        position, F.struct("turn", "role", "text").alias("row"), is_duplicate
    )
    grouped_df = segmented_df.groupBy(*_SEGMENT_KEYS).agg(
        F.sort_array(F.collect_list(F.when(is_own_segment, entry))).alias("entries"),
        F.max(F.when(~is_own_segment, F.struct("turn", "role"))).alias("before"),
        F.bool_or(position == F.col("length") - 1).alias("is_last"),
    )
    return grouped_df.withColumns(
        {"rows": F.col("entries.row"), "repeats": F.col("entries.repeat")}
    ).drop("entries")


def _summarize_segments(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    @F.arrow_udf("array<array<bigint>>")
    def compute_transitions(shapes: pa.Array) -> pa.Array:
        return _transitions_to_arrow(
            [
                turn_edits.compute_segment_transitions(shape, costs)
                for shape in shapes.to_pylist()
            ]
        )

    # Shapes are small but CPU-intensive to process, so fix the partition count instead of deriving it from data size.
    shapes_df = (
        _flag_faults(segments_df)
        .select(*_SEGMENT_KEYS, "shape")
        .repartition(num_shuffle_partitions(segments_df.sparkSession), *_SEGMENT_KEYS)
    )
    return shapes_df.select(
        *_SEGMENT_KEYS, compute_transitions("shape").alias("passages")
    )


def _resolve_boundary_states(
    summaries_df: DataFrame, max_segments: int, fan_in: int
) -> DataFrame:
    """Find each segment's ``entry`` and ``exit`` state by recursively merging up to ``fan_in`` segments at a time."""

    @F.arrow_udf("array<array<bigint>>")
    def compose_transitions(blocks: pa.Array) -> pa.Array:
        return _transitions_to_arrow(
            [turn_edits.compose_segment_transitions(block.as_py()) for block in blocks]
        )

    @F.arrow_udf("array<array<bigint>>")
    def select_transitions(
        blocks: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        block_args = zip(
            (block.as_py() for block in blocks),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return _transitions_to_arrow(
            [turn_edits.select_min_cost_transitions(*args) for args in block_args]
        )

    ordered_transitions = F.sort_array(F.collect_list(F.struct("segment", "passages")))[
        "passages"
    ].alias("stretches")
    blocks_df = summaries_df.groupBy(
        "key", F.expr(f"segment div {fan_in}").alias("block")
    ).agg(ordered_transitions)
    if max_segments <= fan_in:
        blocks_df = blocks_df.withColumns(
            {"entry": F.lit(OPENING), "exit": F.lit(CLOSED)}
        )
    else:
        blocks_df = stage_and_release(blocks_df)
        block_summaries_df = blocks_df.select(
            "key",
            F.col("block").alias("segment"),
            compose_transitions("stretches").alias("passages"),
        )
        states_df = _resolve_boundary_states(
            block_summaries_df, (max_segments - 1) // fan_in + 1, fan_in
        )
        blocks_df = blocks_df.join(
            states_df.withColumnRenamed("segment", "block"), ["key", "block"]
        )
    selected_df = blocks_df.select(
        "key",
        "block",
        F.posexplode(select_transitions("stretches", "entry", "exit")).alias(
            "place", "passage"
        ),
    )
    state_columns = (
        F.col("passage")[i].cast("int").alias(name)
        for i, name in enumerate(["entry", "exit"])
    )
    return stage_and_release(
        selected_df.select(
            "key",
            (F.col("block") * fan_in + F.col("place")).alias("segment"),
            *state_columns,
        )
    )


def _transitions_to_arrow(
    transition_lists: list[list[turn_edits.SegmentTransition]],
) -> pa.Array:
    return pa.array(transition_lists, pa.list_(pa.list_(pa.int64())))


def _flag_faults(segments_df: DataFrame) -> DataFrame:
    """Add each row's fault and the segment's ``shape``, a string encoding the roles and faults.

    The search needs only the shape, so no text leaves the JVM.
    """

    def classify_fault(row: Column, is_duplicate: Column) -> Column:
        text = F.rtrim(row["text"], F.lit(_WHITESPACE))
        has_end_punctuation = F.greatest(*map(text.endswith, ".!?"))
        return (
            F.when(text == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~has_end_punctuation, "truncated")
            .otherwise("")
        )

    def encode_turn(role: Column, fault: Column) -> Column:
        initial = F.when(
            _role_initial(role).isin(*"sua"), _role_initial(role)
        ).otherwise("x")
        return (
            F.when(fault == "", initial)
            .when(fault == "truncated", F.upper(initial))
            .otherwise(MUST_GO)
        )

    symbols = F.zip_with("rows.role", "faults", encode_turn)
    flagged_df = segments_df.withColumn(
        "faults", F.zip_with("rows", "repeats", classify_fault)
    )
    return flagged_df.withColumn(
        "shape", F.concat_ws("", symbols, F.when(F.col("is_last"), END))
    )


def _repair_segments(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    @F.arrow_udf(
        "cost bigint, audit string, turns array<struct<row: int, role: string>>"
    )
    def find_edits(
        shapes: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        @lru_cache(_SHAPE_CACHE_SIZE)
        def repair_shape(shape: str, entry_state: int, exit_state: int) -> tuple:
            cost, audit = turn_edits.find_min_cost_edits(
                shape, entry_state, exit_state, costs
            )
            return cost, audit, list(turn_edits.apply_edits(shape, entry_state, audit))

        turns_type = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
        results = list(
            map(
                repair_shape,
                shapes.to_pylist(),
                entry_states.to_pylist(),
                exit_states.to_pylist(),
            )
        )
        return pa.array(
            results,
            pa.struct({"cost": pa.int64(), "audit": pa.string(), "turns": turns_type}),
        )

    def build_repaired_turn(turn: Column) -> Column:
        source_row = F.get("rows", turn["row"])
        role = F.coalesce(turn["role"], source_row["role"])
        text = F.coalesce(source_row["text"], F.lit(""))
        return F.struct(
            source_row["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    def is_invalid_pair(previous_role: Column, role: Column) -> Column:
        return ~F.concat(_role_initial(previous_role), _role_initial(role)).isin(
            *_VALID_ROLE_PAIRS
        )

    def count_matches(values: Column | str, target: object) -> Column:
        return F.size(F.filter(values, lambda value: value == target)).cast("long")

    turn_numbers = F.array_distinct(
        F.array_compact(F.array_prepend("rows.turn", F.col("before.turn")))
    )
    turn_span = (
        F.array_max(turn_numbers).cast("decimal(20, 0)") - F.array_min(turn_numbers) + 1
    )
    invalid_pair_flags = F.zip_with(
        F.array_prepend("rows.role", F.col("before.role")), "rows.role", is_invalid_pair
    )
    edits_df = _flag_faults(segments_df).withColumn(
        "edits", find_edits("shape", "entry", "exit")
    )
    return edits_df.select(
        "key.conv_id",
        "segment",
        "is_last",
        F.coalesce(turn_span - F.size(turn_numbers), F.lit(0)).alias("gaps"),
        *(count_matches("faults", fault).alias(fault) for fault in FAULT_TYPES),
        count_matches(invalid_pair_flags, True).alias("illegal"),
        "edits.cost",
        "edits.audit",
        F.transform("edits.turns", build_repaired_turn).alias("repaired"),
    )


def _role_initial(role: Column) -> Column:
    return F.left(role, F.lit(1))
