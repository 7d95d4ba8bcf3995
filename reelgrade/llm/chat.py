"""Format conversations as training text, with a loss flag on every segment.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
dropped. Turns are sorted by ``turn``, then role and text, with nulls last, and duplicate rows are
kept as separate turns. A null text or role becomes an empty string. Rows with a null ``conv_id``
form one conversation. Every conversation is formatted in full, even if its role order is invalid.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgrade.llm.arrays import lengths_to_offsets, segment_sums, build_struct_array
from reelgrade.llm.batches import BATCH_BYTES, slices_by_weight, with_computed_columns
from reelgrade.llm.chat_templates import (
    INVALID,
    ChatTemplate,
    RoleStateMachine,
    Segment,
)
from reelgrade.llm.columns import to_valid_utf8
from reelgrade.llm.frames import lookup_join
from reelgrade.operators.ordering import number_rows
from reelgrade.sources.storage import materialize

_SEGMENTS_TYPE = pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()}))
_FORMATTED_SCHEMA = (
    "segments array<struct<text: string, loss: boolean>>, state string, misplaced long"
)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_part: int = 1000
) -> DataFrame:
    """Return one formatted row per conversation, or per ``part`` if it exceeds ``turns_per_part``.

    ``text`` is the concatenation of ``segments``. ``status`` covers the conversation through the
    end of the part: ``complete``, ``unfinished`` or ``invalid``. In the first invalid part,
    ``misplaced_turn`` is the zero-based index of the offending turn within the conversation.

    Parts are distributed across tasks, so conversations can be arbitrarily long.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    parts_df = _split_conversations(turns_df, template.machine, turns_per_part)

    def format_batch(rows: pa.StructArray) -> pa.StructArray:
        segments, results = [], []
        for turns, state, part in zip(*(field.to_pylist() for field in rows.flatten())):
            pairs = [(turn["role"], turn["text"]) for turn in turns]
            opening = (
                [Segment(template.opening, False)]
                if template.opening and part == 0
                else []
            )
            segments.append([*opening, *template.segments(pairs)])
            results.append(template.machine.run(state, (role for role, _ in pairs)))
        states, misplaced_idx = zip(*results)
        return build_struct_array(
            segments=pa.array(segments, _SEGMENTS_TYPE),
            state=pa.array(states),
            misplaced=pa.array(misplaced_idx, pa.int64()),
        )

    input_col = F.struct("turns", "entry_state", "part")
    parts_df = with_computed_columns(
        parts_df, input_col, _FORMATTED_SCHEMA, format_batch, _slice_parts_by_size
    )
    status = F.when(F.col("state").isin(*template.machine.complete), "complete")
    status = status.when(F.col("state") == INVALID, "invalid").otherwise("unfinished")
    return parts_df.select(
        "conv_id",
        "part",
        "n_parts",
        "segments",
        F.concat_ws("", "segments.text").alias("text"),
        status.alias("status"),
        (F.col("part") * turns_per_part + F.col("misplaced")).alias("misplaced_turn"),
    )


def _slice_parts_by_size(rows: pa.StructArray) -> Iterator[slice]:
    turns = rows.field("turns")
    sizes = pc.binary_length(turns.flatten().field("text")).cast(pa.int64()).to_numpy()
    weights = segment_sums(
        sizes + 1, lengths_to_offsets(turns.value_lengths().to_numpy())
    )
    return slices_by_weight(weights, BATCH_BYTES)


def _split_conversations(
    turns_df: DataFrame, machine: RoleStateMachine, turns_per_part: int
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_parts``, ``turns`` and ``entry_state`` for each part."""
    turn_number = F.col("turn")
    role = F.make_valid_utf8(F.col("role").cast("string"))
    sort_keys = (
        turn_number.isNull().alias("no_turn"),
        turn_number,
        role.isNull().alias("no_role"),
    )
    turn_struct = F.struct(
        *sort_keys, role.alias("role"), to_valid_utf8("text").alias("text")
    )
    df = turns_df.select("conv_id", turn_struct.alias("turn"))
    sorted_turns = F.sort_array(F.collect_list("turn"))
    turns_agg = F.transform(
        sorted_turns, lambda turn: turn.dropFields("no_turn", "turn", "no_role")
    )

    def group_as_single_part(short_convs_df: DataFrame) -> DataFrame:
        conversations_df = short_convs_df.groupBy("conv_id").agg(
            turns_agg.alias("turns")
        )
        single_part_df = conversations_df.selectExpr("*", "0L AS part", "1L AS n_parts")
        return single_part_df.withColumn("entry_state", F.lit(machine.start))

    part_counts_df = df.groupBy("conv_id").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    long_convs_df = materialize(part_counts_df.where("n_parts > 1"))
    if long_convs_df.isEmpty():
        return group_as_single_part(df)
    df = lookup_join(df, long_convs_df, "conv_id", spread_by=F.col("turn"))
    numbered_df = number_rows(
        df.where("n_parts > 1"), ["conv_id", "turn"], "place"
    ).rows
    offsets_df = materialize(
        numbered_df.groupBy("conv_id").agg(F.min("place").alias("first"))
    )
    joined_df = lookup_join(
        numbered_df, offsets_df, "conv_id", spread_by=F.col("place")
    )
    by_part = joined_df.groupBy(
        "conv_id", F.expr(f"(place - first) DIV {turns_per_part} AS part"), "n_parts"
    )
    multi_part_df = _with_entry_states(
        materialize(by_part.agg(turns_agg.alias("turns"))), machine
    )
    return group_as_single_part(df.where("n_parts IS NULL")).unionByName(multi_part_df)


def _with_entry_states(parts_df: DataFrame, machine: RoleStateMachine) -> DataFrame:
    """Add ``entry_state`` by running each part from every state, then chaining the results.

    The sequential pass only needs one small row per part.
    """
    states = machine.states

    def compute_exit_states(role_lists: pa.ListArray) -> pa.StructArray:
        exit_states = [
            [machine.run(s, roles)[0] for s in states]
            for roles in role_lists.to_pylist()
        ]
        return build_struct_array(exits=pa.array(exit_states))

    def slice_by_turn_count(role_lists: pa.ListArray) -> Iterator[slice]:
        return slices_by_weight(role_lists.value_lengths().to_numpy(), BATCH_BYTES // 8)

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = machine.start
        for batch in batches:
            entry_states = []
            for part, exit_states in zip(
                batch["key"].field("part").to_pylist(), batch["exits"].tolist()
            ):
                entry_states.append(state if part else machine.start)
                state = exit_states[states.index(entry_states[-1])]
            yield pa.record_batch(
                {"key": batch["key"], "entry_state": pa.array(entry_states)}
            )

    keyed_df = parts_df.withColumn("key", F.struct("conv_id", "part"))
    exit_states_df = with_computed_columns(
        keyed_df,
        F.col("turns.role"),
        "exits array<string>",
        compute_exit_states,
        slice_by_turn_count,
    )
    partitioned_df = exit_states_df.select("key", "exits").repartition("key.conv_id")
    sorted_df = partitioned_df.sortWithinPartitions("key")
    schema = sorted_df.select("key", F.lit("").alias("entry_state")).schema
    return keyed_df.join(sorted_df.mapInArrow(propagate_states, schema), "key").drop(
        "key"
    )
