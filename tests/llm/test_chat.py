"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reelgrade.llm.chat import format_conversations
from reelgrade.llm.chat_audit import audit_conversations
from reelgrade.llm.chat_templates import (
    TurnFormat,
    header_template,
    instruction_template,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256, with_conflicting_columns

TEMPLATES = [instruction_template(), header_template()]
FRAGMENTS = [
    *"\\<[/ \né",
    "s>",
    "INST]",
    "{role}",
    *(c for t in TEMPLATES for c in t.controls),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def expected_digests(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is None, turn, role is None, role or "", text or "")
        )
    digests = {}
    for conv_id, turns in conversations.items():
        turns = [turn[-2:] for turn in sorted(turns)]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
    return digests


@pytest.mark.parametrize("template", TEMPLATES)
@given(
    turns=st.lists(
        st.tuples(st.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS)
    )
)
def test_turns_round_trip_through_template(template, turns):
    formatted = "".join(segment.text for segment in template.segments(turns))
    assert list(template.parse(formatted)) == turns
    assert not any(
        c in template.escape(text) for _, text in turns for c in template.controls
    )


def test_rejects_template_vulnerable_to_marker_injection():
    with pytest.raises(ValueError, match="must begin with a control"):
        replace(TEMPLATES[0], formats={"user": TurnFormat("User: ", "\n")})


def test_loss_applies_only_to_assistant_text_and_end_tokens(spark):
    turns_df = table(spark, [(1, 1, "assistant", "Yes</s>"), (1, 0, "user", "Hi")])
    row = format_conversations(turns_df, instruction_template(loss_on_end=True)).first()
    assert row.text == "<s>[INST] Hi[/INST] Yes<\\/s></s>"
    assert [text for text, loss in row.segments if loss] == ["Yes<\\/s>", "</s>"]


@pytest.mark.parametrize("turns_per_part", [1000, 3, 1])
def test_state_machine_validates_role_order_across_parts(spark, turns_per_part):
    expected = {
        "ua": ("complete", None),
        "suauauaua": ("complete", None),
        "uauau": ("unfinished", None),
        "aua": ("invalid", 0),
        "uauuauaua": ("invalid", 3),
        "uauasua": ("invalid", 4),
        "ut": ("invalid", 1),
        "u-a": ("invalid", 1),
    }
    rows = [
        (i, turn, ROLES[r], "x")
        for i, roles in enumerate(expected)
        for turn, r in enumerate(roles)
    ]
    parts_df = format_conversations(table(spark, rows), TEMPLATES[0], turns_per_part)
    status_df = parts_df.groupBy("conv_id").agg(
        F.max_by("status", "part"), F.sum("misplaced_turn")
    )
    assert [row[1:] for row in sorted(status_df.collect())] == list(expected.values())


@pytest.mark.parametrize("turns_per_part", [1000, 4])
def test_formatting_preserves_edge_case_rows(spark, turns_per_part):
    rng = random.Random(0)
    column_values = (
        [None, 1, 2],
        [None, 0, 1, 2],
        list(ROLES.values()),
        EDGE_CASE_TEXTS + FRAGMENTS,
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(60)] * 2
    turns_df = with_conflicting_columns(table(spark, rows), "part", "turns", "segments")
    formatted_df = format_conversations(turns_df, TEMPLATES[0], turns_per_part)
    digests = audit_conversations(formatted_df, TEMPLATES[0]).collect()
    assert {row.conv_id: row[1:5] for row in digests} == expected_digests(rows)


def test_large_conversation_is_distributed_across_partitions(spark, many_partitions):
    turns_df = spark.range(3000).selectExpr(
        "1 conv_id", "0 turn", "'user' role", "'x' text"
    )
    parts_df = format_conversations(turns_df, TEMPLATES[0], turns_per_part=50)
    partition_sizes = [
        n for _, n in parts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60 and max(partition_sizes) < 20
