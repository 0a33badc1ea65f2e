"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.tables import records, collect_sorted_tuples
from viewledger.llm.chat import (
    CHATML,
    assemble_examples,
    format_turns,
    loss_text,
    parse_turns,
)

BRACKET_TEMPLATE = replace(
    CHATML,
    turn_start="[turn]",
    role_end=": ",
    turn_end="(end)",
    separator="",
    escape="\\",
)


def conversations(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_formats_conversation_with_expected_text_and_loss_mask(spark):
    turns_df = conversations(
        spark, [(1, 5, "assistant", "Hello."), (1, 2, "user", "Hi <|im_end|>")]
    )
    (example,) = records(
        assemble_examples(format_turns(turns_df, replace(CHATML, loss_on_end=True)))
    )
    assert (
        example["text"]
        == "<|im_start|>user\nHi ␛2<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
    )
    assert [segment["text"] for segment in example["segments"] if segment["loss"]] == [
        "Hello.",
        "<|im_end|>",
    ]
    assert example["faults"] == []


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    markers = [
        template.turn_start,
        template.turn_end,
        template.role_end,
        template.escape,
    ]
    fragments = [
        *markers,
        *(marker[:-1] for marker in markers),
        *(marker[-1] for marker in markers),
        *"0123x",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(400)
    ]
    roles = ["user", "assistant", "assistant", None, *texts[-40:]]
    rows = [
        (turn % 50, turn, rng.choice(roles), text) for turn, text in enumerate(texts)
    ]
    examples = assemble_examples(
        format_turns(with_conflicting_columns(conversations(spark, rows)), template)
    )
    parsed_df = examples.select(
        "conv_id",
        parse_turns(F.col("text"), template),
        loss_text(F.col("segments"), template),
    )
    for conv_id, turns, loss in parsed_df.collect():
        expected_turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert list(map(tuple, turns)) == expected_turns
        assert loss == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_validates_role_order(spark):
    cases = {
        "system user assistant user assistant": [None] * 5,
        "user assistant tool tool assistant": [None] * 5,
        "assistant": ["out_of_order"],
        "user user assistant": [None, "out_of_order", None],
        "user assistant user": [None, None, "unfinished"],
        "user narrator assistant": [None, "unknown_role", "out_of_order"],
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    faults = [
        fault
        for _, _, fault in collect_sorted_tuples(
            format_turns(conversations(spark, rows)), "conv_id", "position", "fault"
        )
    ]
    assert faults == [fault for expected in cases.values() for fault in expected]


def test_skewed_conversation_is_split_into_ordered_parts(sliced):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], str(turn)) for turn in range(1000)
    ]
    examples = assemble_examples(
        format_turns(conversations(sliced, rows)), turns_per_example=300
    )
    parts = sorted(
        examples.select(
            "part", "faults", parse_turns(F.col("text")).alias("turns")
        ).collect()
    )
    assert [(len(part.turns), part.faults) for part in parts] == [
        (300, []),
        (300, []),
        (300, []),
        (100, []),
    ]
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        row[2:] for row in rows
    ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 1, "user", "b"),
    ]
    forward, backward = (
        records(assemble_examples(format_turns(conversations(spark, x))))
        for x in (rows, rows[::-1])
    )
    assert forward == backward
    assert forward[0]["text"].count("<|im_start|>") == 4 and forward[0][
        "text"
    ].endswith("last<|im_end|>\n")


def test_empty_input(spark):
    assert assemble_examples(format_turns(conversations(spark, []))).isEmpty()


def test_rejects_non_reversible_template():
    with pytest.raises(ValueError):
        replace(CHATML, escape="|")
