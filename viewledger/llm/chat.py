"""Format conversations for training using a declarative chat template.

A finite-state machine over roles validates the turn order, and each turn is emitted as text segments with a loss
flag. The state after a turn is its role, so each turn depends only on the adjacent turns and a conversation of any
length can be distributed across tasks. Everything runs in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.columns import text_or_empty
from viewledger.operators.ordered import next_value, previous, running_count, scan


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``.

    A valid conversation starts with one of ``first_roles``, follows the transitions in ``next_roles`` and ends with
    one of ``last_roles``. The loss mask covers the text of ``loss_roles`` turns, plus their ``turn_end`` if
    ``loss_on_end`` is set.

    Within a text, ``escape`` and the two turn markers are encoded as ``escape`` followed by a digit; within a role,
    so is ``role_end``. Text therefore cannot inject a turn boundary, and escaping is always reversible.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str
    first_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    last_roles: tuple[str, ...]
    loss_roles: tuple[str, ...]
    loss_on_end: bool = False
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        markers = self._controls(in_role=True)[1:]
        if len(self.escape) != 1 or self.escape.isdigit():
            raise ValueError("the escape must be one character other than a digit")
        if any(
            not marker or marker[0].isdigit() or self.escape in marker
            for marker in markers
        ):
            raise ValueError(
                "a marker must not be empty, start with a digit or contain the escape"
            )

    def _controls(self, in_role: bool) -> list[str]:
        return [self.escape, self.turn_start, self.turn_end, *[self.role_end] * in_role]

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        for code, control_token in enumerate(self._controls(in_role)):
            text = F.replace(text, F.lit(control_token), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for code, control_token in reversed(
            list(enumerate(self._controls(in_role=True)))
        ):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(control_token))
        return text


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>",
    separator="\n",
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
    loss_roles=("assistant",),
)


def format_turns(turns_df: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Return ``conv_id``, zero-based ``position``, ``segments`` (text, loss) and ``fault`` for each input row.

    ``fault`` is ``unknown_role``, ``out_of_order``, ``unfinished`` (the final role is not in ``last_roles``) or null.
    Invalid turns are still formatted. Rows are ordered by ``turn``, nulls last, with a content hash as the
    tie-breaker. Duplicate rows count as separate turns, a null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sort_keys = [
        F.isnull("turn").cast("long"),
        F.zeroifnull("turn").cast("long"),
        F.xxhash64("role", "text"),
    ]
    scan_steps = {
        "number": running_count(),
        "state": previous("role"),
        "next_role": next_value("role"),
    }
    return scan(cleaned_df, ["conv_id"], sort_keys, scan_steps).select(
        "conv_id",
        (F.col("number") - 1).alias("position"),
        _build_segments(template).alias("segments"),
        _validate_turn(template).alias("fault"),
    )


def assemble_examples(
    formatted_df: DataFrame, turns_per_example: int = 1024
) -> DataFrame:
    """Aggregate the output of ``format_turns`` into ``conv_id``, ``part``, ``text``, ``segments`` and ``faults``.

    Each conversation becomes one row, or is split into several parts if it exceeds ``turns_per_example`` turns.
    """
    part = F.floor(F.col("position") / turns_per_example).alias("part")
    turns = F.sort_array(
        F.collect_list(F.struct("position", "segments", "fault"))
    ).alias("turns")
    segments = F.flatten("turns.segments")
    return (
        formatted_df.groupBy("conv_id", part)
        .agg(turns)
        .select(
            "conv_id",
            "part",
            F.array_join(segments["text"], "").alias("text"),
            segments.alias("segments"),
            F.array_distinct(F.array_compact("turns.fault")).alias("faults"),
        )
    )


def parse_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text into an array of unescaped (role, text) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        role = F.substring_index(raw_turn, template.role_end, 1)
        header_length = F.length(role) + len(template.role_end)
        body = raw_turn.substr(
            header_length + 1,
            F.length(raw_turn)
            - header_length
            - len(template.turn_end + template.separator),
        )
        return F.struct(
            template.unescaped(role).alias("role"),
            template.unescaped(body).alias("text"),
        )

    raw_turns = F.split(text, re.escape(template.turn_start))
    return F.transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)


def loss_text(segments: Column, template: ChatTemplate = CHATML) -> Column:
    """Concatenate the segments included in the loss, in order, and unescape the result."""
    return template.unescaped(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _build_segments(template: ChatTemplate) -> Column:
    is_loss_role = F.col("role").isin(*template.loss_roles)
    role = template.escaped(F.col("role"), in_role=True)
    segments = [
        (
            F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)),
            F.lit(False),
        ),
        (template.escaped(F.col("text")), is_loss_role),
        (F.lit(template.turn_end), is_loss_role & F.lit(template.loss_on_end)),
        (F.lit(template.separator), F.lit(False)),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _validate_turn(template: ChatTemplate) -> Column:
    role = F.col("role")
    previous_role = F.col("state")
    is_valid_transition = F.when(
        previous_role.isNull(), role.isin(*template.first_roles)
    )
    for from_role, to_roles in template.next_roles.items():
        is_valid_transition = is_valid_transition.when(
            previous_role == from_role, role.isin(*to_roles)
        )
    return (
        F.when(~role.isin(*template.next_roles), "unknown_role")
        .when(~is_valid_transition.otherwise(False), "out_of_order")
        .when(F.isnull("next_role") & ~role.isin(*template.last_roles), "unfinished")
    )
