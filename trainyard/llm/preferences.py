"""Formatting chosen and rejected conversations for preference training, with built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from trainyard.llm.texts import column
from trainyard.operators.joins import join_lookup

TURNS_PER_ROW = 1024

_SIDES = ("chosen", "rejected")
_SPANS_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``after_role``, text, ``closing`` and ``between``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            header = lit(self.opening), turn["role"], lit(self.after_role)
            return concat(*header, turn["text"], lit(self.closing + self.between))

        return array_join(transform(turns, render_turn), "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the spans of rendered text to train on: each reply and its ``closing`` marker."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = (
                acc["at"] + length(turn["role"]) + len(self.opening + self.after_role)
            )
            end = start + length(turn["text"]) + len(self.closing)
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), appended).otherwise(
                acc["spans"]
            )
            return struct((end + len(self.between)).alias("at"), spans.alias("spans"))

        initial = struct(lit(0).alias("at"), array().cast(_SPANS_TYPE).alias("spans"))
        return aggregate(turns, initial, add_turn, lambda acc: acc["spans"])

    def has_reply(self, turns: Column) -> Column:
        """Return whether any turn has a role in ``trained_roles``."""
        return exists(turns, lambda turn: turn["role"].isin(*self.trained_roles))

    def is_imitated(self, turns: Column) -> Column:
        """Return whether any role or text contains the template's opening or closing marker."""
        markers = lit(
            [marker for marker in (self.opening, self.closing) if marker.strip()]
        )

        def contains_marker(turn: Column) -> Column:
            content = concat(turn["role"], lit(self.after_role), turn["text"])
            return exists(
                markers.cast("array<string>"), lambda marker: content.contains(marker)
            )

        return exists(turns, contains_marker)


def union_sides(
    chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id"
) -> DataFrame:
    """Union the chosen and rejected turns into the input schema of ``format_preferences``."""
    chosen_turns, rejected_turns = (
        turns.select(column(id_col), lit(side).alias("side"), "turn", "role", "text")
        for turns, side in zip((chosen, rejected), _SIDES)
    )
    return chosen_turns.unionByName(rejected_turns)


def format_preferences(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render each conversation pair as a shared prompt and two completions with loss masks.

    The input has one row per turn: the pair's id, its ``side`` (``chosen`` or ``rejected``),
    ``turn``, ``role`` and ``text``. In the output, ``prompt`` holds the ``prompt_turns`` leading
    turns whose role and text match on both sides. ``chosen`` and ``rejected`` are the completions,
    and ``chosen_mask`` and ``rejected_mask`` are the spans to train on, as zero-based, end-exclusive
    code point offsets. ``status`` is ``ok`` or the reason the pair is invalid: ``identical``,
    ``no_reply`` on either side, or a template ``marker`` inside a turn. Every part of a pair has
    the status of the whole pair.

    A pair normally produces one row, with ``part`` 0. Conversations whose turn numbers reach
    ``turns_per_row`` are split into further parts, so no task collects an unbounded conversation;
    concatenate their columns in ``part`` order. Turns are compared within a part, so shared turns
    in those conversations must be numbered consistently on both sides.

    Turns are sorted by number (nulls first), role and text, and duplicate rows are dropped. Null
    text is treated as empty, and a null role as the template's ``unknown_role``. A missing side has
    no turns, and null is a valid id. Extra columns and turns with a null or unknown side are
    ignored. Text is never truncated. Empty input returns an empty result.
    """
    if turns_per_row < 1:
        raise ValueError("a row must hold at least one turn")
    turn_number = col("turn").cast("long")
    turns = conversations.select(
        column(id_col).alias("id"),
        call_function("div", greatest(turn_number, lit(0)), lit(turns_per_row)).alias(
            "part"
        ),
        turn_number.alias("turn"),
        coalesce("role", lit(template.unknown_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
        "side",
    )
    parts = join_lookup(
        _compare_parts(turns), _summarize_long_pairs(turns, template), ["id"]
    )
    prompt_turns = when(col("part") > col("fork"), 0).otherwise(col("agreed"))
    split = parts.withColumn("prompt_turns", prompt_turns).select(
        "id",
        "part",
        "pair_status",
        "prompt_turns",
        F.slice("chosen", 1, col("prompt_turns")).alias("prompt"),
        *(
            F.slice(side, col("prompt_turns") + 1, size(side)).alias(side)
            for side in _SIDES
        ),
    )
    rendered = split.withColumns(
        {
            **{name: template.render(col(name)) for name in ("prompt", *_SIDES)},
            **{f"{side}_mask": template.loss_mask(col(side)) for side in _SIDES},
            "is_imitated": template.is_imitated(concat("prompt", *_SIDES)),
        }
    )
    part_status = _pair_status(
        col("chosen") == col("rejected"),
        least(size("chosen_mask"), size("rejected_mask")) > 0,
        col("is_imitated"),
    )
    with_status = rendered.withColumn("status", coalesce("pair_status", part_status))
    return with_status.drop("pair_status", "is_imitated").withColumnRenamed(
        "id", id_col
    )


def _pair_status(
    is_identical: Column, both_have_reply: Column, has_marker: Column
) -> Column:
    invalid_reason = when(is_identical, "identical").when(~both_have_reply, "no_reply")
    return invalid_reason.when(has_marker, "marker").otherwise("ok")


def _compare_parts(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns per part, with their common prefix length as ``agreed``."""
    sorted_turns = sort_array(collect_set(struct("turn", "role", "text", "side")))
    parts = turns.groupBy("id", "part").agg(sorted_turns.alias("turns"))

    def select_side(side: str) -> Column:
        side_turns = F.filter("turns", lambda turn: turn["side"] == side)
        return transform(
            side_turns, lambda turn: turn.dropFields("turn", "side")
        ).alias(side)

    matches = zip_with(*_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    prefix_len = array_position(array_append(matches, False), False).cast("int") - 1
    return parts.select("id", "part", *map(select_side, _SIDES)).withColumn(
        "agreed", prefix_len
    )


def _summarize_long_pairs(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """For the rare multi-part pairs, return the first diverging part (``fork``) and the status."""
    pair_flags = turns.groupBy("id").agg(
        (F.min("part") < F.max("part")).alias("is_long")
    )
    parts = _compare_parts(
        join_lookup(turns, pair_flags.filter("is_long"), ["id"]).filter("is_long")
    )
    chosen, rejected = map(col, _SIDES)
    diverging_part = F.min(when(chosen != rejected, col("part")))

    def completion_has_reply(side: Column) -> Column:
        suffix = F.slice(side, col("agreed") + 1, size(side))
        last_reply_part = F.max(when(template.has_reply(side), col("part")))
        # In parts after the sides diverge, even matching turns belong to the completions.
        return bool_or(template.has_reply(suffix)) | coalesce(
            last_reply_part > diverging_part, lit(False)
        )

    status = _pair_status(
        bool_and(template.render(chosen) == template.render(rejected)),
        completion_has_reply(chosen) & completion_has_reply(rejected),
        bool_or(template.is_imitated(concat(chosen, rejected))),
    )
    return parts.groupBy("id").agg(
        diverging_part.alias("fork"), status.alias("pair_status")
    )
