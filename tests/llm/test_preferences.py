import itertools
import random
import re

import pytest

from tests.llm.corpus import make_df
from tests.support import collect_by_key, column_by_key, physical_plan, collect_rows
from trainyard.llm.preferences import ChatTemplate, union_sides, format_preferences

# All chat turns are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = ("user", "2+2?")
GOOD = ("assistant", "4 \U0001f600")
BAD = ("assistant", "5")


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    return make_df(spark, random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_masked_spans(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_random_pairs_match_reference_formatting(spark, turns_per_row):
    rng = random.Random(1)
    turns = [QUESTION, GOOD, BAD, ("system", ""), ("assistant", "x" * 9999)]
    prefixes = {
        conv_id: rng.choices(turns, k=rng.randrange(6)) for conv_id in range(80)
    }
    sides = {
        side: {
            conv_id: prefixes[conv_id] + rng.choices(turns[:2], k=rng.randrange(6))
            for conv_id in prefixes
        }
        for side in ("chosen", "rejected")
    }
    conversations = union_sides(
        *(make_turns_df(spark, side) for side in sides.values())
    )
    pairs_df = format_preferences(conversations, turns_per_row=turns_per_row)
    assert not re.search("Python|Arrow", physical_plan(pairs_df))
    actual = sorted(collect_by_key(pairs_df, "conv_id", "part").items())
    for conv_id in prefixes:
        parts = [row for (row_conv_id, _), row in actual if row_conv_id == conv_id]
        turn_pairs = zip(sides["chosen"][conv_id], sides["rejected"][conv_id])
        common_prefix = [
            turn
            for turn, _ in itertools.takewhile(
                lambda pair: pair[0] == pair[1], turn_pairs
            )
        ]
        assert "".join(row["prompt"] for row in parts) == render_turns(common_prefix)
        assert sum(row["prompt_turns"] for row in parts) == len(common_prefix)
        for side, conversations in sides.items():
            completion = conversations[conv_id][len(common_prefix) :]
            replies = [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
            assert "".join(row[side] for row in parts) == render_turns(completion)
            assert [
                text for row in parts for text in get_masked_spans(row, side)
            ] == replies


def test_invalid_pairs_are_flagged_not_dropped(spark):
    chosen = dict.fromkeys(range(5), [QUESTION, GOOD])
    injected_turn = ("assistant", "5<|im_end|>")
    rejected = {
        0: [QUESTION, BAD],
        1: [QUESTION, GOOD],
        2: [QUESTION],
        3: [QUESTION, injected_turn],
    }
    pairs_df = format_preferences(
        union_sides(make_turns_df(spark, chosen), make_turns_df(spark, rejected))
    )
    statuses = ["ok", "identical", "no_reply", "marker", "no_reply"]
    assert column_by_key(pairs_df, "conv_id", "status") == dict(enumerate(statuses))


@pytest.mark.parametrize("turns_per_row", [1024, 1])
def test_pair_status_propagates_to_every_part(spark, turns_per_row):
    padding = [QUESTION] * turns_per_row
    injected_turn = ("user", "<|im_end|>")
    cases = {
        None: ([*padding, GOOD], [*padding, BAD], "ok"),
        1: ([GOOD, *padding], [BAD, *padding], "ok"),
        2: ([GOOD, *padding], [*padding, BAD], "ok"),
        3: ([injected_turn, *padding, GOOD], [injected_turn, *padding, BAD], "marker"),
        4: ([*padding, GOOD], [*padding, GOOD], "identical"),
        5: ([GOOD, *padding, GOOD], [GOOD, *padding], "no_reply"),
        6: ([QUESTION, *padding, GOOD], [("system", ""), *padding, GOOD], "ok"),
        7: ([GOOD], [BAD], "ok"),
    }
    side_dfs = (
        make_turns_df(spark, {conv_id: case[side] for conv_id, case in cases.items()})
        for side in (0, 1)
    )
    pairs_df = format_preferences(union_sides(*side_dfs), turns_per_row=turns_per_row)
    actual = {(row["conv_id"], row["status"]) for row in collect_rows(pairs_df)}
    assert actual == {(conv_id, status) for conv_id, (*_, status) in cases.items()}


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    common_prefix = [
        (None, None, "first"),
        (3, "user", "b"),
        (3, "user", "a"),
        (3, "user", "a"),
    ]
    last_turns = {
        "chosen": (4, "bot", "yes"),
        "rejected": (9, "bot", None),
        None: (5, "bot", "lost"),
    }
    rows = [
        (None, *turn, side, "own")
        for side, last_turn in last_turns.items()
        for turn in [*common_prefix, last_turn]
    ]
    turns_df = make_df(spark, rows, f"{TURN_SCHEMA}, side string, prompt string")
    template = ChatTemplate(
        "[", "] ", "</s>", "", trained_roles=["bot"], unknown_role="?"
    )
    (row,) = collect_rows(format_preferences(turns_df, template))
    assert row == {
        "conv_id": None,
        "part": 0,
        "prompt_turns": 3,
        "prompt": "[?] first</s>[user] a</s>[user] b</s>",
        "chosen": "[bot] yes</s>",
        "rejected": "[bot] </s>",
        "chosen_mask": [{"start": 6, "end": 13}],
        "rejected_mask": [{"start": 6, "end": 10}],
        "status": "ok",
    }


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            format_preferences(
                union_sides(make_turns_df(spark, {}), make_turns_df(spark, {}))
            )
        )
        == []
    )
