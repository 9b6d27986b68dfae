"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import make_df, read_table_rows, with_extra_columns
from tests.llm.plain_conversations import reference_repair, reference_report
from weekwatch.llm.conversations import repair_conversations
from weekwatch.llm.edit_search import EditSearch, total_edit_cost, edit_codes

SCHEMA = "conv_id bigint, turn int, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", " ", None]
TEXTS = [
    None,
    "",
    " \t\x0b\x0c",
    "Hi.",
    "Hi.",
    "cut off",
    "Why? \r\n",
    "\xa0",
    "ünï 🙂!",
    "u",
    "a\nb.",
]


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    rows = [(-1, 0, "user", "long " * 200_000)]
    for conv_id in [None, *range(120)]:
        for index in range(rng.choice([1, 2, 5, 9, 30])):
            turn = rng.choice([index, index, index, 2 * index, -3, None])
            text = rng.choice(TEXTS) if rng.random() < 0.4 else f"Turn {index}."
            rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1] * 9 + [3]
            )
    return rows


def test_edit_search_is_optimal_for_all_short_sequences():
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "other", "-": "user"}
    for sequence in (
        sequence
        for length in range(5)
        for sequence in product("suaoSUA-", repeat=length)
    ):
        texts = [
            "" if turn == "-" else f"{position}{'.' * turn.islower()}"
            for position, turn in enumerate(sequence)
        ]
        edits = EditSearch("".join(sequence)).cheapest()
        turns = [
            (roles[turn.lower()], text)
            for turn, text in zip(sequence, texts, strict=True)
        ]
        assert (total_edit_cost(edits), edit_codes(edits)) == reference_repair(turns)[
            :2
        ], sequence


def test_report_matches_reference(spark, small_dir):
    rows = read_table_rows(small_dir, "conversations", "conv_id turn role text")
    assert_same_rows(
        repair_conversations(make_df(spark, rows, SCHEMA)).report(),
        reference_report(rows),
    )


@pytest.mark.parametrize("long_turns", [256, 4])
def test_edge_case_rows_with_and_without_segmentation(spark, monkeypatch, long_turns):
    monkeypatch.setattr("weekwatch.llm.conversations.LONG_TURNS", long_turns)
    monkeypatch.setattr("weekwatch.llm.conversations.SEGMENT_TURNS", 3)
    turns_df = with_extra_columns(
        make_df(spark, make_edge_case_turns(), SCHEMA), "segment fault copies"
    )
    expected_ids_df = make_df(spark, [(None,), (5,), (999,), (999,)], "conv_id bigint")
    assert_same_rows(
        repair_conversations(turns_df).report(expected_ids_df),
        reference_report(make_edge_case_turns(), [999]),
    )


def test_handles_skewed_conversation(spark):
    rng = random.Random(1)
    rows = [
        (7, n, rng.choice(ROLES[:9]), rng.choice([f"{n}.", f"{n}.", f"{n}", "Hi."]))
        for n in range(1_500)
    ]
    rows += [(7, 3, "user", "Again.")] * 900 + [(8, 0, "user", "Hi.")]
    assert_same_rows(
        repair_conversations(make_df(spark, rows, SCHEMA)).report(),
        reference_report(rows),
    )


def test_repair_inserts_deduplicates_and_relabels_turns(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Yes?"),
    ]
    repairs = repair_conversations(
        make_df(
            spark,
            [(1, turn, *message) for turn, message in enumerate(messages)],
            SCHEMA,
        )
    )
    assert rows_of(
        repairs.turns().orderBy("segment", "step").select("turn", "role", "text")
    ) == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (1, "assistant", "Hello."),
        (2, "user", "Hi."),
        (4, "assistant", "Yes?"),
    ]


def test_empty_input_produces_empty_output(spark):
    repairs = repair_conversations(make_df(spark, [], SCHEMA))
    assert repairs.report().isEmpty() and repairs.turns().isEmpty()
