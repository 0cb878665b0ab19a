"""Tests for conversation auditing and repair. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.llm import queries
from duecast.llm.conversations import (
    audit_conversations,
    repair_conversations,
    get_repaired_turns,
)
from duecast.llm.lightest_paths import shortest_path_weights
from duecast.llm.turn_taking import CLOSED, OPENING, EditCosts, TurnOrderAligner
from duecast.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_row_counts,
    generate_text,
    read_stored_rows,
    add_conflicting_columns,
)

ROLES = [
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "admin",
    "User",
    "",
    None,
]


def conversations(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).coalesce(3)


def compute_expected_audits(rows) -> Counter:
    turns_by_conv = defaultdict(list)
    for conv_id, *row in rows:
        turns_by_conv[conv_id].append(row)
    return Counter(
        (conv_id, *brute_force.audit_conversation(turns))
        for conv_id, turns in turns_by_conv.items()
    )


def make_edge_case_turns() -> list[tuple]:
    rng, rows = random.Random(2), []
    for conv_id in (None, *range(150)):
        for _ in range(60 if conv_id == 0 else rng.randint(1, 9)):
            suffix = rng.choice([".", "!", "? \n", "?", ".", "", "é"])
            text = rng.choice(
                [
                    None,
                    "",
                    " \t\x0b",
                    "Again.",
                    *[f"Say {rng.randrange(99)}{suffix}"] * 9,
                ]
            )
            rows += [
                (conv_id, rng.choice([None, *range(-2, 30)]), rng.choice(ROLES), text)
            ] * rng.choice([1, 1, 2])
    return [
        *rows,
        (200, 1, "user", generate_text(30_000, 1) + "?"),
        (200, 2**40, "assistant", "Yes."),
    ]


def test_path_weight_encodes_cost_then_edit_codes():
    steps = TurnOrderAligner(EditCosts(delete=9)).steps("ua", [None, "blank"], True)
    assert shortest_path_weights(steps, OPENING) == {
        CLOSED: int.from_bytes(bytes([14]) + b"K\0\0D\0\0I\0\0", "big")
    }


@given(
    st.lists(
        st.tuples(
            st.sampled_from(ROLES), st.sampled_from([None, None, "truncated", "blank"])
        ),
        max_size=8,
    ),
    st.builds(
        EditCosts,
        st.integers(0, 6),
        st.integers(0, 12),
        st.integers(1, 5),
        st.integers(0, 5),
    ),
)
@settings(deadline=None, database=None, max_examples=400)
def test_shortest_path_is_min_cost_repair_with_lexicographic_tie_break(rows, costs):
    texts = [
        {None: f"{n}.", "truncated": f"{n}", "blank": ""}[fault]
        for n, (_, fault) in enumerate(rows)
    ]
    edits = TurnOrderAligner(costs).edits(
        [(role or "")[:1] for role, _ in rows], [f for _, f in rows], OPENING, CLOSED
    )
    expected = brute_force.audit_conversation(
        [(n, role, texts[n]) for n, (role, _) in enumerate(rows)], costs
    )
    assert (sum(op.cost for op in edits), "".join(op.edit for op in edits)) == expected[
        5:7
    ]


@pytest.mark.parametrize("block_rows", [512, 3])
def test_edge_case_audits_are_independent_of_block_size(spark, block_rows):
    turns = add_conflicting_columns(
        conversations(spark, make_edge_case_turns()), "position rows n_rows cost first"
    )
    assert collect_row_counts(
        audit_conversations(turns, block_rows=block_rows)
    ) == compute_expected_audits(make_edge_case_turns())


def test_repair_returns_expected_edit_script(spark):
    roles = "system user user user user assistant assistant".split()
    texts = ["Be brief.", "Hi!", "Hi!", "Hello.", "Why?", "Because", None]
    turns = conversations(
        spark, [(1, n, *row) for n, row in enumerate(zip(roles, texts))]
    )
    edits = repair_conversations(
        turns, EditCosts(rerole=2, delete=4, insert=3, truncated=9)
    ).orderBy("step")
    # KKDRKDDI has the same cost but loses the lexicographic tie-break.
    assert [tuple(row) for row in edits.drop("conv_id", "step").collect()] == [
        ("K", 0, None, 0, "system", "Be brief."),
        ("K", 0, None, 1, "user", "Hi!"),
        ("D", 4, "duplicate", 2, "user", "Hi!"),
        ("I", 3, None, None, "assistant", ""),
        ("K", 0, None, 3, "user", "Hello."),
        ("R", 2, None, 4, "assistant", "Why?"),
        ("D", 4, "truncated", 5, "assistant", "Because"),
        ("D", 4, "blank", 6, "assistant", ""),
    ]


def test_handles_empty_conversations_and_extreme_turn_numbers(spark):
    empty_digest = sha256(b"").hexdigest()
    extreme_df = conversations(
        spark, [(1, -(2**63), "user", ""), (1, 2**63 - 1, "assistant", "")]
    )
    assert collect_row_counts(audit_conversations(extreme_df)) == {
        (1, 2**63 - 1, 2, 0, 0, 0, 4, "DD", empty_digest): 1
    }
    assert collect_row_counts(
        audit_conversations(conversations(spark, []), extreme_df)
    ) == {(1, 0, 0, 0, 0, 0, 0, "", empty_digest): 1}
    assert repair_conversations(conversations(spark, [])).count() == 0


def test_sample_conversation_audits_match_brute_force(spark, medium_dir):
    rows = read_stored_rows(
        medium_dir, "conv_id", "turn", "role", "text", table="conversations"
    )
    assert collect_row_counts(
        queries.conversation_repairs(spark, medium_dir)
    ) == compute_expected_audits(rows)


def test_repaired_turns_are_contiguous_and_match_min_cost_repair(spark):
    rows = make_edge_case_turns()
    lines = defaultdict(list)
    repaired_df = get_repaired_turns(
        add_conflicting_columns(conversations(spark, rows), "step position edit"),
        block_rows=20,
    )
    for conv_id, turn, role, text in sorted(
        repaired_df.collect(), key=lambda row: row.turn
    ):
        assert turn == len(lines[conv_id])
        lines[conv_id].append(f"{role}:{text}")
    expected = {
        conv_id: digest for conv_id, *_, digest in compute_expected_audits(rows)
    }
    assert {
        conv_id: sha256("\n".join(lines[conv_id]).encode()).hexdigest()
        for conv_id in expected | lines
    } == expected
    assert get_repaired_turns(conversations(spark, [])).isEmpty()
