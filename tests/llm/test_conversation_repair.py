"""Tests for conversation repair. All chat turns are synthetic, and most are deliberately corrupted."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabloop.llm.chat import format_chats
from tabloop.llm.chat_template import INSTRUCT_TEMPLATE
from tabloop.llm.conversation_repair import (
    SPECULATIVE_BOUNDARY_VECTOR,
    plan_repairs,
    apply_repairs,
)
from tabloop.llm.jobs import audit_repairs
from tabloop.llm.repair_lattice import START, EditCosts, Lattice
from tabloop.operators import frames
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.repairs import expected_repair_audit
from tests.support import frame, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def rows_of(symbols):
    texts = (
        " " if symbol == "x" else f"Turn {n}" + "." * symbol.islower()
        for n, symbol in enumerate(symbols)
    )
    return [
        (n, ROLES[symbol.lower()], text)
        for n, (symbol, text) in enumerate(zip(symbols, texts))
    ]


def repair_unchunked(symbols, costs=EditCosts()):
    lattice = Lattice(costs)
    moves = lattice.trace(
        f"{symbols}.",
        lattice.backward(f"{symbols}.", SPECULATIVE_BOUNDARY_VECTOR),
        START,
    )
    return sum(move.cost for move in moves), "".join(move.edits for move in moves)


@given(st.text("suaoSUAOx", max_size=8))
def test_trace_returns_lexicographically_first_min_cost_edit_sequence(symbols):
    assert repair_unchunked(symbols) == expected_repair_audit(0, rows_of(symbols))[6:8]


@given(st.text("suaoSUAOx.", max_size=30), st.tuples(*[st.integers(0, 6)] * 3))
def test_incremental_backward_pass_matches_full_recompute(symbols, costs):
    lattice = Lattice(EditCosts())
    boundary_vector = (0, *costs)
    speculative = lattice.backward(symbols, SPECULATIVE_BOUNDARY_VECTOR)
    assert lattice.backward(symbols, boundary_vector, speculative) == lattice.backward(
        symbols, boundary_vector
    )


def test_audit_matches_reference_implementation(spark):
    rng = random.Random(23)
    roles = [*ROLES.values(), "assistant", "admin", "", None]
    texts = [*EDGE_CASE_TEXTS, "Yes.", "Why? \n", "No!", "So"]

    def make_turn(n):
        text = rng.choice([rng.choice(texts), f"Turn {n}."])
        return rng.choice([n, n, n, 2 * n, None]), rng.choice(roles), text

    chats = {None: rows_of("au")} | {
        n: [make_turn(n) for n in range(rng.randint(0, 8))] for n in range(400)
    }
    chats[400] = [(0, "user", "long " * 300_000)] * 2
    turns_df = frame(
        spark,
        [(conv_id, *row) for conv_id, rows in chats.items() for row in rows],
        TURNS_SCHEMA,
    )
    expected_ids_df = frame(spark, [(conv_id,) for conv_id in chats], "conv_id long")
    audit_df = audit_repairs(
        with_conflicting_columns(
            turns_df.repartition(3), "position", "fault", "origin"
        ),
        expected_ids_df,
    )
    assert collect_sorted_tuples(audit_df) == [
        expected_repair_audit(*chat) for chat in chats.items()
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=1, delete=2, insert=5, truncated=7)]
)
def test_chunked_repair_matches_unchunked_on_long_conversations(
    spark, no_broadcasts, monkeypatch, costs
):
    rng = random.Random(24)
    # Costs never converge for the first four chats, so their first edit depends on their last turn.
    chats = [
        "o" * 400,
        "o" * 401,
        "u" * 333,
        f"s{'x' * 500}a",
        "".join(rng.choices("suuuaaaoUAx", k=1_500)),
    ]
    turns_df = frame(
        spark,
        [(n, *row) for n, symbols in enumerate(chats) for row in rows_of(symbols)],
        TURNS_SCHEMA,
    )
    original_write_step = frames._write_step
    write_calls = []
    monkeypatch.setattr(
        frames,
        "_write_step",
        lambda *args: write_calls.append(args) or original_write_step(*args),
    )
    repairs_df = plan_repairs(turns_df, costs, chunk_rows=7)
    edits = collect_sorted_tuples(repairs_df, "place", "conv_id", "cost", "edit")
    for n, symbols in enumerate(chats):
        edit_costs, edit_codes = zip(
            *((cost, edit) for _, conv_id, cost, edit in edits if conv_id == n)
        )
        assert (sum(edit_costs), "".join(edit_codes)) == repair_unchunked(
            symbols, costs
        )
    assert len(write_calls) < 25
    assert (
        format_chats(apply_repairs(repairs_df), INSTRUCT_TEMPLATE)
        .where("violation is not null")
        .isEmpty()
    )


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert audit_repairs(frame(spark, [], TURNS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="insert"):
        plan_repairs(frame(spark, [], TURNS_SCHEMA), EditCosts(insert=0))
