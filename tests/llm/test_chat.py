"""Tests for chat formatting. All chat turns are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tabloop.llm.chat import format_chats, concat_segment_text, filter_valid_chats
from tabloop.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate, Role
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import frame, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}
MARKUP_TEMPLATE = ChatTemplate(
    roles={
        "user": Role("<|user|>\n", "<|end|>\n", ("assistant",), may_start=True),
        "assistant": Role(
            "<|bot|>\n",
            "<|end|>\n",
            (),
            may_end=True,
            loss_on_text=True,
            loss_on_closing=True,
        ),
    },
    reserved=("<|",),
    escape="\\",
)


def test_segments_and_loss_flags_follow_the_template(spark):
    turns_df = frame(
        spark, [(1, 1, "assistant", "yes</s>"), (1, 0, "user", "ok?")], TURNS_SCHEMA
    )
    segments = [
        tuple(segment)
        for row in format_chats(turns_df).orderBy("position").collect()
        for segment in row.segments
    ]
    assert segments == [
        *[("<s>[INST]", False), ("ok?", False), ("[/INST]", False)],
        *[("[REPLY]", False), ("yes<\N{SYMBOL FOR ESCAPE}/s>", True), ("</s>", False)],
    ]
    loss_text = concat_segment_text(F.col("segments"), only_loss=True)
    assert collect_sorted_tuples(
        format_chats(turns_df, MARKUP_TEMPLATE), "position", loss_text
    ) == [(0, ""), (1, "yes</s><|end|>\n")]


@pytest.mark.parametrize("turns_per_part", [1, 3, 100])
def test_state_machine_reports_all_violations_regardless_of_chunk_size(
    spark, turns_per_part
):
    chats = ["suattaua", "uau", "aua", "uuasua", "u?a"]
    turns = [
        (n, 2 * turn - 3, ROLES[role], "text")
        for n, chat in enumerate(chats)
        for turn, role in enumerate(chat)
    ]
    formatted_df = format_chats(
        frame(spark, turns, TURNS_SCHEMA).repartition(3), turns_per_part=turns_per_part
    )
    assert collect_sorted_tuples(
        formatted_df.dropna(), "conv_id", "position", "violation"
    ) == [
        (1, 2, "unfinished"),
        (2, 0, "out_of_order"),
        (3, 1, "out_of_order"),
        (3, 3, "out_of_order"),
        (4, 1, "unknown_role"),
    ]
    assert collect_sorted_tuples(
        filter_valid_chats(formatted_df), "conv_id", "position"
    ) == [(0, position) for position in range(8)]


@pytest.mark.parametrize(
    "template", [INSTRUCT_TEMPLATE, MARKUP_TEMPLATE], ids=["instruct", "markup"]
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(c[:3] for c in template.controls),
        *(c[1:] for c in template.controls),
    ]
    fragments += [template.escape] * 8 + ["$1", "\\", *EDGE_CASE_TEXTS[1:]]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(600)
    ] + ["[INST] x" * 50_000]
    turns = [(rng.choice([*template.roles, text[:20]]), text) for text in texts]
    formatted_df = format_chats(
        frame(spark, [(0, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA),
        template,
    )
    segments = [row.segments for row in formatted_df.orderBy("position").collect()]
    assert not any(
        control in body.text for _, body, _ in segments for control in template.controls
    )
    rendered_df = frame(
        spark,
        [
            (
                "".join(
                    segment.text
                    for turn_segments in segments
                    for segment in turn_segments
                ),
            )
        ],
        "text string",
    )
    assert (
        list(map(tuple, rendered_df.select(template.parsed(F.col("text"))).first()[0]))
        == turns
    )


def test_nulls_ties_and_duplicate_rows_are_ordered_deterministically(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "b"),
        (None, 0, None, None),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(
            frame(spark, turns, TURNS_SCHEMA), "position", "state", "segments"
        )
    )
    texts = [
        text
        for _, text in collect_sorted_tuples(
            formatted_df, "position", concat_segment_text(F.col("segments"))
        )
    ]
    assert texts == [
        "<s>[ROLE][TEXT][/TEXT]",
        "[INST]b[/INST]",
        "[INST]b[/INST]",
        "[INST]last[/INST]",
    ]
    assert format_chats(frame(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"followed_by": ("nobody",)}, "undeclared"),
        ({"opening": "<|bot|>"}, "opening marker"),
        ({"closing": "\n"}, "two or more"),
        ({"closing": "###"}, "overlap"),
    ],
)
def test_rejects_invalid_template(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(
            MARKUP_TEMPLATE,
            roles=MARKUP_TEMPLATE.roles
            | {"user": replace(MARKUP_TEMPLATE.roles["user"], **change)},
        )
