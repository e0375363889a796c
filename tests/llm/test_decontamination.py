import random
import re

import pytest

from tabloop.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    mark_contaminated,
    short_items,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs_df,
    apply_random_edits,
    shingles,
    with_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_containment_pairs(texts, items):
    for doc_id, text in enumerate(texts):
        doc_shingles = {
            width: shingles(re.findall(r"\w+", text.lower()), width)
            for width in (3, 4, 5)
        }
        for item_id, item in enumerate(items):
            item_shingles = shingles(item, 5)
            if (
                len(item) >= 3
                and (
                    containment := len(item_shingles & doc_shingles[min(len(item), 5)])
                    / len(item_shingles)
                )
                >= 0.75
            ):
                yield doc_id, item_id, containment


@pytest.mark.parametrize("plan", ["only_native_steps", "no_broadcasts"])
def test_find_contamination_matches_brute_force(spark, request, plan):
    request.getfixturevalue(plan)
    rng = random.Random(6)
    items = [
        words(rng, size) for size in (2, 3, 4, 5, 8, 12, 14, 20, 36, 37, 60, 130, 900)
    ]
    texts = [" ".join(items[4][:7]), " ".join([*words(rng, 20_000), *items[6]])]
    for n in range(300):
        item = items[8] if n % 3 == 0 else rng.choice(items)
        leak = apply_random_edits(rng, item, rng.randint(0, len(item) // 14))[
            rng.choice([0, 0, 1, 3]) :
        ]
        padding = [words(rng, rng.choice([0, 50])) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n"]).join([*padding[0], *leak, *padding[1]]).title()
        )
    matches_df = find_contamination(
        make_docs_df(spark, texts),
        frame(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA),
    )
    expected = list(brute_force_containment_pairs(texts, items))
    assert collect_sorted_tuples(matches_df) == expected
    assert expected[:2] == [(0, 4, 0.75), (1, 6, 1.0)] and 100 < len(expected) < 280


def test_handles_edge_case_rows(spark):
    leak = "one two three four five six"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, leak),
        (20, leak),
        (20, leak),
        (21, f"{leak[:19]} {leak[:19]}"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows, DOCS_SCHEMA), "contaminated", "item_id", "doc_key"
    )
    items_df = frame(
        spark,
        [(9, leak), (9, leak), (8, leak.upper()), (7, None), (6, ""), (None, "x")],
        ITEMS_SCHEMA,
    )
    matches_df = find_contamination(docs_df, with_conflicting_columns(items_df))
    assert collect_sorted_tuples(matches_df) == [
        (None, 8, 1.0),
        (None, 9, 1.0),
        (20, 8, 1.0),
        (20, 9, 1.0),
    ]
    marked_df = mark_contaminated(docs_df, matches_df)
    contaminated_rows = collect_sorted_tuples(
        marked_df.where("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert contaminated_rows == [(None, 2, 8), (20, 2, 8), (20, 2, 8)]
    assert_extra_columns_preserved(marked_df, docs_df)
    assert collect_sorted_tuples(drop_contaminated(docs_df, matches_df), "doc_id") == [
        (n,) for n in (*range(len(EDGE_CASE_TEXTS)), 21)
    ]


def test_empty_docs_or_items_return_no_matches(spark):
    docs_df = make_docs_df(spark, ["a b c d e"])
    items_df = frame(spark, [(0, "a b c d e")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert collect_sorted_tuples(
        mark_contaminated(docs_df, find_contamination(docs_df, items_df.limit(0))),
        "contaminated",
    ) == [(False,)]


def test_detects_leaks_in_scripts_without_spaces_and_reports_short_items(
    spark, only_native_steps, caplog
):
    # Synthetic quiz questions in Chinese, Thai and Japanese.
    questions = [
        "地球上最高的山峰叫什么名字？",
        "ภูเขาที่สูงที่สุดในโลกชื่ออะไร",
        "世界で一番高いヤマはどこですか",
    ]
    texts = [
        f"老师问我们{questions[0]}大家都不知道",
        f"ครูถามว่า{questions[1]}แต่ไม่มีใครรู้",
        f"では{questions[2]}と聞いた",
        "地球上最长的河流",
    ]
    items_df = frame(spark, [*enumerate(questions), (9, "Why not?")], ITEMS_SCHEMA)
    assert collect_sorted_tuples(
        find_contamination(make_docs_df(spark, texts), items_df)
    ) == [(n, n, 1.0) for n in range(3)]
    assert (
        collect_sorted_tuples(short_items(items_df), "item_id") == [(9,)]
        and "1 items have under 3 words" in caplog.text
    )
