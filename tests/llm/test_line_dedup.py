import random
from itertools import combinations

import pytest

from tabloop.llm import line_dedup
from tabloop.llm.line_crowds import prune_hot_cells
from tabloop.llm.line_dedup import dedup_lines
from tabloop.llm.line_similarity import LineSimilarity
from tabloop.operators.frames import checkpoint_as_table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_docs_df,
    apply_random_edits,
    shingles,
    brute_force_components,
    with_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_tuples


def jaccard(a, b):
    return len(a & b) / len(a | b)


def brute_force_dedup_lines(texts):
    """Return the texts with near-duplicate lines removed, comparing every pair of lines."""
    lines = {
        (n, line_index): line
        for n, text in enumerate(texts)
        for line_index, line in enumerate(text.split("\n"))
    }
    sets = {
        line_key: shingles(line.strip().lower(), 8)
        for line_key, line in lines.items()
        if line.strip()
    }
    components = brute_force_components(
        sets, lambda a, b: jaccard(sets[a], sets[b]) >= 0.8
    )
    retained_lines = [[] for _ in texts]
    for line_key, line in lines.items():
        retained_lines[line_key[0]] += [line] * (
            components.get(line_key, line_key) == line_key
        )
    return ["\n".join(doc_lines) for doc_lines in retained_lines]


def test_dedup_lines_matches_brute_force(spark, monkeypatch, only_native_steps):
    """A third of the lines are variants of one line, and a chain of single edits connects dissimilar lines transitively."""
    monkeypatch.setattr(line_dedup, "TILE_CHARS", 2_000)
    monkeypatch.setattr(line_dedup, "CROWD", 3)
    rng = random.Random(3)
    base_line = words(rng, 40)
    chain = [words(rng, 40)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    lines = [
        *chain,
        *(
            apply_random_edits(rng, base_line, rng.choice([0, 1, 1, 2, 5]))
            for _ in range(90)
        ),
    ]
    lines = [
        " ".join(line)
        for line in (*lines, *(words(rng, rng.randint(1, 30)) for _ in range(140)))
    ]
    lines += ["", "  ", "Menu", "menu\r", " MENU", "ab " * 50, "ab " * 9] * 3
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    actual = collect_sorted_tuples(
        dedup_lines(make_docs_df(spark, texts).repartition(3))
    )
    assert [text for _, text, _ in actual] == brute_force_dedup_lines(texts)


def test_avoids_pairwise_comparison_of_lines_sharing_only_a_template(
    spark, monkeypatch
):
    rng = random.Random(7)
    original_compare = line_dedup._outsider_links
    compared_counts = []
    monkeypatch.setattr(line_dedup, "CROWD", 30)
    monkeypatch.setattr(
        line_dedup,
        "_outsider_links",
        lambda *args: compared_counts.append(args[0].count())
        or original_compare(*args),
    )
    template = words(rng, 15)
    texts = [" ".join(template + words(rng, 7)) for _ in range(4_000)]
    deduped_df = dedup_lines(make_docs_df(spark, [*texts, f"{texts[9]}!"]))
    assert (
        collect_sorted_tuples(deduped_df.where("removed_lines > 0"), "doc_id")
        == [(4_000,)]
        and compared_counts[0] < 4_000
    )


def make_templated_lines(seed, count):
    """Return lines with a shared prefix and a small-vocabulary suffix, plus the index pairs with Jaccard similarity >= 0.8."""
    rng = random.Random(seed)
    template = words(rng, 15)
    vocabulary = words(rng, 6)
    lines = {
        " ".join(template + rng.choices(vocabulary, k=rng.randint(0, 12)))
        for _ in range(count)
    }
    lines = [*sorted(lines), "abcdefghijklmnopq", "abcdefghijklmno", "x"]
    sets = [shingles(line, 8) for line in lines]
    return lines, {
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if jaccard(sets[a], sets[b]) >= 0.8
    }


def test_line_pruned_from_hot_cell_is_paired_with_all_similar_lines(spark):
    lines, similar_pairs = make_templated_lines(8, 400)
    lines_df = make_docs_df(spark, lines).toDF("node", "line")
    hot_cells_df = lines_df.selectExpr(
        "0 as cell", "node", "node as component", "400 as meetings"
    )
    pruned_df, pairs_df = prune_hot_cells(
        hot_cells_df, lines_df, LineSimilarity(), checkpoint_as_table
    )
    pruned_nodes = {node for [node] in collect_sorted_tuples(pruned_df, "node")}
    candidate_pairs = {
        tuple(sorted(pair)) for pair in collect_sorted_tuples(pairs_df, "src", "node")
    }
    assert {len(pruned_nodes.intersection(pair)) for pair in similar_pairs} == {0, 1, 2}
    assert {
        pair for pair in similar_pairs if pruned_nodes.intersection(pair)
    } <= candidate_pairs
    assert len(candidate_pairs - similar_pairs) < len(lines) ** 2 / 100


def test_sketch_filter_keeps_all_similar_pairs_with_few_false_positives(spark):
    (lines, similar_pairs), similarity = make_templated_lines(9, 200), LineSimilarity()
    sketches_df = checkpoint_as_table(
        similarity.outlines(make_docs_df(spark, lines).toDF("node", "line"))
    )
    pairs_df = (
        sketches_df.toDF("a", "first")
        .join(sketches_df.toDF("b", "second"))
        .where("a < b")
    )
    candidate_pairs = set(
        collect_sorted_tuples(
            pairs_df.where(similarity.can_be_alike("first", "second")), "a", "b"
        )
    )
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 1.25 * len(
        similar_pairs
    )


def test_templated_lines_with_repetitive_suffixes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD", 10)
    lines, _ = make_templated_lines(10, 300)
    deduped_df = dedup_lines(
        make_docs_df(spark, lines), LineSimilarity(n_bands=10, band_rows=1)
    )
    assert [
        text for _, text, _ in collect_sorted_tuples(deduped_df)
    ] == brute_force_dedup_lines(lines)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_docs_df(spark, [])).collect() == []


def test_lsh_recall_is_high_just_above_the_threshold(spark):
    rng, pairs = random.Random(4), []
    while len(pairs) < 1_500:
        line = words(rng, rng.choice([4, 20, 60]))
        pair = (
            " ".join(line),
            " ".join(apply_random_edits(rng, line, len(line) // 20)) + "xy",
        )
        if 0.8 <= jaccard(*(shingles(text, 8) for text in pair)) < 0.86:
            pairs.append(pair)
    lines = [line for pair in pairs for line in pair]
    similarity = LineSimilarity()
    bands = [
        line_bands
        for *_, line_bands in collect_sorted_tuples(
            similarity.signatures(make_docs_df(spark, lines).toDF("node", "line"))
        )
    ]
    signature_pairs_df = frame(
        spark, list(zip(bands[::2], bands[1::2])), "a array<long>, b array<long>"
    )
    assert signature_pairs_df.where(
        f"arrays_overlap(a, b) and {similarity.may_be_alike('a', 'b')}"
    ).count() >= 0.99 * len(pairs)


@pytest.mark.parametrize(
    ("n_bands", "band_rows", "field_bits"), [(24, 1, 32), (8, 3, 21), (2, 12, 5)]
)
def test_signature_filter_requires_13_of_24_matching_minhashes(
    spark, n_bands, band_rows, field_bits
):
    """At a similarity of 0.8, the probability that 12 or fewer MinHash values match is 0.00098."""
    rng = random.Random(6)
    rows = []
    max_field_value = 2 ** (field_bits - 1) - 1
    for n_differing in list(range(25)) * 4:
        bands = [0] * n_bands
        for k in rng.sample(range(24), n_differing):
            bands[k % n_bands] |= (
                rng.choice([1, max_field_value // 2 + 1, max_field_value])
                << k // n_bands * field_bits
            )
        rows.append((n_differing, bands, [0] * n_bands))
    filter_expr = LineSimilarity(n_bands=n_bands, band_rows=band_rows).may_be_alike(
        "a", "b"
    )
    result_df = frame(spark, rows, "n int, a array<long>, b array<long>").selectExpr(
        "n", f"{filter_expr} as passes"
    )
    assert set(collect_sorted_tuples(result_df)) == {
        (n, 24 - n >= 13) for n in range(25)
    }


def test_lines_differing_only_in_case_or_surrounding_whitespace_are_duplicates(spark):
    texts = ["Über uns\nÉ", "\tÜBER UNS\nfirst", "über uns \r\né\t\nsecond"]
    assert collect_sorted_tuples(dedup_lines(make_docs_df(spark, texts))) == [
        (0, texts[0], 0),
        (1, "first", 1),
        (2, "second", 2),
    ]


def test_handles_edge_case_rows_without_broadcast_joins(spark, no_broadcasts):
    long_line = " ".join(words(random.Random(5), 30_000))
    rows = [
        (None, "shared\nnameless"),
        (1, None),
        (2, ""),
        (3, "shared\n\n\U0001f600\nshared"),
        (3, "shared\n\n\U0001f600\nshared"),
        (4, " \nSHARED"),
        (5, long_line),
        (6, f"{long_line} more\nown"),
        # The first two lines share 8 of 10 shingles, exactly the threshold; the third line shares only 7.
        (7, "abcdefghijklmnopq\nabcdefghijklmno\nabcdefghijklmnXYZ"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows, DOCS_SCHEMA), "removed_lines", "is_emptied"
    )
    deduped_df = dedup_lines(
        docs_df, LineSimilarity(n_bands=10, band_rows=1), drop_emptied=True
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "removed_lines") == [
        (None, "nameless", 1),
        (1, None, 0),
        (2, "", 0),
        (3, "shared\n\n\U0001f600", 1),
        (3, "shared\n\n\U0001f600", 1),
        (5, long_line, 0),
        (6, "own", 1),
        (7, "abcdefghijklmnopq\nabcdefghijklmnXYZ", 1),
    ]
    assert_extra_columns_preserved(deduped_df, docs_df)
