import math
import random
import struct
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabloop.llm import tokens
from tabloop.llm.packing import OpenBins, assemble_sequences, pack_best_fit
from tabloop.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_tuples

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_best_fit(lengths, capacity, max_open):
    used_by_bin, n_bins = {}, 0
    for length in lengths:
        fullest_first = sorted(reversed(used_by_bin), key=used_by_bin.get, reverse=True)
        bin_id = next(
            (
                bin_id
                for bin_id in fullest_first
                if used_by_bin[bin_id] + length <= capacity
            ),
            n_bins,
        )
        if bin_id == n_bins:
            n_bins += 1
            if len(used_by_bin) == max_open and length < capacity:
                del used_by_bin[fullest_first[0]]
        offset = used_by_bin.pop(bin_id, 0)
        if offset + length < capacity:
            used_by_bin[bin_id] = offset + length
        yield bin_id, offset


def unpack_token_ids(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


@pytest.fixture(scope="module")
def word_encoders():
    tokenizer_json = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    ).to_str()
    return tokens._build_encoder(tokenizer_json, by_word=True), tokens._build_encoder(
        tokenizer_json, by_word=False
    )


@given(st.lists(st.integers(0, 12)), st.integers(1, 4))
def test_bitset_placement_matches_reference_best_fit(lengths, max_open):
    bins = OpenBins(12, max_open)
    assert list(map(bins.place, lengths)) == list(
        reference_best_fit(lengths, 12, max_open)
    )
    assert bins.n_open <= max_open


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.sampled_from([*"aJSİßǅ .,!'s1\nΣé̌\x1c\x85", "<|endoftext|>"])
        | st.text(max_size=2)
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoders, parts):
    encode_by_word, encode_full_text = word_encoders
    texts = pa.array(["".join(parts), *parts])
    assert list(encode_by_word(texts)) == list(encode_full_text(texts))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_can_be_reconstructed_from_packed_sequences(spark, name, by_word):
    rng = random.Random(0)
    path = resolve_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        *(" ".join(words(rng, n)) for n in (3, 9, 5_000)),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_docs_df(spark, texts), "ids"),
        path,
        32,
        end_id=1,
        by_word=by_word,
    )
    packed_df = pack_best_fit(pieces_df, 32)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == 32 * row.piece == len(reconstructed[row.doc_id])
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(path)
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(
            make_docs_df(spark, ["a"]),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            8,
            1,
            by_word=True,
        )


def test_packing_is_dense_contiguous_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [min(math.ceil(rng.lognormvariate(4, 1)), 500) for _ in range(6_000)]
    pieces_df = frame(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    columns = ("sequence_id", "offset", "length", "doc_id")
    options = {"open_bins": 400, "pieces_per_lane": 2_000}
    placements = collect_sorted_tuples(
        pack_best_fit(pieces_df, 500, **options), *columns
    )
    assert placements == collect_sorted_tuples(
        pack_best_fit(pieces_df.repartition(7), 500, **options), *columns
    )
    sequences = [
        list(zip(*group)) for _, group in groupby(placements, lambda row: row[0])
    ]
    assert all(
        [*offsets, sum(sizes)] == [0, *accumulate(sizes)] and sum(sizes) <= 500
        for _, offsets, sizes, _ in sequences
    )
    assert (
        len(placements) == len(lengths) and len(sequences) < 1.01 * sum(lengths) / 500
    )


def test_packs_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, 0, 4), (1, 0, 4), (None, None, 4), (2, 0, None)]
    pieces_df = with_conflicting_columns(frame(spark, rows, PIECES_SCHEMA), "offset")
    packed_df = pack_best_fit(pieces_df, 8)
    assert collect_sorted_tuples(packed_df, "sequence_id", "offset", "doc_id") == [
        (0, 0, None),
        (0, 4, 1),
        (1, 0, 1),
        (1, 4, 2),
    ]
    assert_extra_columns_preserved(packed_df, pieces_df)
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(pieces_df, 3)


def test_empty_input_produces_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        frame(spark, [], DOCS_SCHEMA), resolve_tokenizer_path("word_bpe_49k.json"), 8, 1
    )
    assert pack_best_fit(pieces_df, 8).collect() == []
