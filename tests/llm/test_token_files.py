import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tabloop.llm import batches, jobs
from tabloop.llm.token_files import TokenFileLayout, TokenFiles, write_token_files
from tabloop.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    words,
)
from tests.support import frame, setting, collect_sorted_tuples

SMALL_FILE_OPTIONS = {
    "shard_bytes": 150_000,
    "row_group_bytes": 20_000,
    "page_bytes": 2_000,
    "page_rows": 8,
}


def encoded(texts, tokenizer_name=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def count_scanned_rows(df):
    """Execute the query and return the output row count of its largest Parquet scan, before any filter."""
    df.collect()
    plans = [df._jdf.queryExecution().executedPlan().executedPlan().plan()]
    counts = []
    while plans:
        plan = plans.pop()
        plans += [plan.children().apply(n) for n in range(plan.children().size())]
        if plan.nodeName().startswith("Scan parquet"):
            counts.append(plan.metrics().apply("numOutputRows").value())
    return max(counts)


@pytest.fixture(
    scope="module",
    params=[("dictionary", jobs.TOKENIZER_FILE), ("delta", "byte_bpe_50k.json")],
)
def written(spark, request, tmp_path_factory):
    (encoding, tokenizer_name), output_dir, rng = (
        request.param,
        tmp_path_factory.mktemp("tokens"),
        random.Random(22),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words(rng, 30_000 if n == 500 else n % 90)) for n in range(900)),
    ]
    docs_df = frame(
        spark, rng.sample(list(enumerate(texts)), len(texts)), DOCS_SCHEMA
    ).repartition(3)
    options = {
        "metadata_cols": ["ids", "odd.name`1"],
        "layout": TokenFileLayout(encoding, **SMALL_FILE_OPTIONS),
    }
    write_token_files(
        with_conflicting_columns(docs_df, "ids"),
        str(output_dir),
        resolve_tokenizer_path(tokenizer_name),
        2,
        **options,
    )
    return (
        TokenFiles(spark, str(output_dir)),
        encoded(texts, tokenizer_name),
        encoding,
        sorted(output_dir.glob("shards/*.parquet")),
    )


def test_documents_round_trip_with_correct_offsets(written):
    files, ids_by_doc, _, paths = written
    starts = accumulate(map(len, ids_by_doc), initial=0)
    expected = [
        (n, start, len(ids), ids, ("extra", "extra"))
        for n, (start, ids) in enumerate(zip(starts, ids_by_doc))
    ]
    assert collect_sorted_tuples(files.documents()) == expected
    assert (
        len(paths) > 2
        and [ids for path in paths for ids in pq.read_table(path)["ids"].to_pylist()]
        == ids_by_doc
    )


def test_files_have_configured_encoding_row_groups_and_page_indexes(written):
    _, _, encoding, paths = written
    row_groups = [
        footer.row_group(n)
        for footer in map(pq.read_metadata, paths)
        for n in range(footer.num_row_groups)
    ]
    chunks = [group.column(group.num_columns - 1) for group in row_groups]
    expected_encoding = {
        "dictionary": "RLE_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[encoding]
    assert all(
        expected_encoding in chunk.encodings and chunk.has_offset_index
        for chunk in chunks
    )
    assert all(
        group.column(0).has_column_index
        and "DELTA_BINARY_PACKED" in group.column(0).encodings
        for group in row_groups
    )
    assert (
        len(row_groups) > len(paths)
        and sorted(chunk.total_compressed_size for chunk in chunks)[-2] < 40_000
    )


def test_token_range_reads_arbitrary_ranges(written):
    files, ids_by_doc, *_ = written
    stream = [token for ids in ids_by_doc for token in ids]
    for start, stop in [
        (0, 1),
        (5_000, 5_003),
        (777, len(stream) - 777),
        (len(stream) - 2, 10**12),
        (9, 9),
    ]:
        pieces = collect_sorted_tuples(files.token_range(start, stop), "start", "ids")
        assert [token for _, ids in pieces for token in ids] == stream[start:stop]
        assert all(stream[offset : offset + len(ids)] == ids for offset, ids in pieces)


def test_id_range_reads_only_matching_shards(written):
    files, ids_by_doc, _, paths = written
    starts = list(accumulate(map(len, ids_by_doc), initial=0))
    for min_id, max_id in [(333, 333), (-5, 2), (400, 700), (9, 8), (5_000, 6_000)]:
        expected = [
            (n, starts[n], ids)
            for n, ids in enumerate(ids_by_doc)
            if min_id <= n <= max_id
        ]
        assert (
            collect_sorted_tuples(
                files.id_range(min_id, max_id), "doc_id", "start", "ids"
            )
            == expected
        )
    assert (
        sum("/shards/" in name for name in files.id_range(333, 333).inputFiles())
        == 1
        < len(paths)
    )


def test_selective_reads_skip_pages_and_prune_columns(written):
    files = written[0]
    assert (
        count_scanned_rows(files.documents().where("doc_id = 333"))
        <= SMALL_FILE_OPTIONS["page_rows"]
    )
    assert (
        count_scanned_rows(files.token_range(20_000, 20_050))
        <= 2 * SMALL_FILE_OPTIONS["page_rows"]
    )
    assert (
        "ids"
        not in files.documents()
        .select("doc_id", "n_tokens")
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )


def test_write_handles_null_ids_duplicate_ids_and_empty_input(spark, tmp_path):
    docs_df = frame(
        spark, [(None, "last"), (5, "twice"), (5, "twice"), (-1, None)], DOCS_SCHEMA
    )
    tokenizer_path = resolve_tokenizer_path(jobs.TOKENIZER_FILE)
    files = write_token_files(
        docs_df, f"{tmp_path}/odd", tokenizer_path, 2, by_word=True
    )
    assert collect_sorted_tuples(files.documents(), "start", "doc_id") == [
        (0, -1),
        (1, 5),
        (3, 5),
        (5, None),
    ]
    with pytest.raises(Exception, match="already exists"):
        write_token_files(docs_df, f"{tmp_path}/odd", tokenizer_path, 2)
    empty_files = write_token_files(
        docs_df.limit(0), f"{tmp_path}/none", tokenizer_path, 2
    )
    assert (
        empty_files.documents().collect()
        == empty_files.token_range(0, 9).collect()
        == []
    )


def test_export_job_checksums_match_reference_tokenizer(spark, tiny_dir):
    docs = collect_sorted_tuples(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
    )
    ids_by_doc = encoded(text for _, text in docs)
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in ids_by_doc]
    expected = zip(
        (doc_id for doc_id, _ in docs),
        accumulate(map(len, ids_by_doc), initial=0),
        map(len, ids_by_doc),
        checksums,
    )
    assert collect_sorted_tuples(jobs.export_token_ids(spark, tiny_dir)) == list(
        expected
    )


def test_token_id_arrow_batches_have_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 50_000)
    docs_df = spark.range(200).selectExpr(
        "id as doc_id", "repeat('word ', 1000) as text"
    )
    with setting(spark, batches.ARROW_BATCH_BYTES_CONF, "1"):
        spark.conf.unset(batches.ARROW_BATCH_BYTES_CONF)
        ids_df = (
            write_token_files(
                docs_df, str(tmp_path), resolve_tokenizer_path(jobs.TOKENIZER_FILE), 2
            )
            .documents()
            .select("ids")
        )
        sizes = ids_df.mapInArrow(
            lambda batch_iter: (
                pa.record_batch({"size": [batch.nbytes]}) for batch in batch_iter
            ),
            "size long",
        )
        sizes = [size for [size] in sizes.collect()]
    assert max(sizes) < 100_000 and sum(sizes) > 800_000
