"""End-to-end job tests on the provided tables, with some nulls and duplicate rows injected."""

import math
import struct
import zlib
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tabloop.catalog import get_duckdb_sql
from tabloop.llm import jobs
from tabloop.llm.tokens import resolve_tokenizer_path
from tests.support import assert_matches_sql, connect_duckdb, pairwise_auc, to_pandas

EDGE_CASE_QUERIES = {
    "documents": "SELECT * REPLACE (if(doc_id % 50 = 0, NULL, text) AS text) FROM documents",
    "benchmark": "FROM benchmark",
    "pages": "SELECT page_id, url, CASE page_id % 9 WHEN 0 THEN NULL WHEN 1 THEN 'é' ELSE html END AS html FROM pages",
    "embeddings": "FROM embeddings UNION ALL SELECT * REPLACE (-1 - vec_id AS vec_id) FROM embeddings WHERE label = 1",
    "conversations": """FROM conversations UNION ALL
        SELECT conv_id, nullif(turn, 1), nullif(role, 'system'), if(turn = 2, NULL, text)
        FROM conversations WHERE conv_id % 7 = 0""",
}


@pytest.fixture(scope="module")
def awkward_dir(duck, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, sql in EDGE_CASE_QUERIES.items():
        duck.sql(sql).write_parquet(str(Path(corpus_dir, f"{name}.parquet")))
    return str(corpus_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.audit_conversations,
        jobs.archive_pages,
        jobs.flag_benchmark_leaks,
        jobs.group_near_duplicates,
        jobs.group_similar_embeddings,
        jobs.rank_documents,
    ],
)
def test_job_matches_reference_sql(spark, awkward_dir, job):
    assert_matches_sql(
        job(spark, awkward_dir), connect_duckdb(awkward_dir), get_duckdb_sql(job)
    )


def test_resharding_moves_documents_only_to_the_new_shard(spark, awkward_dir):
    shards_pdf = to_pandas(jobs.shard_documents(spark, awkward_dir))
    assert set(shards_pdf.shard) == set(range(40)) and set(
        shards_pdf.grown_shard[shards_pdf.grown_shard != shards_pdf.shard]
    ) == {40}
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in shards_pdf.groupby("shard").slot
    )
    assert shards_pdf.set_index("doc_id").loc[0, ["size", "text_crc32"]].tolist() == [
        16,
        0,
    ]
    for row in (
        shards_pdf.merge(connect_duckdb(awkward_dir).table("documents").df())
        .dropna(subset="text")
        .itertuples()
    ):
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 16,
            zlib.crc32(row.text.encode()),
        )


def test_packing_uses_near_minimal_sequence_count(spark, data_dir, duck):
    packed_pdf = to_pandas(jobs.pack_documents(spark, data_dir))
    assert (
        packed_pdf.sequence_id.nunique()
        <= math.ceil(packed_pdf.length.sum() / 4096) + 1
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    for row in packed_pdf.merge(duck.table("documents").df()).itertuples():
        ids = [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1][
            row.start : row.start + 4096
        ]
        assert (row.length, row.ids_crc32) == (
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )


def test_line_dedup_leaves_no_duplicate_lines(spark, tiny_dir):
    deduped_pdf = to_pandas(jobs.dedup_document_lines(spark, tiny_dir))
    lines = deduped_pdf.text.str.split("\n").explode().str.strip()
    assert (
        lines[lines != ""].is_unique
        and deduped_pdf.removed_lines.sum() > 0
        and deduped_pdf.doc_id.is_unique
    )


def test_identifies_languages_of_held_out_documents(spark, data_dir, duck):
    held_out_pdf = to_pandas(
        jobs.identify_languages(spark, data_dir).where("held_out")
    ).merge(duck.table("documents").df())
    assert (
        len(held_out_pdf) > 250
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.95
    )


def test_detects_toxic_held_out_documents(spark, data_dir, duck):
    held_out_pdf = to_pandas(
        jobs.score_toxicity(spark, data_dir).where("held_out")
    ).merge(duck.table("labels").df())
    assert (
        pairwise_auc(held_out_pdf.toxic == 1, held_out_pdf.score) > 0.8
        and (held_out_pdf.toxic == held_out_pdf.predicted).mean() > 0.93
    )
