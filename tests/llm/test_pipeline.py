"""Corpus pipeline tests. All documents are synthetic, including the toxic term."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(15)
    vocabulary, original, benchmark_item = (words(rng, size) for size in (300, 200, 20))

    def make_text():
        return " ".join(rng.choices(vocabulary, k=60))

    texts = {n: make_text() + " snarfle snarfle" * (n % 5 == 0) for n in range(200)} | {
        200: f"{make_text()} snarfle you snarfle",
        201: " ".join(original) + "\nAll rights reserved.",
        202: " ".join(original),
        203: f"{make_text()}\nall rights reserved",
        204: " ".join(
            word + "\n" * (n % 10 == 9)
            for n, word in enumerate(apply_random_edits(rng, original, 2))
        ),
        205: f"{make_text()} {' '.join(benchmark_item)} {make_text()}",
        206: None,
        207: "",
        208: " ".join(words(rng, 5_000)),
    }
    rows = [
        (n, text, None, None, None if text is None else len(text))
        for n, text in texts.items()
    ]
    docs_df = frame(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA)
    return {
        "documents": with_conflicting_columns(
            docs_df, "score", "toxic", "removed_lines"
        ),
        "labels": frame(
            spark, [(n, int(n % 5 == 0)) for n in range(200)], "doc_id long, toxic int"
        ),
        "benchmark": frame(
            spark, [(0, " ".join(benchmark_item))], "item_id long, text string"
        ),
    }


def test_each_stage_removes_only_expected_documents(spark, tables, tmp_path):
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    docs_df, removed_ids = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        removed_ids[name] = [
            doc_id
            for [doc_id] in collect_sorted_tuples(
                previous_df.select("doc_id").subtract(docs_df.select("doc_id"))
            )
        ]
    assert removed_ids == {
        "toxicity": list(range(0, 201, 5)),
        "line_dedup": [202],
        "near_duplicates": [204],
        "decontamination": [205],
        "packing": [],
    }
    assert (
        previous_df.dtypes == tables["documents"].dtypes
        and previous_df.where("not n_chars <=> length(text)").isEmpty()
    )
    assert collect_sorted_tuples(
        previous_df.where("text ilike '%rights reserved%'"), "doc_id"
    ) == [(201,)]
    assert_extra_columns_preserved(previous_df, tables["documents"])
    assert (
        docs_df.where("doc_id = 1").count() == 2
        and docs_df.where("doc_id = 208").count() > 1
    )


def test_full_run_packs_only_clean_documents_with_minimal_schema(
    spark, tables, tmp_path
):
    for name, df in (
        tables | {"documents": tables["documents"].select("doc_id", "text")}
    ).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids == set(range(209)) - {*range(0, 201, 5), 202, 204, 205}


def test_empty_tables_pass_through_all_stages(spark, tables, tmp_path):
    for name, df in tables.items():
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
