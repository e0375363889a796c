"""Pipeline that turns raw documents into packed training sequences using the ``tabloop.llm`` operators.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
No stage truncates text, whatever its length; only packing splits it, and does so losslessly.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.llm.decontamination import drop_contaminated, find_contamination
from tabloop.llm.jaccard_join import drop_near_duplicates
from tabloop.llm.jobs import (
    TOXIC_SCORE_THRESHOLD,
    build_packing_plan,
    train_toxicity_model,
)
from tabloop.llm.line_dedup import dedup_lines
from tabloop.operators.frames import checkpoint_as_table, scratch_tables
from tabloop.sources.inputs import InputReader


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labelled documents and drop all those predicted toxic. Null texts are kept."""
    model = train_toxicity_model(docs, InputReader(spark, sf_dir).table("labels"))
    return docs.where(model.verdict()["score"] < TOXIC_SCORE_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars`` if the column exists.

    Documents that lose all their lines are dropped. Documents that were already null or blank are kept.
    """
    removed_count_col = f"removed_{uuid.uuid4().hex}"
    deduped_df = dedup_lines(docs, count_col=removed_count_col, drop_emptied=True)
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", F.expr(f"if({removed_count_col} > 0, length(text), n_chars)")
        )
    return deduped_df.drop(removed_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, InputReader(spark, sf_dir).table("benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null text is treated as an empty document."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents, materializing each result in the shared directory for the next stage.

    All stages accept empty tables. Filter stages pass extra columns through and treat duplicate rows identically.
    """
    docs = InputReader(spark, sf_dir).table("documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_as_table(final_stage(spark, docs, sf_dir))
