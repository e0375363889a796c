"""Jobs that run the corpus operators on a directory of tables, each returning a compact summary of its output."""

import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabloop.llm.batches import map_to_rows, rows_of, text_or_empty
from tabloop.llm.chat import format_chats, concat_segment_text
from tabloop.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate
from tabloop.llm.conversation_repair import plan_repairs
from tabloop.llm.decontamination import find_contamination, mark_contaminated
from tabloop.llm.embedding_dedup import dedup_embeddings
from tabloop.llm.jaccard_join import jaccard_components
from tabloop.llm.language_id import LanguageModel
from tabloop.llm.lexical_search import build_index, search
from tabloop.llm.line_dedup import dedup_lines
from tabloop.llm.packing import pack_best_fit
from tabloop.llm.sharding import assign_shards, compute_shard_id
from tabloop.llm.token_files import write_token_files
from tabloop.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tabloop.llm.toxicity import ToxicityModel, fit_toxicity
from tabloop.llm.warc_reader import index_packages, read_records, resolve_revisits
from tabloop.llm.warc_writer import write_packages
from tabloop.operators.frames import checkpoint_as_table
from tabloop.operators.joins import LookupTable
from tabloop.sources.files import temporary_folder
from tabloop.sources.inputs import InputReader

TOXIC_SCORE_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
# Allowed transitions between consecutive turns, as pairs of role initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# The base-32 alphabets of Spark's conv and of RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _base32_sha1(payload: Column) -> Column:
    chunks = (
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*chunks), CONV_DIGITS, BASE32_DIGITS)


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard under ``n_shards + 1`` shards.

    ``size`` is the text length in bytes plus 16 bytes of framing. ``law`` records that the shard depends only on the key.
    """
    text = text_or_empty("text").cast("binary")
    docs = InputReader(spark, data_dir).table("documents")
    docs = docs.select(
        "doc_id",
        (F.length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded = assign_shards(docs.withColumn("law", F.lit("key")), "doc_id", n_shards)
    return sharded.withColumn(
        "grown_shard", compute_shard_id(sharded, "doc_id", n_shards + 1)
    )


def _compute_chat_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, rows in groupby(rows_of(batches), itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "n_violations"], 0
        )
        for row in rows:
            turns_hash.update(row["turns"])
            loss_hash.update(row["loss"])
            for name in totals:
                totals[name] += row[name]
        yield totals | {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }


def audit_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format and re-parse conversations, then hash each one's turns and the text selected by its loss mask.

    The digests match those of the input if formatting is lossless. Hashing is sequential, so each
    conversation's turns stream through a single task, but they are never all held in memory at once.
    """
    segments = F.col("segments")
    round_tripped = format_chats(turns, template).withColumns(
        {
            "parsed": template.parsed(concat_segment_text(segments)),
            "masked": template.unescaped(concat_segment_text(segments, only_loss=True)),
            "formatted_chars": F.length(concat_segment_text(segments)),
        }
    )
    parts = round_tripped.selectExpr(
        "conv_id",
        "position",
        r"binary(array_join(transform(parsed, turn -> concat(turn.role, '\n', turn.text, '\n')), '')) as turns",
        "binary(masked) as loss",
        "size(parsed) as n_turns",
        "length(masked) as loss_chars",
        "formatted_chars",
        "int(violation is not null) as n_violations",
    )
    count_type, digest_type = pa.int64(), pa.string()
    schema = pa.schema(
        {
            "conv_id": to_arrow_type(parts.schema["conv_id"].dataType),
            "n_turns": count_type,
            "turns_sha256": digest_type,
        }
        | {
            "loss_chars": count_type,
            "loss_sha256": digest_type,
            "formatted_chars": count_type,
            "n_violations": count_type,
        }
    )
    return map_to_rows(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "position"),
        _compute_chat_digests,
        schema,
    )


def audit_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each conversation round-trips through formatting, and count its turn-order violations."""
    return audit_chats(InputReader(spark, data_dir).table("conversations"))


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive the pages as ZIP packages of WARC records, then read the packages back and list their records.

    A revisit record reports the size and digest of the payload it refers to. Without ``archive_dir``, the
    packages go to a temporary directory that lasts only as long as the application.
    """
    output_dir = archive_dir or temporary_folder(spark, "packages").qualified()
    records = read_records(
        index_packages(
            write_packages(InputReader(spark, data_dir).table("pages"), output_dir)
        )
    )
    record_metadata = records.select(
        F.col("page_id").try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        _base32_sha1(F.col("payload")).alias("payload_digest"),
        *["record_type", "record_id", "refers_to", "error"],
    )
    resolved = resolve_revisits(
        checkpoint_as_table(record_metadata),
        ["page_id", "payload_bytes", "payload_digest"],
    )
    return resolved.selectExpr(
        "page_id",
        "if(refers_to is null, payload_bytes, original.payload_bytes) as payload_bytes",
        "if(refers_to is null, payload_digest, original.payload_digest) as payload_digest",
        "record_type",
        "original.page_id as refers_to",
        "error",
    )


def build_packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, max_tokens: int = 4096
) -> DataFrame:
    """Tokenize the documents and return each piece's position in the training sequences and its token id checksum."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        max_tokens,
        end_id=1,
        by_word=True,
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_tokens
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, splitting only documents that exceed that length."""
    return build_packing_plan(
        InputReader(spark, data_dir).table("documents"), tokenizer_dir
    )


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return dedup_lines(
        InputReader(spark, data_dir).table("documents").select("doc_id", "text")
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the best-matching item."""
    inputs = InputReader(spark, data_dir)
    docs = inputs.table("documents")
    return mark_contaminated(
        docs.select("doc_id"), find_contamination(docs, inputs.table("benchmark"))
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of at least 0.75 on five-word shingles."""
    return jaccard_components(InputReader(spark, data_dir).table("documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third of documents marked ``held_out`` from training."""
    docs = (
        InputReader(spark, data_dir)
        .table("documents")
        .withColumn("held_out", _assign_fold(3).eqNullSafe(1))
    )
    model = LanguageModel.fit(docs.where("not held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the documents that ``labels`` marks as ``toxic`` or not.

    Duplicate labels count once, and a document with conflicting labels is an example of both classes.
    """
    labels = LookupTable.stored(labels.select("doc_id", "toxic"))
    return fit_toxicity(labels.join(docs.select("doc_id", "text"), ["doc_id"], "inner"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and locate its toxic passages, excluding the fifth marked ``held_out`` from training."""
    inputs = InputReader(spark, data_dir)
    held_out = _assign_fold(5).eqNullSafe(0)
    docs = inputs.table("documents")
    scored = train_toxicity_model(docs, inputs.table("labels").where(~held_out)).score(
        docs
    )
    predicted = (F.col("score") >= TOXIC_SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components by cosine similarity of at least 0.9, keeping the first of each."""
    return dedup_embeddings(InputReader(spark, data_dir).table("embeddings"))


def rank_documents(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top k documents by BM25 score for each benchmark item."""
    inputs = InputReader(spark, data_dir)
    return search(build_index(inputs.table("documents")), inputs.table("benchmark"), k)


def _compute_token_checksums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        token_arrays = [
            ids.values.to_numpy().astype("<i4", copy=False) for ids in batch["ids"]
        ]
        stats = {
            "n_tokens": list(map(len, token_arrays)),
            "ids_crc32": list(map(zlib.crc32, token_arrays)),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "start": batch["start"]} | stats
        )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokens_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum.

    ``tokens_dir`` must be a new directory. If it is omitted, the files last only as long as the application.
    """
    docs = InputReader(spark, data_dir).table("documents")
    output_dir = tokens_dir or temporary_folder(spark, "tokens").path
    files = write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        end_id=2,
        by_word=True,
    )
    read_back = files.documents().select("doc_id", "start", "ids")
    return read_back.mapInArrow(
        _compute_token_checksums,
        f"{read_back.drop('ids').schema.toDDL()}, n_tokens long, ids_crc32 long",
    )


def _summarise_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, rows in groupby(rows_of(batches), itemgetter("conv_id")):
        totals = dict.fromkeys(
            ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0
        )
        edit_codes = bytearray()
        repaired_hash = hashlib.sha256()
        separator = b""
        prev_row = None
        for row in filter(itemgetter("edit"), rows):
            edit_codes += row["edit"].encode()
            totals["cost"] += row["cost"]
            if row["fault"]:
                totals[row["fault"]] += 1
            if row["line"] is not None:
                repaired_hash.update(separator + row["line"])
                separator = b"\n"
            if row["edit"] != "I":
                if prev_row:
                    totals["illegal"] += (
                        prev_row["initial"] + row["initial"]
                        not in VALID_ROLE_TRANSITIONS
                    )
                    totals["gaps"] += (
                        0
                        if prev_row["turn"] is None
                        else max(row["turn"] - prev_row["turn"] - 1, 0)
                    )
                prev_row = row
        yield totals | {
            "conv_id": conv_id,
            "audit": edit_codes.decode(),
            "repaired_sha256": repaired_hash.hexdigest(),
        }


def audit_repairs(
    turns: DataFrame, expected_conversations: DataFrame | None = None
) -> DataFrame:
    """Repair conversations and return each one's fault counts, edit ``cost``, ``audit`` trail and digest.

    ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions. A ``conv_id`` in
    ``expected_conversations`` that has no turns is also listed, with no repairs. Hashing is sequential, so each
    conversation's edits stream through a single task, but its texts are never all held in memory at once.
    """
    line_expr = "binary(concat(new_role, ':', text)) as line"
    columns = (
        "conv_id",
        "place",
        "turn",
        "make_valid_utf8(left(role, 1)) as initial",
        "fault",
        "edit",
        "cost",
        line_expr,
    )
    edits = plan_repairs(turns).selectExpr(*columns)
    if expected_conversations is not None:
        edits = edits.unionByName(
            expected_conversations.select("conv_id").distinct(),
            allowMissingColumns=True,
        )
    count_fields = dict.fromkeys(
        ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64()
    )
    key_type = to_arrow_type(edits.schema["conv_id"].dataType)
    string_fields = {"audit": pa.string(), "repaired_sha256": pa.string()}
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return map_to_rows(
        sorted_edits,
        _summarise_repairs,
        pa.schema({"conv_id": key_type} | count_fields | string_fields),
    )


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults and the minimum-cost edits that repair it."""
    return audit_repairs(InputReader(spark, data_dir).table("conversations"))
