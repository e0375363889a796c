"""BM25 ranked search in integer arithmetic over a document-partitioned inverted index.

Indexing shuffles no text: each task builds *segments* of bounded size from its documents, so the segment size
bounds every posting list, however frequent the term. A search filters the index to the query terms, weights
them by global index statistics, and runs ``interval_search`` on each segment and block of queries.
"""

import secrets
import string
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted
from tabloop.llm.batches import (
    lengths_to_offsets,
    split_words,
    text_or_empty,
    iter_text_slices,
)
from tabloop.llm.interval_search import POSITION_BITS, POSITION_MASK, IndexSegment
from tabloop.llm.shingles import unique_with_counts
from tabloop.operators.frames import checkpoint_as_table, scratch_tables
from tabloop.operators.joins import LookupTable
from tabloop.session import get_shuffle_partitions

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 8 * 1024 * 1024
QUERIES_PER_BLOCK = 2_000
SEARCHES_PER_TASK = 8
# Approximate number of postings per batch of queries, which bounds the batch's open intervals.
POSTINGS_AT_ONCE = 1_000_000
PILOT_SAMPLE_INTERVAL = 12

_BYTE_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Bm25(NamedTuple):
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def norms(self, doc_lengths: list[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length norm, 100 at the mean length. Uses Python integers to avoid overflow."""
        return np.array(
            [
                100 - self.b_percent + self.b_percent * n * n_docs // n_terms
                for n in doc_lengths
            ],
            np.int64,
        )

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 1_000_000_000 * counts // (1_000 * counts + self.k1_tenths * norms)


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(TERM_PATTERN),
        0,
    )


def _build_segment_postings(
    segment: int, doc_ids: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    order = pc.sort_indices(doc_ids)
    _, offset_buffer, data_buffer = texts.take(order).cast(pa.string()).buffers()
    normalised = pa.StringArray.from_buffers(
        len(texts),
        offset_buffer,
        pa.py_buffer(data_buffer.to_pybytes().translate(_BYTE_NORMALISATION_TABLE)),
    )
    offsets, term_ids, vocabulary = split_words(normalised)
    doc_positions = np.arange(len(texts))
    doc_lengths = np.diff(offsets)
    keys, counts = unique_with_counts(
        term_ids.astype(np.int64) << POSITION_BITS | doc_positions.repeat(doc_lengths)
    )
    unique_term_ids, doc_freqs = unique_with_counts(keys >> POSITION_BITS)
    list_offsets = lengths_to_offsets(np.append(len(texts), doc_freqs))
    return pa.record_batch(
        {
            "segment": np.full(len(unique_term_ids) + 1, segment),
            "term": pa.concat_arrays(
                [pa.array([""]), vocabulary.take(unique_term_ids)]
            ),
            "places": pa.ListArray.from_arrays(
                list_offsets,
                np.append(doc_positions, keys & POSITION_MASK).astype(np.int32),
            ),
            "counts": pa.ListArray.from_arrays(
                list_offsets, np.append(doc_lengths, counts).astype(np.int32)
            ),
            "doc_ids": pa.ListArray.from_arrays(
                np.minimum(list_offsets, len(texts)), doc_ids.take(order)
            ),
        }
    )


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Build a posting list per ``segment`` and ``term``, with document positions (``places``) and term ``counts``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lower-cased. The row for
    the empty term holds all of a segment's ``doc_ids``, with the document lengths as its counts. Persist the index
    to search it more than once, and always if ``docs`` comes from a shuffle, because segments depend on row order.
    Each call numbers its segments from a random start, and segments hold no global statistics, so an index can be
    extended by appending, or taking a union with, the index of the new documents.

    A null or empty text has no terms, and long texts are never truncated. Every row is a document, even with
    a null or duplicate id. Other columns are ignored, and empty input gives an empty result.
    """
    base_segment_id = secrets.randbits(62)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(
            base_segment_id + (TaskContext.get().partitionId() << POSITION_BITS)
        )
        for batch in filter(len, batches):
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"], segment_bytes):
                yield _build_segment_postings(
                    next(segment_ids), doc_ids[: len(texts)], texts
                )
                doc_ids = doc_ids[len(texts) :]

    docs = docs.select(
        F.col(quoted(id_col)).alias("doc_id"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    postings_ddl = (
        f"places array<int>, counts array<int>, doc_ids array<{docs.dtypes[0][1]}>"
    )
    return docs.mapInArrow(build_segments, f"segment long, term string, {postings_ddl}")


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy().astype(np.int64)


def _search_segment(
    postings: pa.Table, bm25: Bm25, n_docs: int, n_terms: int, k: int
) -> pa.Table:
    """Return one segment's top k hits for each query in the ``asks`` column of its posting lists."""
    hits = [np.zeros((3, 0), np.int64)]
    segment_docs = postings.filter(pc.field("term") == "")
    if postings := postings.filter(pc.field("term") != ""):
        doc_freqs = pc.list_value_length(postings["places"]).to_numpy()
        longest_first = np.argsort(-doc_freqs)
        postings = postings.take(longest_first)
        doc_freqs = doc_freqs[longest_first]
        positions = _flatten_to_numpy(postings["places"])
        norms = bm25.norms(segment_docs["counts"][0].as_py(), n_docs, n_terms)
        segment = IndexSegment(
            doc_freqs,
            positions,
            bm25.impacts(_flatten_to_numpy(postings["counts"]), norms[positions]),
        )

        query_terms = pa.Table.from_struct_array(pc.list_flatten(postings["asks"]))
        query_terms = query_terms.append_column(
            "term", pc.list_parent_indices(postings["asks"])
        ).sort_by("query")
        query_ids, weights, min_scores, term_ids = (
            column.to_numpy() for column in query_terms.columns
        )
        query_starts = lengths_to_offsets(unique_with_counts(query_ids)[1])[:-1]
        batch_starts = query_starts[
            np.diff(
                lengths_to_offsets(doc_freqs[term_ids])[query_starts]
                // POSTINGS_AT_ONCE,
                prepend=-1,
            )
            > 0
        ]
        for batch in (
            slice(*bounds) for bounds in pairwise([*batch_starts, len(query_ids)])
        ):
            unique_ids, first_rows, local_ids = np.unique(
                query_ids[batch], return_index=True, return_inverse=True
            )
            hit_queries, scores, hit_positions = segment.top(
                local_ids,
                term_ids[batch],
                weights[batch],
                min_scores[batch][first_rows],
                k,
            )
            hits.append([unique_ids[hit_queries], scores, hit_positions])
    query_ids, scores, hit_positions = np.hstack(hits)
    return pa.table(
        {
            "query": query_ids,
            "score": scores,
            "doc_id": segment_docs["doc_ids"][0].values.take(hit_positions),
        }
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "item_id",
    text_col: str = "text",
    bm25: Bm25 = Bm25(),
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` for each query's top k documents scoring above 0.

    A term counts once per occurrence in the query. Ties are broken by ascending id, nulls last. A pilot sample of
    segments is searched first: a query's k-th score there is a lower bound that prunes most documents in the rest.

    A null or empty query has no hits. Queries with the same id and text are deduplicated; those that share only an
    id, including null, are ranked separately. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    items = queries.select(
        F.col(quoted(id_col)).alias("item_id"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    with scratch_tables(spark) as keep:
        items = keep(
            items.distinct().withColumn("query", F.monotonically_increasing_id())
        )
        query_terms = items.select(
            "query",
            F.explode(F.array_append(_extract_terms(F.col("text")), "")).alias("term"),
        )
        postings = keep(
            LookupTable.of(query_terms.select("term").distinct()).join(
                index, ["term"], "left_semi"
            )
        )

        doc_lengths = postings.where("term = ''").selectExpr(
            "posexplode(counts) as (place, n)"
        )
        n_segments, n_docs, n_terms = doc_lengths.selectExpr(
            "count_if(place = 0)", "count_if(n > 0)", "sum(n)"
        ).first()
        idf = F.expr(
            f"floor(1000 * ln({2 * n_docs + 2}D / (2 * sum(size(counts)) + 1))) as weight"
        )
        weighted_terms = LookupTable.of(postings.groupBy("term").agg(idf)).join(
            query_terms, ["term"], "inner"
        )
        query_weights = weighted_terms.groupBy("query", "term").agg(
            F.sum("weight").alias("weight")
        )
        query_weights, n_blocks = (
            keep(query_weights.where("weight > 0 or term = ''")),
            items.count() // queries_per_block + 1,
        )

        def search_segments(
            segment_postings: DataFrame, terms_with_min_scores: DataFrame
        ) -> DataFrame:
            blocks = terms_with_min_scores.groupBy(
                "term", F.expr(f"pmod(xxhash64(query), {n_blocks}) as block")
            )
            blocks = LookupTable.of(
                blocks.agg(
                    F.collect_list(F.struct("query", "weight", "floor")).alias("asks")
                )
            )
            n_tasks = max(
                get_shuffle_partitions(spark),
                n_segments * n_blocks // SEARCHES_PER_TASK,
            )
            partitioned = blocks.join(segment_postings, ["term"], "inner").repartition(
                n_tasks, "segment", "block"
            )
            return partitioned.groupBy("segment", "block").applyInArrow(
                lambda group: _search_segment(group, bm25, n_docs, n_terms, k),
                f"query long, score long, doc_id {id_type}",
            )

        is_pilot = F.expr(f"pmod(xxhash64(segment), {PILOT_SAMPLE_INTERVAL}) = 0")
        pilot_hits = keep(
            _top_k_hits(
                search_segments(
                    postings.where(is_pilot),
                    query_weights.withColumn("floor", F.expr("1L")),
                ),
                k,
            )
        )
        min_scores = LookupTable.stored(
            pilot_hits.where(F.col("rank") == k).selectExpr("query", "score as floor")
        )
        remaining_hits = search_segments(
            postings.where(~is_pilot),
            min_scores.join(query_weights, ["query"]).fillna(1, "floor"),
        )
        top_hits = _top_k_hits(
            remaining_hits.unionByName(pilot_hits.drop("rank")), k
        ).join(items.select("query", "item_id"), "query")
        return checkpoint_as_table(
            top_hits.select("item_id", "rank", "doc_id", "score")
        )
