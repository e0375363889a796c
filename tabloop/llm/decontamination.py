"""Detect benchmark items in documents with MinHash containment search, using only DataFrame operations.

Items are partitioned by shingle count. An item's signature consists of its smallest shingle hashes. The partition
determines the signature size, because larger sets need more evidence to establish a given containment.

Fixed-size signatures do not work for documents: a 15-word item has a Jaccard similarity of 0.0005 with a
20,000-word document that contains it. A document's sketch therefore holds all its hashes up to the largest
signature value among the partitions whose items it is long enough to contain. The fraction of a signature found
in the sketch estimates containment, and candidate pairs are then verified against the actual shingles.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted
from tabloop.llm.batches import text_or_empty
from tabloop.llm.thresholds import threshold_to_ratio
from tabloop.operators.frames import (
    checkpoint_as_table,
    collect_bounded,
    scratch_tables,
)
from tabloop.operators.joins import LookupTable

log = logging.getLogger(__name__)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Scripts written without spaces between words: Thai to Myanmar, Khmer, kana, and the Han character blocks.
UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{323AF}]"
MIN_ITEM_WORDS = 3
MAX_SIGNATURE_SIZE = 128
MISS_PROBABILITY = 1e-9


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(text), UNSPACED_SCRIPT_PATTERN, " $0 "),
        F.lit(WORD_PATTERN),
        0,
    )


def short_items(
    items: DataFrame, min_item_words: int = MIN_ITEM_WORDS, text_col: str = "text"
) -> DataFrame:
    """Return the items that ``find_contamination`` skips because they have too few words to indicate a leak."""
    return items.where(F.size(_words(text_or_empty(text_col))) < min_item_words)


def _shingle_args_sql(array_col: str, max_width: int) -> str:
    """Build SQL arguments for ``width`` elements from ``start``, padded with nulls, which xxhash64 and concat_ws skip."""
    return ", ".join(
        f"if(width > {offset}, {array_col}[start + {offset}], null)"
        for offset in range(max_width)
    )


def _build_item_signatures(
    items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute each item's ``shingles``, size ``partition``, ``signature`` and the ``min_matches`` a candidate needs.

    The signature size exceeds the number of shingles that a match of the partition's largest item may be missing,
    so there are no false negatives. Where that size would exceed ``MAX_SIGNATURE_SIZE``, Hoeffding's bound keeps
    the false negative probability below ``MISS_PROBABILITY``.
    """
    numerator, denominator = threshold_to_ratio(threshold)
    items = items.selectExpr(
        "*",
        f"least(size(words), {shingle_words}) as width",
        "transform(words, word -> xxhash64(word)) as word_hashes",
    )
    shingles_template = (
        "array_distinct(transform(sequence(0, size(words) - width), start -> {}))"
    )
    items = items.selectExpr(
        "item_id",
        "xxhash64(item_id, words) as item_key",
        "width",
        shingles_template.format(
            f"concat_ws(' ', {_shingle_args_sql('words', shingle_words)})"
        )
        + " as shingles",
        shingles_template.format(
            f"xxhash64({_shingle_args_sql('word_hashes', shingle_words)})"
        )
        + " as hashes",
    )
    items = items.selectExpr(
        "*",
        "int(log2(size(shingles))) as partition",
        f"({numerator}L * size(shingles) + {denominator - 1}) div {denominator} as min_shared",
    )
    signature_size_sql = f"least(ceil(pow(2, partition + 1) * {1 - threshold}D) + 2, {MAX_SIGNATURE_SIZE})"
    items = items.withColumn(
        "signature", F.expr(f"slice(sort_array(hashes), 1, int({signature_size_sql}))")
    ).drop("hashes")
    exact_bound = "size(signature) - (size(shingles) - min_shared)"
    hoeffding_bound = f"floor({threshold}D * size(signature) - sqrt(size(signature) * {-math.log(MISS_PROBABILITY) / 2}D))"
    return items.withColumn(
        "min_matches",
        F.expr(f"if({exact_bound} > 0, {exact_bound}, greatest({hoeffding_bound}, 1))"),
    )


def _build_doc_sketches(
    docs: DataFrame, partitions: list[Row], shingle_words: int
) -> DataFrame:
    """Return ``doc_key`` and ``hash`` for each shingle that could be in the signature of a contained item."""
    max_hashes_by_width = {}
    for partition in partitions:
        is_long_enough = f"size(hashes) >= {partition.min_shared + partition.width - 1}"
        max_hashes_by_width.setdefault(partition.width, ["null"]).append(
            f"if({is_long_enough}, {partition.ceiling}L, null)"
        )
    widths_sql = ", ".join(
        f"struct({width}, greatest({', '.join(exprs)}))"
        for width, exprs in max_hashes_by_width.items()
    )
    hashed_docs = docs.select(
        "doc_key",
        F.transform(_words(F.col("text")), lambda word: F.xxhash64(word)).alias(
            "hashes"
        ),
    )
    return (
        hashed_docs.selectExpr("*", f"inline(array({widths_sql})) as (width, ceiling)")
        .where("ceiling is not null")
        .selectExpr("*", "explode(sequence(0, size(hashes) - width)) as start")
        .withColumn(
            "hash", F.expr(f"xxhash64({_shingle_args_sql('hashes', shingle_words)})")
        )
        .where("hash <= ceiling")
        .select("doc_key", "hash")
    )


def _candidates(sketches: DataFrame, signatures: LookupTable) -> DataFrame:
    hits = signatures.join(sketches, ["hash"], "inner")
    match_counts = hits.groupBy("doc_key", "item_key", "min_matches").agg(
        F.count_distinct("hash").alias("n_matches")
    )
    return match_counts.where("n_matches >= min_matches").select("doc_key", "item_key")


def _verify_candidates(
    docs: DataFrame, item_shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the candidate pairs whose document contains at least ``min_shared`` of the item's shingles verbatim."""
    candidate_docs = LookupTable.of(
        item_shingles.select("doc_key", "width").distinct()
    ).join(docs, ["doc_key"], "inner")
    doc_shingles = (
        candidate_docs.select(
            "doc_key", "doc_id", "width", _words(F.col("text")).alias("words")
        )
        .selectExpr(
            "*",
            "explode(if(size(words) >= width, sequence(0, size(words) - width), null)) as start",
        )
        .selectExpr(
            "doc_key",
            "doc_id",
            f"concat_ws(' ', {_shingle_args_sql('words', shingle_words)}) as shingle",
        )
    )
    doc_shingles = (
        LookupTable.of(item_shingles.select("shingle").distinct())
        .join(doc_shingles, ["shingle"], "left_semi")
        .distinct()
    )
    shared_shingles = item_shingles.join(doc_shingles, ["doc_key", "shingle"])
    pairs = shared_shingles.groupBy(
        "doc_key", "doc_id", "item_key", "item_id", "n_shingles", "min_shared"
    )
    return pairs.agg(F.count("*").alias("n_shared")).where("n_shared >= min_shared")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    min_item_words: int = MIN_ITEM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` where a document has at least ``threshold`` of an item's shingles.

    Words are runs of letters and digits, compared case-insensitively; in scripts without spaces, each character is
    a word. An item shorter than a shingle is matched as a whole. Items with fewer than ``min_item_words`` words,
    including null or empty ones, are too short to indicate a leak and are skipped with a warning. Null or empty
    documents never match. Texts are searched in full, whatever their length. Rows with the same ID and text are
    deduplicated, null IDs are preserved, other columns are ignored, and empty input returns an empty result.
    """
    if min(shingle_words, min_item_words) < 1:
        raise ValueError("shingles and items have at least one word")
    if n_short := short_items(items, min_item_words, item_text_col).count():
        log.warning(
            "%d items have under %d words and are not sought; see short_items",
            n_short,
            min_item_words,
        )
    docs = docs.select(
        F.col(quoted(id_col)).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    docs = docs.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    items = items.select(
        F.col(quoted(item_id_col)).alias("item_id"),
        _words(text_or_empty(item_text_col)).alias("words"),
    )
    items = items.where(F.size("words") >= min_item_words).distinct()
    with scratch_tables(docs.sparkSession) as materialize:
        items = materialize(_build_item_signatures(items, threshold, shingle_words))
        bounds = [
            F.min("min_shared").alias("min_shared"),
            F.max(F.array_max("signature")).alias("ceiling"),
        ]
        partitions = collect_bounded(
            items.groupBy("width", "partition").agg(*bounds), "size partitions"
        )
        if not partitions:
            null_item_id = (
                F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id")
            )
            return checkpoint_as_table(
                docs.select("doc_id", null_item_id, F.expr("0D as containment")).where(
                    "false"
                )
            )

        signatures = LookupTable.stored(
            items.selectExpr("explode(signature) as hash", "item_key", "min_matches")
        )
        candidates = materialize(
            _candidates(
                _build_doc_sketches(docs, partitions, shingle_words), signatures
            )
        )
        item_lookup = LookupTable.stored(
            items.select("item_key", "item_id", "width", "min_shared", "shingles")
        )
        item_shingles = item_lookup.join(candidates, ["item_key"], "inner")
        item_shingles = item_shingles.selectExpr(
            "*", "size(shingles) as n_shingles", "explode(shingles) as shingle"
        ).drop("shingles")
        pairs = _verify_candidates(docs, materialize(item_shingles), shingle_words)
        return checkpoint_as_table(
            pairs.selectExpr(
                "doc_id", "item_id", "n_shared / n_shingles as containment"
            )
        )


def mark_contaminated(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of each document's best match.

    Ties are broken by the smallest item ID, and an uncontaminated document has containment 0. Rows with the same
    ID, including null, get the same values. Existing columns with any of these four names are replaced.
    """
    match_summary = matches.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct((-F.col("containment")).alias("rank"), "item_id")).alias("best"),
    )
    passthrough_cols = docs.drop(
        "contaminated", "n_items", "item_id", "containment"
    ).columns
    keyed_docs = docs.select(
        F.col(quoted(id_col)).alias("id"),
        F.struct(*map(quoted, passthrough_cols)).alias("row"),
    )
    return keyed_docs.join(match_summary, F.expr("id <=> doc_id"), "left").selectExpr(
        "row.*",
        "best is not null as contaminated",
        "coalesce(n_items, 0) as n_items",
        "best.item_id",
        "coalesce(-best.rank, 0D) as containment",
    )


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ID does not appear in ``matches``, preserving all columns."""
    contaminated_ids = matches.select("doc_id").distinct()
    return docs.join(
        contaminated_ids,
        docs[quoted(id_col)].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )
