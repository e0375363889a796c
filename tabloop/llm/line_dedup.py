"""Exact and near-duplicate line removal across a corpus, using only DataFrame operations.

1. Compute a MinHash signature of each line's character shingles and split it into bands.
2. Assign distinct lines that match on a band to the same cell (LSH bucket). Compare each with the cell's
   pivot, first by full signature and then by exact Jaccard similarity.
3. Merge the links with a distributed union-find. Where a cell still spans several components, compare its
   outsiders with all its members, in tiles, so that no link within a cell that affects the result is missed.
   A line similar to a pivot costs one comparison, and only an outsider costs one per member. Lines that only
   share a template would all be outsiders, so they are paired by prefix filtering instead (``line_crowds``).
4. Keep the first line of each component.

Lines and shingles are identified by 64-bit hashes; among 10^11 lines, one in 10^8 collides with another.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted
from tabloop.llm.cells import (
    TILE_KEYS,
    build_tile_join_sides,
    find_unresolved_members,
    with_component,
)
from tabloop.llm.line_crowds import find_hot_cell_members, prune_hot_cells
from tabloop.llm.line_similarity import LineSimilarity
from tabloop.operators.components import find_roots
from tabloop.operators.frames import Keep, checkpoint_as_table, scratch_tables
from tabloop.operators.joins import LookupTable, with_group_aggregates
from tabloop.session import get_shuffle_partitions

# A line is shingled once per tile it appears in, so tiles are as large as is practical: 8 MB of shingle sets per side.
TILE_CHARS = 1_000_000
# Hot cell threshold: above this many outsiders, counting a cell's shingles is cheaper than pairwise comparison.
CROWD = 500
DEFAULT_SIMILARITY = LineSimilarity()
NON_BLANK_PATTERN = r"(?U)\S"
TRIM_CHARS = " \t\r"


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into trimmed lines. Identical lines hash to the same ``node``."""
    lines = docs.selectExpr("doc", r"posexplode(split(text, '\n')) as (position, line)")
    # Trimming scans the whole line even if there is nothing to trim, so check for padding first.
    is_padded = " or ".join(
        f"startswith(line, '{char}') or endswith(line, '{char}')" for char in TRIM_CHARS
    )
    lines = lines.withColumn(
        "line", F.expr(f"if({is_padded}, btrim(line, '{TRIM_CHARS}'), line)")
    )
    return lines.withColumn("node", F.xxhash64("line"))


def _build_cell_members(signatures: DataFrame, keep: Keep) -> DataFrame:
    """Return the lines that share a band value (``cell``) with another. ``pivot`` is the cell's highest ``rank``.

    Lines are ranked by copy count, because the original of many variants is usually the most duplicated.
    """
    rank_expr = (
        "shiftleft(bigint(log2(copies)), 57) | shiftrightunsigned(node, 7) as rank"
    )
    entries = signatures.selectExpr("node", rank_expr, "weight", "bands").withColumn(
        "cell", F.explode("bands")
    )
    cells = entries.groupBy("cell").agg(
        F.max("rank").alias("pivot"), F.count("*").alias("n_members")
    )
    return keep(
        LookupTable.stored(keep(cells.where("n_members > 1"))).join(
            entries, ["cell"], "inner"
        )
    )


def _find_candidate_occurrences(
    lines: DataFrame, signatures: DataFrame, members: DataFrame, keep: Keep
) -> DataFrame:
    """Return occurrences of non-blank lines that have an exact duplicate or share a cell. Only the latter keep their text."""
    exact_duplicates = signatures.where("copies > 1").selectExpr(
        "node", "false as in_cell"
    )
    candidates = (
        members.selectExpr("node", "true as in_cell")
        .union(exact_duplicates)
        .groupBy("node")
    )
    candidates = LookupTable.stored(
        keep(candidates.agg(F.max("in_cell").alias("in_cell")))
    )
    occurrences = candidates.join(lines, ["node"], "inner").withColumn(
        "has_text", F.col("line").rlike(NON_BLANK_PATTERN)
    )
    return keep(
        occurrences.withColumn("line", F.when(F.col("in_cell"), F.col("line")))
    ).where("has_text")


def _join_similar_lines(
    a: DataFrame,
    b: DataFrame,
    condition: str,
    texts: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return the pairs of lines from ``a`` and ``b`` that share a ``tile``, satisfy ``condition`` and are similar.

    A line's shingle set is built once per tile. Similarity is part of the join condition, so only links are emitted.
    """

    def with_shingle_sets(side: DataFrame) -> DataFrame:
        lines = side.join(texts, "node").repartition(
            get_shuffle_partitions(side.sparkSession), "tile"
        )
        return similarity.shingle_sets(lines)

    is_link = f"a.tile = b.tile and if({condition}, {similarity.are_alike('a.shingles', 'b.shingles')}, false)"
    return (
        with_shingle_sets(a)
        .alias("a")
        .join(with_shingle_sets(b).alias("b"), F.expr(is_link))
        .selectExpr("a.node src", "b.node dst")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity, keep: Keep
) -> DataFrame:
    """Return the candidate pairs that are similar, splitting each ``src``'s candidates into tiles by total ``weight``."""
    pairs = keep(pairs.select("src", "node", "weight").distinct())
    if pairs.isEmpty():
        return pairs.selectExpr("src", "node as dst")
    pairs = with_group_aggregates(
        pairs, ["src"], F.ceil(F.sum("weight") / TILE_CHARS).alias("n_tiles")
    )
    pairs = pairs.withColumn("tile", F.expr("xxhash64(src, pmod(node, n_tiles))"))
    sources = pairs.selectExpr("tile", "src as node").distinct()
    return _join_similar_lines(
        pairs.select("tile", "node"), sources, "true", texts, similarity
    )


def _find_pivot_links(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity, keep: Keep
) -> DataFrame:
    """Return the links between each pivot and the similar members of its cells, prefiltered by signature."""
    pivots = (
        members.where("rank = pivot")
        .selectExpr("pivot", "node as src", "bands as src_bands")
        .distinct()
    )
    pairs = (
        LookupTable.of(pivots).join(members, ["pivot"], "inner").where("node != src")
    )
    return _verify_pairs(
        pairs.where(similarity.may_be_alike("bands", "src_bands")),
        texts,
        similarity,
        keep,
    )


def _semi_join_both_sides(
    a: DataFrame, b: DataFrame, condition: str, keep: Keep
) -> tuple[DataFrame, DataFrame]:
    """Filter each side to the rows that satisfy ``condition`` with a row of the other side in the same ``tile``."""
    join_condition = F.expr(f"a.tile = b.tile and {condition}")
    a = keep(a.alias("a").join(b.alias("b"), join_condition, "left_semi"))
    return a, b.alias("b").join(a.alias("a"), join_condition, "left_semi")


def _outsider_links(
    unsettled: DataFrame, texts: DataFrame, similarity: LineSimilarity, keep: Keep
) -> DataFrame:
    """Return the links between different components. Each pair is compared only in the first cell it shares."""
    columns = (
        F.xxhash64(*TILE_KEYS).alias("tile"),
        "cell",
        "node",
        "component",
        "is_outsider",
        "bands",
    )
    a, b = (side.select(*columns) for side in build_tile_join_sides(unsettled))
    band_match_cases = " ".join(
        f"when a.bands[{n}] = b.bands[{n}] then {n}" for n in range(similarity.n_bands)
    )
    condition = f"""a.component != b.component and (not b.is_outsider or a.node < b.node)
        and a.bands[case {band_match_cases} end] = a.cell"""
    # Most lines share a cell by chance. Outlines are computed once per line, and only for lines that pass the
    # signature filter. Only lines that also pass the outline filter are shingled for every tile.
    a, b = _semi_join_both_sides(
        a, b, f"{condition} and {similarity.may_be_alike('a.bands', 'b.bands')}", keep
    )
    if a.isEmpty():
        return a.selectExpr("node as src", "node as dst")
    b = keep(b)
    outlines = keep(similarity.outlines(texts.join(a.union(b), "node", "left_semi")))
    condition += f" and {similarity.can_be_alike('a.outline', 'b.outline')}"
    a, b = (
        side.join(outlines, "node").repartition(
            get_shuffle_partitions(side.sparkSession), "tile"
        )
        for side in (a, b)
    )
    return _join_similar_lines(
        *_semi_join_both_sides(a, b, condition, keep), condition, texts, similarity
    )


def _find_remaining_links(
    unsettled: DataFrame, texts: DataFrame, similarity: LineSimilarity, keep: Keep
) -> DataFrame:
    """Find links the pivot pass missed, by prefix filtering where it prunes a hot cell and otherwise within cells."""
    if (hot_members := find_hot_cell_members(unsettled, CROWD)) is None:
        return _outsider_links(unsettled, texts, similarity, keep)
    pruned_members, pairs = prune_hot_cells(keep(hot_members), texts, similarity, keep)
    remaining = unsettled.join(pruned_members, ["cell", "node"], "left_anti").drop(
        "n_rows", "n_columns", "is_outsider"
    )
    remaining = keep(find_unresolved_members(keep(remaining), TILE_CHARS))
    return _outsider_links(remaining, texts, similarity, keep).union(
        _verify_pairs(pairs, texts, similarity, keep)
    )


def _find_line_roots(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity, keep: Keep
) -> DataFrame:
    roots = find_roots(_find_pivot_links(members, texts, similarity, keep))
    # The pivot has already been compared with every member.
    non_pivots = with_component(members.where("rank != pivot and n_members > 2"), roots)
    extra_links = keep(
        _find_remaining_links(
            keep(find_unresolved_members(non_pivots, TILE_CHARS)),
            texts,
            similarity,
            keep,
        )
    )
    return roots if extra_links.isEmpty() else find_roots(extra_links.union(roots))


def _find_duplicate_positions(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the ``positions`` of the lines to remove, for each ``doc`` that has any."""
    lines = _explode_lines(docs)
    with scratch_tables(docs.sparkSession) as keep:
        signatures = keep(similarity.signatures(lines))
        members = _build_cell_members(signatures, keep)
        occurrences = _find_candidate_occurrences(lines, signatures, members, keep)
        texts = occurrences.select("node", "line").dropna().distinct()
        clustered = with_component(
            occurrences.drop("line"),
            _find_line_roots(members, keep(texts), similarity, keep),
        )
        clustered = clustered.selectExpr(
            "component", "struct(doc.id is null as is_unnamed, doc, position) as place"
        )
        duplicates = with_group_aggregates(
            clustered, ["component"], F.min("place").alias("first")
        ).where("place != first")
        return checkpoint_as_table(
            duplicates.groupBy("place.doc").agg(
                F.collect_set("place.position").alias("positions")
            )
        )


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = DEFAULT_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str = "removed_lines",
    drop_emptied: bool = False,
) -> DataFrame:
    """Keep one line from each group of similar lines, and record each document's removed line count in ``count_col``.

    Lines are split on line feeds and compared ignoring case and surrounding whitespace. The retained line is
    the one with the smallest document id (nulls last), then the earliest position. Blank lines are always kept.

    A document left with only blank lines is still returned unless ``drop_emptied`` is set. Null and empty
    texts are unchanged, and long lines are compared in full. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by hash. An existing
    ``count_col`` is replaced; other columns are preserved. Empty input gives an empty result.
    """
    docs = docs.drop(count_col)
    text = F.col(quoted(text_col))
    keyed = docs.select(
        F.struct(
            F.col(quoted(id_col)).alias("id"), F.hash(text).alias("version")
        ).alias("doc"),
        text.alias("text"),
        F.struct(*map(quoted, docs.drop(text_col).columns)).alias("row"),
    )
    marked = LookupTable.stored(_find_duplicate_positions(keyed, similarity)).join(
        keyed, ["doc"]
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), positions), position -> lines[position])"
    deduped_text = rf"transform(array(split(text, '\n')), lines -> array_join({retained_lines}, '\n'))"
    # Passing the new text through a generator (explode) stops a downstream filter on it from recomputing it.
    marked = marked.selectExpr(
        "row",
        "positions",
        f"explode(if(positions is null, array(text), {deduped_text})) as text",
    )
    if drop_emptied:
        marked = marked.where(
            F.col("positions").isNull() | F.col("text").rlike(NON_BLANK_PATTERN)
        )
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns |= {
        text_col: F.col("text"),
        count_col: F.expr("coalesce(array_size(positions), 0)"),
    }
    return marked.select(*(column.alias(name) for name, column in columns.items()))
