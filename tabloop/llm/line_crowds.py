"""Prefix filtering for hot MinHash cells, in which many dissimilar lines share a template.

With each line's shingles sorted from rare to common, two similar lines share a shingle in both prefixes: the
first ``1 - t`` of the larger line's shingles and the first ``(1 - t) / (1 + t)`` of the smaller's (Xiao et al., 2008).
Template shingles sort last, so lines that share nothing else are never compared. Near duplicates match on many prefix
shingles, so a line is pruned from its cells only if that reduces its comparisons. No link is lost in either case.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.llm.line_similarity import LineSimilarity
from tabloop.llm.thresholds import threshold_to_ratio
from tabloop.operators.frames import Keep
from tabloop.operators.joins import LookupTable


def find_hot_cell_members(
    unresolved: DataFrame, max_outsiders: int
) -> DataFrame | None:
    """Return the members of cells with more than ``max_outsiders`` outsiders, or None if there are no such cells.

    ``meetings`` is the number of comparisons that the member needs in that cell.
    """
    hot_cells = (
        unresolved.where(f"is_outsider and n_members > {max_outsiders}")
        .groupBy("cell")
        .count()
        .where(f"count > {max_outsiders}")
    )
    if hot_cells.isEmpty():
        return None
    members = LookupTable.of(hot_cells).join(unresolved, ["cell"], "inner")
    return members.selectExpr(
        "cell", "node", "component", "if(is_outsider, n_members, count) as meetings"
    )


def _select_prefix_shingles(
    lines: DataFrame, similarity: LineSimilarity, keep: Keep
) -> DataFrame:
    """Return each line's prefix shingles, excluding those unique to it.

    ``offers`` marks the shorter index prefix, which applies when the line is the smaller of a pair.
    """
    numerator, denominator = threshold_to_ratio(similarity.threshold)
    shingles = similarity.shingle_rows(lines)
    shared_shingles = shingles.groupBy("shingle").count().where("count > 1")
    # A single packed integer sorts much faster than a pair. Any order is correct as long as all lines use the same one.
    rank_expr = "shiftleft(bigint(2 * log2(count)), 56) | shiftrightunsigned(shingle, 8) as rank"
    ranked = LookupTable.stored(
        keep(shared_shingles.selectExpr("shingle", rank_expr))
    ).join(shingles, ["shingle"], "inner")
    line_ranks = ranked.groupBy("node", "size").agg(
        F.collect_list("rank").alias("ranks")
    )
    line_ranks = line_ranks.withColumn(
        "n_early", F.expr(f"size(ranks) - ({numerator}L * size - 1) div {denominator}")
    )
    prefix_expr = (
        "posexplode(slice(sort_array(ranks), 1, int(n_early))) as (place, rank)"
    )
    prefixes = line_ranks.where("n_early > 0").selectExpr(
        "node", "size", "size(ranks) as n_shared", prefix_expr
    )
    in_index_prefix = f"{numerator + denominator}L * (n_shared - place) >= {2 * numerator}L * size as offers"
    return keep(prefixes.selectExpr("node", "rank", in_index_prefix))


def _find_candidate_pairs(
    probe_side: DataFrame, index_side: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return (larger, smaller) line pairs from different components that share a prefix shingle and can be similar."""
    indexed = index_side.where("offers").selectExpr(
        "rank", "side", "node src", "component home", "outline src_outline"
    )
    pairs = LookupTable.stored(indexed).join(probe_side, ["rank", "side"], "inner")
    pairs = pairs.where("component != home and outline.size >= src_outline.size")
    pairs = pairs.where("outline.size > src_outline.size or node > src")
    return pairs.where(similarity.can_be_alike("outline", "src_outline"))


def prune_hot_cells(
    hot_members: DataFrame, texts: DataFrame, similarity: LineSimilarity, keep: Keep
) -> tuple[DataFrame, DataFrame]:
    """Return the ``hot_members`` to prune and the candidate pairs (``src``, ``node``, ``weight``) to verify instead."""
    nodes = hot_members.groupBy("node", "component").agg(
        F.sum("meetings").alias("meetings")
    )
    prefixes = _select_prefix_shingles(
        texts.join(hot_members, "node", "left_semi"), similarity, keep
    )
    index_counts = LookupTable.of(prefixes.where("offers").groupBy("rank").count())
    costs = (
        index_counts.join(prefixes, ["rank"], "inner")
        .groupBy("node")
        .agg(F.sum("count").alias("cost"))
    )
    lines = nodes.join(costs, "node").selectExpr(
        "node", "component", "cost >= meetings as stays"
    )
    lines = keep(
        lines.join(
            similarity.outlines(texts.join(prefixes, "node", "left_semi")), "node"
        )
    )

    # Pruned lines probe all other lines, while retained lines probe only the pruned ones.
    entries = prefixes.join(lines, "node")
    index_side = entries.withColumn(
        "side", F.expr("explode(if(stays, array(false), array(false, true)))")
    )
    pairs = _find_candidate_pairs(
        entries.withColumnRenamed("stays", "side"), index_side, similarity
    )
    pruned_members = hot_members.join(lines.where("stays"), "node", "left_anti")
    return pruned_members, pairs.selectExpr("src", "node", "outline.size as weight")
