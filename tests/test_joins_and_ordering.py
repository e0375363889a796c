import pytest
from pyspark.sql import functions as F

from tabloop.operators.frames import (
    align_columns,
    checkpoint,
    collect_bounded,
    get_num_partitions,
)
from tabloop.operators.joins import (
    BROADCAST_THRESHOLD_CONF,
    MAX_PUSHDOWN_VALUES,
    LookupTable,
    salted_join,
    with_group_aggregates,
)
from tabloop.operators.ordering import positions, with_running_totals
from tests.support import frame, setting, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    return spark.range(3_000).selectExpr(
        "id", "case id % 3 when 0 then 0 when 1 then id end as key"
    )


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 100) as text")
    assert LookupTable.of(lookup_df).is_small
    with setting(spark, BROADCAST_THRESHOLD_CONF, "10000"):
        assert not LookupTable.of(lookup_df).is_small
        assert LookupTable.of(lookup_df.select("id")).is_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    right_df = frame(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (5, "e")],
        "key int, value string",
    )
    assert collect_sorted_tuples(
        salted_join(skewed, right_df, ["key"], how)
    ) == collect_sorted_tuples(skewed.join(right_df, "key", how))


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_distributes_hot_and_null_keys(spark, skewed):
    with setting(spark, "spark.sql.shuffle.partitions", "32"):
        joined_df = salted_join(skewed, spark.range(10).toDF("key"), ["key"], "left")
        partition_sizes = [
            row[0]
            for row in joined_df.groupBy(F.spark_partition_id())
            .count()
            .select("count")
            .collect()
        ]
    assert sum(partition_sizes) == 3_000
    assert max(partition_sizes) < 500


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_distributes_duplicate_rows(spark):
    duplicates_df = checkpoint(
        spark.range(0, 800, numPartitions=16).selectExpr("0L as key")
    )
    joined_df = salted_join(duplicates_df, spark.range(1).toDF("key"), ["key"], "inner")
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().where("count > 500").isEmpty()
        and joined_df.count() == 800
    )


@pytest.mark.parametrize("n_values", [0, 3, MAX_PUSHDOWN_VALUES + 1])
def test_lookup_matches_all_keys_and_pushes_down_small_key_sets(
    spark, work_dir, n_values
):
    source_df = spark.range(3_000).withColumns(
        {
            "side": F.col("id") % 2,
            "name": F.format_string("it's ${%d}", F.expr("id div 2")),
        }
    )
    source_df.write.parquet(work_dir)
    lookup = LookupTable.of(
        source_df.where(f"side = 0 and id < {2 * n_values}").drop("id")
    )
    matched_df = lookup.matching(
        spark.read.parquet(work_dir), ["side", "name"], prune_by="name"
    )
    assert collect_sorted_tuples(matched_df, "id") == [
        (2 * n,) for n in range(n_values)
    ]
    assert (
        "In(name" in matched_df._jdf.queryExecution().executedPlan().toString()
    ) == (n_values == 3)


def test_group_aggregates_are_null_for_null_keys(spark):
    df = frame(spark, [("a",), ("a",), (None,)], "key string")
    assert collect_sorted_tuples(
        with_group_aggregates(df, ["key"], F.count("*").alias("n"))
    ) == [(None, None), ("a", 2), ("a", 2)]


@pytest.mark.usefixtures("no_broadcasts")
def test_running_totals_accumulate_across_range_partitions(spark):
    rows = [((None, "a", "b")[n % 3], n, n % 7) for n in range(300)]
    totals_df = with_running_totals(
        frame(spark, rows, "g string, n int, w long"), ["g"], ["n"], ["w"]
    )
    expected = [
        (
            n,
            sum(w for h, m, w in rows if h == g and m < n),
            sum(w for h, _, w in rows if h == g),
        )
        for g, n, _ in rows
    ]
    assert collect_sorted_tuples(totals_df, "n", "w_before", "w_total") == expected


def test_positions_respect_descending_order(spark):
    assert collect_sorted_tuples(positions(spark.range(3), [], [F.desc("id")])) == [
        (0, 2, 3),
        (1, 1, 3),
        (2, 0, 3),
    ]


@pytest.mark.parametrize("count", [1, 3])
def test_checkpoint_preserves_partition_count(spark, count):
    assert get_num_partitions(checkpoint(spark.range(9, numPartitions=count))) == count


def test_align_columns_drops_extra_columns_and_reports_missing_ones(spark):
    df = frame(spark, [(1, 2, 3)], "a int, `b.c` int, extra int")
    assert align_columns(df, ["b.c", "a"]).columns == ["b.c", "a"]
    with pytest.raises(ValueError, match="x, y"):
        align_columns(df, ["a", "x", "y"])


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5 things"):
        collect_bounded(spark.range(6), "things", 5)
