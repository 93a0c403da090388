"""Tests for operator correctness and task balance under data skew, with a third of the rows on one key."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbside.operators import components, joins, ordered, pairs, shifts
from kerbside.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, collect_sorted_rows

ROWS = 150_000


@pytest.fixture
def skewed(spark):
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small inputs stay spread across shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_salting_splits_hot_key_with_little_lookup_replication(spark, skewed):
    salted_df, lookup_df = joins.salt_hot_keys(
        skewed, spark.range(ROWS).toDF("key"), ["key"]
    )
    assert (
        salted_df.groupBy("key", joins.SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < ROWS / 12
    )
    assert lookup_df.count() < 1.25 * ROWS


def test_salting_distributes_exact_duplicates(spark):
    duplicates_df = spark.range(ROWS, numPartitions=16).selectExpr("1L AS key")
    salted_df, _ = joins.salt_hot_keys(
        duplicates_df, spark.range(2).toDF("key"), ["key"]
    )
    assert (
        salted_df.groupBy(joins.SALT_COLUMN).count().agg(F.max("count")).first()[0]
        <= ROWS / 3
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = skewed.selectExpr("id", "nullif(key, 1) AS key")
    lookup_df = create_small_dataframe(
        spark,
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")],
        "key bigint, text string",
    )
    assert_same_rows(
        joins.salted_join(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_duplicate_report_fan_out_is_spread_across_partitions(spark):
    time_exprs = [
        f"'' AS {column}" for column in ("shift_report_date", "start_time", "end_time")
    ]
    reports_df = spark.range(1800, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS shift_report_id", *time_exprs
    )
    partition_sizes = dict(
        shifts.shift_measures(reports_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ).values()
    assert sum(partition_sizes) == 600 * 600 + 1200
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_only_small_tables_are_broadcastable(spark):
    assert joins.fits_broadcast(spark.range(0)) and joins.fits_broadcast(
        spark.range(1000)
    )
    assert not joins.fits_broadcast(
        spark.range(20).selectExpr("repeat('x', 1000000) AS text")
    )


def test_forward_fill_propagates_values_into_skewed_block(spark):
    df = spark.range(ROWS).selectExpr(
        "'shared' AS key", "id % 1000 AS at", "if(id IN (100, 950), id, null) AS noted"
    )
    filled_df = ordered.forward_fill(df, "key", "at", "noted", max_age=600).filter(
        "noted IS NULL"
    )
    ranges_df = filled_df.groupBy("carried").agg(F.min("at"), F.max("at"), F.count("*"))
    assert collect_sorted_rows(ranges_df) == [
        (None, 0, 949, 349 * 150),
        (100, 100, 700, 601 * 150 - 1),
        (950, 950, 999, 50 * 150 - 1),
    ]


@pytest.mark.parametrize("block", ["magnitude", None], ids=["given blocks", "ranges"])
def test_running_totals_span_blocks_and_preserve_null_keys(uncoalesced, block):
    rng = Random(1)
    values = sorted(
        {
            rng.choice([-1, 1]) * rng.random() * 10 ** rng.randint(-5, 12)
            for _ in range(300)
        }
    )
    amounts = [rng.randint(-5, 5) for _ in values]
    rows = [
        (key, value, amount)
        for key in ("a", None)
        for value, amount in zip(values, amounts)
    ]
    df = create_small_dataframe(
        uncoalesced, rows, "key string, value double, n int"
    ).withColumn("magnitude", F.expr("floor(asinh(value))"))
    totals_df = ordered.with_running_totals(df, ["key"], ["value"], ["n"], block)
    expected = [
        (key, *pair, sum(amounts))
        for key in ("a", None)
        for pair in zip(values, accumulate(amounts))
    ]
    assert_same_rows(
        totals_df.select("key", "value", "n_so_far", "n_overall").collect(), expected
    )


def test_next_row_crosses_range_partitions_but_not_keys(uncoalesced):
    df = uncoalesced.range(300).selectExpr(
        "if(id < 200, 'shared', string(id DIV 10)) AS key", "id AS at", "-id AS n"
    )
    result_df = ordered.with_next_row(df, "key", ["at"])
    last_id_per_key = range(199, 300, 10)
    assert collect_sorted_rows(result_df, "at", "successor.n") == [
        (i, None if i in last_id_per_key else -i - 1) for i in range(300)
    ]


def test_counts_cooccurrences_for_group_spanning_multiple_tiles(spark):
    groups = [list(range(300)), [1, 2, 299], [1, 2, 299], [5], []]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    result_df = pairs.count_cooccurrences(
        create_small_dataframe(
            spark, [(group,) for group in groups], "items array<int>"
        ),
        "items",
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
    ]
    assert_same_rows(
        result_df.select("a", "b", "pair_count", "a_count", "b_count").collect(),
        expected,
    )


def collect_linked_groups(spark, edges, loners=()):
    endpoints = [(node, edge_id) for edge_id, edge in enumerate(edges) for node in edge]
    df = create_small_dataframe(
        spark,
        [*endpoints, *((node, None) for node in loners), (None, 0)],
        "link bigint, record bigint",
    )
    return collect_sorted_rows(
        components.find_connected_components(df, "link", via="record")
    )


def test_long_chain_and_cycle_each_form_one_component(spark):
    chain = Random(2).sample(range(10, 310), 300)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 3), (3, 1), (4, 4)]
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    expected += [(node, 10, 300) for node in sorted(chain)]
    assert collect_linked_groups(spark, edges, loners=[5, 6, 1]) == expected


def test_connected_components_handle_supernode_too_large_for_window(spark):
    leaf_count = 120_000
    df = spark.range(leaf_count).selectExpr(
        "id AS record", f"explode(array(id, {leaf_count})) AS link"
    )
    components_df = (
        components.find_connected_components(df, "link", via="record")
        .groupBy("component", "component_size")
        .count()
    )
    assert collect_sorted_rows(components_df) == [(0, leaf_count + 1, leaf_count + 1)]
