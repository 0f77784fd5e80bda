"""Tests for the generic operators against pure-Python reference implementations on small random inputs."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, greatest, lit, spark_partition_id

from rostermark.operators import checks, joins, raking
from rostermark.operators.graphs import connected_components, shortest_paths
from rostermark.operators.itemsets import (
    TILE_ITEMS,
    find_frequent_itemsets,
    compute_item_supports,
    build_pair_tiles,
    build_weighted_baskets,
)
from rostermark.operators.latest import get_latest_per_key
from rostermark.operators.ordered import (
    compute_exact_medians,
    magnitude_band,
    add_running_totals,
)
from rostermark.operators.sampling import sample_deterministically
from tests.support import index_by_key, rows

EDGE_SCHEMA = "source string, target string"


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), (None, None, "y")],
        "key string, at int, v string",
    )
    assert rows(
        get_latest_per_key(df, ["key"], ["at"], also=[F.count("*").alias("n")])
    ) == [
        (None, None, "y", 1),
        ("a", 2, None, 2),
    ]


def test_cross_join_is_complete_when_dimension_spans_multiple_blocks(spark):
    joined_df = joins.cross_join_dimension(
        spark.range(3).toDF("row"), spark.range(25).toDF("member"), block_size=4
    )
    assert rows(joined_df) == list(product(range(3), range(25)))


def test_large_dimension_is_joined_without_broadcast_hint(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    dimension_df = spark.range(2)
    joined_df = joins.join_per_member(
        spark.range(3), dimension_df.withColumn("found", lit(True)), dimension_df, "id"
    )
    joined_df.explain(extended=True)
    assert "strategy=broadcast" not in capsys.readouterr().out
    assert rows(joined_df) == [(0, True), (1, True), (2, None)]


def test_running_totals_accumulate_across_bands(spark):
    rng = random.Random(1)
    values = [-5, 0, 1, 10**15, *rng.sample(range(2, 5_000), 100)]
    records = [(group, value, rng.randrange(4)) for group in "ab" for value in values]
    df = spark.createDataFrame(records, "g string, v long, w long")
    for group, value, _, running_total, total in add_running_totals(
        df, ["g"], "v", magnitude_band("v"), "w"
    ).collect():
        assert running_total == sum(
            w for g, v, w in records if g == group and v <= value
        )
        assert total == sum(w for g, _, w in records if g == group)


def test_medians_of_odd_and_even_sized_groups_with_duplicates(spark):
    rng = random.Random(2)
    groups = {
        size: rng.choices([0.5, 2.0, 2.5, 30.0, 30.5, 9e9], k=size)
        for size in range(1, 30)
    }
    records = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = compute_exact_medians(
        spark.createDataFrame(records, "g int, v double"), ["g"], "v"
    )
    assert rows(medians_df) == [
        (size, size, statistics.median(values)) for size, values in groups.items()
    ]


def test_sample_is_independent_of_row_order_and_partitioning(spark):
    df = spark.range(2_000)
    sample = rows(sample_deterministically(df, ["id"], 50, seed=42))
    assert len(set(sample)) == 50
    assert (
        rows(
            sample_deterministically(
                df.orderBy(desc("id")).repartition(7), ["id"], 50, seed=42
            )
        )
        == sample
    )
    assert rows(sample_deterministically(df, ["id"], 50, seed=43)) != sample


def test_duplicate_rows_of_hot_key_are_sampled_independently(spark):
    skewed_df = spark.range(750_000).select(greatest("id", lit(249_999)).alias("id"))
    sample_counts = Counter(
        rows(sample_deterministically(skewed_df, ["id"], 900, seed=42))
    )
    assert sample_counts.total() == 900
    assert 250 < sample_counts[249_999,] < 350


def test_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    small_df = spark.createDataFrame(
        [(1, None), (1, None), (2, "b")], "id int, text string"
    )
    assert rows(sample_deterministically(small_df, ["id"], 10, seed=1)) == rows(
        small_df
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]
    star = [(f"s{i:02d}", "s99") for i in range(50)]
    components_df = connected_components(
        spark.createDataFrame([*chain, *star, *star, ("z", "z")], EDGE_SCHEMA)
    )
    node_counts = Counter(
        (node[0], component, size) for node, component, size in rows(components_df)
    )
    assert node_counts == {
        ("c", "c000", 201): 201,
        ("s", "s00", 51): 51,
        ("z", "z", 1): 1,
    }


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(4)
    nodes = [f"n{i:02d}" for i in range(24)]
    edges = [
        *zip(nodes, nodes[1:20]),
        *(tuple(rng.choices(nodes[12:], k=2)) for _ in range(8)),
    ]
    hops = {edge: 1 for edge in edges}
    for via, source, target in product(nodes, repeat=3):
        if (source, via) in hops and (via, target) in hops:
            hops[source, target] = min(
                hops.get((source, target), 99), hops[source, via] + hops[via, target]
            )
    expected = sorted(
        (source, target, count)
        for (source, target), count in hops.items()
        if source != target
    )
    assert rows(shortest_paths(spark.createDataFrame(edges, EDGE_SCHEMA))) == expected


def test_frequent_itemsets_match_brute_force_enumeration(spark):
    rng = random.Random(5)
    baskets = [rng.sample("abcdefgh", rng.randrange(7)) for _ in range(80)]
    support = Counter(
        subset
        for basket in baskets
        for n in range(1, 7)
        for subset in combinations(sorted(basket), n)
    )
    itemsets_df = find_frequent_itemsets(
        build_weighted_baskets(
            spark.createDataFrame(zip(baskets), "b array<string>"), "b"
        ),
        3,
    )
    assert rows(itemsets_df) == sorted(
        (list(subset), count) for subset, count in support.items() if count >= 3
    )


def test_frequent_itemsets_handle_large_basket(spark):
    items = [f"i{i:03d}" for i in range(600)]
    baskets_df = spark.createDataFrame(
        zip([items, items[:2], *([item] for item in items)]), "b array<string>"
    )
    itemsets_df = find_frequent_itemsets(build_weighted_baskets(baskets_df, "b"), 2)
    assert rows(itemsets_df.where(F.size("itemset") > 1)) == [(items[:2], 2)]


def test_large_basket_pairs_are_distributed_across_partitions_and_pruned_by_support(
    spark,
):
    items = [f"i{i:04d}" for i in range(24 * TILE_ITEMS)]
    input_df = spark.createDataFrame(zip([items, *[items[::2]] * 9]), "b array<string>")
    baskets_df = build_weighted_baskets(input_df, "b")
    tiles_df = build_pair_tiles(
        baskets_df, compute_item_supports(baskets_df), Fraction(15, 100)
    ).where("weight = 1")
    partition_counts = Counter(rows(tiles_df.select(spark_partition_id())))
    assert partition_counts.total() == 2 * (12 * 13 // 2)
    assert max(partition_counts.values()) < partition_counts.total() / 4


def test_raking_matches_both_margins_of_sparse_block_diagonal_table(spark):
    rng = random.Random(6)
    coords = [(i, i + offset) for i in range(6) for offset in (0, 1)] + list(
        product((7, 8, 9), (10, 11))
    )
    cells = [
        (row, f"c{column}", rng.randrange(1, 50), rng.choice([3, 80, 40_000]))
        for row, column in coords
    ]
    cells_df = spark.createDataFrame(cells, "r int, c string, n long, target long")
    weights = {
        (row, column): weight
        for row, column, _, weight in rows(
            raking.rake(cells_df, "r", "c", "n", "target")
        )
    }
    for axis in (0, 1):
        for key in {cell[axis] for cell in cells}:
            margin_cells = [cell for cell in cells if cell[axis] == key]
            weighted_total = sum(
                weights[row, column] * count for row, column, count, _ in margin_cells
            )
            assert weighted_total == pytest.approx(
                sum(target for *_, target in margin_cells), rel=1e-10
            )
    assert (
        np.linalg.matrix_rank(
            [[weights[row, "c10"], weights[row, "c11"]] for row in (7, 8, 9)], tol=1e-9
        )
        == 1
    )


def test_raking_handles_more_than_1000_columns(spark):
    rng = random.Random(7)
    coords = list(product((1, 2, 3), range(1, 1_002)))
    counts = [rng.randrange(1, 9) for _ in coords]
    cells = [
        (row, str(column), count, count * row * column)
        for (row, column), count in zip(coords, counts)
    ]
    raked = rows(raking.rake(spark.createDataFrame(cells, list("rcnt")), *"rcnt"))
    assert [
        weight / row / int(column) for row, column, _, weight in raked
    ] == pytest.approx([1] * len(cells), rel=1e-9)


def test_checks_count_violations_and_treat_null_as_failure(spark):
    df = spark.createDataFrame(
        [("a", 18, None), ("a", 68, None), (None, None, None)],
        "k string, v int, gap int",
    )
    suite = checks.CheckSuite(
        df,
        not_null=checks.not_null("k"),
        within=checks.within("v", 18, 67),
        positive=checks.positive("v"),
        one_of=checks.one_of("k", "ab"),
        includes=checks.includes("k", "abc"),
        has_any=checks.has_any_value("gap"),
        size=checks.row_count(3, 3),
    )
    results_df = suite.outcomes().union(checks.CheckSuite.unique(df, "k").outcomes())
    expected_failures = dict(
        not_null=1,
        within=2,
        positive=1,
        one_of=1,
        includes=2,
        has_any=1,
        size=0,
        k_unique=1,
    )
    assert index_by_key(results_df, "check_name", "failing_count") == expected_failures
    assert rows(results_df.where("passed"), "check_name") == [("size",)]
