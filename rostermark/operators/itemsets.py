"""Item co-occurrence: level-wise frequent itemset mining and pairs with high Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from rostermark.functions.numbers import meets_share_threshold
from rostermark.operators.joins import union_by_name
from rostermark.sources.scratch import materialise_to_scratch

TILE_ITEMS = 128


def build_weighted_baskets(df: DataFrame, items_column: str) -> DataFrame:
    """Deduplicate the non-empty itemsets in ``items_column`` into baskets, with the row count as ``weight``."""
    baskets = df.groupBy(sort_array(items_column).alias("items")).agg(
        count("*").alias("weight")
    )
    baskets_with_ids = materialise_to_scratch(
        baskets.withColumn("basket", monotonically_increasing_id()), "baskets"
    )
    return baskets_with_ids.where(size("items") > 0)


def _extend_prefixes(frequent_extensions: DataFrame) -> DataFrame:
    """Generate next-level candidates by appending each item to the prefix and pairing it with every later item."""
    exploded_df = frequent_extensions.select(
        "*", posexplode("items").alias("at", "moved")
    )
    return exploded_df.select(
        "basket",
        "weight",
        concat("prefix", array("moved")).alias("prefix"),
        explode(F.slice("items", col("at") + 2, size("items"))).alias("item"),
    )


def find_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find each sorted ``itemset`` with ``support >= min_support`` in the output of :func:`build_weighted_baskets`.

    Within a basket, an itemset is a candidate only if both subsets that omit one of its last two items
    are frequent, so the cost of a large basket is bounded by its frequent itemsets. Support is a plain
    aggregation; unlike FP-growth, no task builds a tree of all baskets containing a popular item.
    """
    empty_prefix = array().cast("array<string>").alias("prefix")
    candidates = baskets.select(
        "basket", "weight", empty_prefix, explode("items").alias("item")
    )
    levels = []
    while True:
        supports = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("support")
        )
        levels.append(
            materialise_to_scratch(
                supports.where(col("support") >= min_support), "itemsets"
            )
        )
        frequent_extensions = materialise_to_scratch(
            candidates.join(levels[-1], ["prefix", "item"], "left_semi")
            .groupBy("basket", "weight", "prefix")
            .agg(sort_array(collect_list("item")).alias("items"))
            .where(size("items") > 1),
            "extensions",
        )
        if frequent_extensions.isEmpty():
            break
        candidates = _extend_prefixes(frequent_extensions)
    return union_by_name(levels).select(
        concat("prefix", array("item")).alias("itemset"), "support"
    )


def compute_item_supports(baskets: DataFrame) -> DataFrame:
    """Compute the ``support`` of each ``item`` in the output of :func:`build_weighted_baskets`."""
    return (
        baskets.withColumn("item", explode("items"))
        .groupBy("item")
        .agg(F.sum("weight").alias("support"))
    )


def build_pair_tiles(
    baskets: DataFrame, supports: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Split each basket's item pairs into ``rarer`` by ``commoner`` tiles of up to :data:`TILE_ITEMS` items per side.

    Tiles are repartitioned to spread large baskets across tasks. A tile is pruned if its highest
    ``rarer`` support is below ``min_jaccard`` times its lowest ``commoner`` support.
    """

    def slice_items(offset_column: str) -> Column:
        return F.slice("items", col(offset_column) + 1, TILE_ITEMS)

    def explode_offsets(start: Column) -> Column:
        return explode(sequence(start, size("items") - 1, lit(TILE_ITEMS)))

    sorted_baskets = (
        baskets.select("basket", "weight", explode("items").alias("item"))
        .join(supports, "item")
        .groupBy("basket", "weight")
        .agg(sort_array(collect_list(struct("support", "item"))).alias("items"))
    )
    tiles = sorted_baskets.withColumn("row", explode_offsets(lit(0))).withColumn(
        "column", explode_offsets(col("row"))
    )
    tiles = tiles.select(
        "basket",
        "row",
        "column",
        "weight",
        slice_items("row").alias("rarer"),
        slice_items("column").alias("commoner"),
    )
    can_meet_threshold = meets_share_threshold(
        array_max("rarer.support"), array_min("commoner.support"), min_jaccard
    )
    # Tiles are small but expensive to process, so set the partition count to stop AQE coalescing by size.
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.where(can_meet_threshold).repartition(
        num_partitions, "basket", "row", "column"
    )


def find_overlapping_pairs(
    baskets: DataFrame, supports: DataFrame, min_support: int, min_jaccard: Fraction
) -> DataFrame:
    """Find item pairs (``source``, ``target``) that meet both the ``min_support`` and ``min_jaccard`` thresholds.

    Jaccard similarity is at most the lower item support divided by the higher, so pairs whose ratio is
    below ``min_jaccard`` are pruned before counting.
    """
    tiles = build_pair_tiles(
        baskets, supports.where(col("support") >= min_support), min_jaccard
    )
    pairs = tiles.select("weight", "commoner", inline("rarer").alias("fewer", "source"))
    pairs = pairs.select(
        "weight", "fewer", "source", inline("commoner").alias("more", "target")
    )
    source_support = col("fewer")
    target_support = col("more")
    is_ordered = (source_support < target_support) | (
        (source_support == target_support) & (col("source") < col("target"))
    )
    candidates = pairs.where(
        is_ordered & meets_share_threshold("fewer", "more", min_jaccard)
    )
    pair_supports = candidates.groupBy("source", "target", "fewer", "more").agg(
        F.sum("weight").alias("both")
    )
    union_size = source_support + target_support - col("both")
    meets_thresholds = (col("both") >= min_support) & meets_share_threshold(
        "both", union_size, min_jaccard
    )
    return pair_supports.where(meets_thresholds).select("source", "target")
