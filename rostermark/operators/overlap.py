"""Exact matching of seekers to partners in the same group by set overlap (the number of shared items).

Input rows have ``group``, a unique string ``id``, ``seeker`` and ``items``, a set of strings. Output rows
have the seeker's ``id``, a ``partner_id`` and their overlap, ``shared``.

A group's seekers and partners are each hash-partitioned into blocks of about ``block_items``. A task processes
one *tile*, a seeker block by a partner block, and emits only the pairs it selects, so candidate pairs are never
materialised and task size does not grow with group size. The block size does not affect the results.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    first,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from rostermark.functions.numbers import coalesce_zero
from rostermark.operators import overlap_kernels
from rostermark.operators.joins import join_summary, union_by_name
from rostermark.operators.overlap_kernels import find_closest_in_tile, match_in_tile
from rostermark.operators.ranking import top_per_group
from rostermark.sources.scratch import materialise_to_scratch

# Serialise the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(overlap_kernels)

BLOCK_ITEMS = 200_000
# Stable matching uses partner bitmaps instead of a pairwise matrix, so larger blocks fit in memory.
PAIRING_BLOCK_ITEMS = 10_000_000

# Fixed overhead added to each member's item count, which also limits the number of members per block.
_MEMBER_WEIGHT = 100
_TARGET_COHORT_SIZE = 50_000
_HASH_RANGE = 2**31
# Sentinel that exceeds the maximum array length.
_UNBOUNDED_COUNT = 2**31
_TILE_KEYS = ["group", "row", "column"]
_PAIR_COLUMNS = ["id", "partner_id", "shared"]
_PAIR_SCHEMA = "id string, partner_id string, shared int"


def find_closest_partners(
    members: DataFrame, count: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return each seeker's top ``count`` partners with their ``rank``, by overlap descending and then id.

    Seekers are deduplicated by item set, and only the first ``count`` partners per item set need comparing.
    """
    members = _materialise_members(members)
    dedup_keys = ["group", "items"]
    distinct_seekers = (
        members.where("seeker")
        .groupBy(*dedup_keys, "seeker")
        .agg(F.min("id").alias("id"))
    )
    partners = top_per_group(
        members.where(~col("seeker")), dedup_keys, count, "id"
    ).drop("rank")
    deduplicated = materialise_to_scratch(
        union_by_name([distinct_seekers, partners]), "distinct-members"
    )
    candidates = _group_members_by_tile(deduplicated, block_items).applyInArrow(
        lambda tile: find_closest_in_tile(tile, count), _PAIR_SCHEMA
    )
    top_matches = (
        top_per_group(candidates, ["id"], count, desc("shared"), "partner_id")
        .join(deduplicated, "id")
        .drop("id")
    )
    return join_summary(
        members.where("seeker"), top_matches, dedup_keys, "inner"
    ).select(*_PAIR_COLUMNS, "rank")


def find_stable_matching(
    members: DataFrame, block_items: int = PAIRING_BLOCK_ITEMS
) -> DataFrame:
    """Return one-to-one pairs such that no seeker and partner overlap more with each other than with their matches.

    Members with identical item sets are compared once, as a *cohort*. Candidate pairs are ranked by overlap and
    then by the hashes (``lot``) of the seeker and partner cohorts. The result equals a greedy matching in that
    order. Each tile matches greedily for as long as no other tile in its row or column could contain a
    higher-ranked pair, so a single-tile group completes in one pass.
    """
    assignments = _assign_cohorts(_materialise_members(members))
    cohorts = assignments.where(col("place") == 1).select(
        "group", "id", "seeker", "items", "free"
    )
    cohorts = cohorts.withColumn("lot", pmod(xxhash64("id"), lit(_HASH_RANGE)))
    grid_sizes = materialise_to_scratch(
        _compute_grid_sizes(cohorts, block_items), "grids"
    )
    num_blocks = when(col("seeker"), col("rows")).otherwise(col("columns"))
    unmatched = cohorts.join(grid_sizes, "group").select(
        *cohorts.columns, floor(col("lot") * num_blocks / _HASH_RANGE).alias("block")
    )
    tiles = grid_sizes.withColumn("row", explode(_index_range("rows"))).withColumn(
        "column", explode(_index_range("columns"))
    )
    tiles = _add_overlap_threshold(
        tiles.select(*_TILE_KEYS, lit(_UNBOUNDED_COUNT).alias("most"))
    )
    matches_by_pass = []
    schema = f"{tiles.select(*_TILE_KEYS).schema.toDDL()}, {_PAIR_SCHEMA}, count int, place int, partner_place int"
    # Every tile runs in the first pass, even if only to compute its maximum overlap.
    is_ready = (col("least") <= col("most")) | (col("most") == _UNBOUNDED_COUNT)
    while True:
        tile_results = _group_cohorts_by_tile(
            unmatched, tiles.where(is_ready)
        ).applyInArrow(lambda tile: match_in_tile(tile), schema)
        tile_results = materialise_to_scratch(tile_results, "pairs")
        matches_by_pass.append(tile_results.where(col("count") > 0))
        unfinished_tiles = tile_results.where(col("count") == 0).select(
            *_TILE_KEYS, col("shared").alias("most")
        )
        tiles = _add_overlap_threshold(
            union_by_name([tiles.where(~is_ready), unfinished_tiles])
        )
        if tiles.isEmpty():
            return _expand_to_member_pairs(union_by_name(matches_by_pass), assignments)
        unmatched = materialise_to_scratch(
            _get_unmatched_cohorts(
                unmatched.join(tiles, "group", "left_semi"), matches_by_pass[-1]
            ),
            "cohorts",
        )


def _assign_cohorts(members: DataFrame) -> DataFrame:
    """Assign each member a ``cohort`` and a row number (``place``) within it.

    The first member supplies the cohort id, and its row carries the item set and the cohort size (``free``).
    Very common item sets are salted into several cohorts so that no single task numbers all their members.
    """
    cohort_keys = ["group", "seeker", "items"]
    members = members.withColumn("digest", xxhash64(*cohort_keys))
    hot_keys = materialise_to_scratch(
        members.groupBy("digest").count().where(col("count") > _TARGET_COHORT_SIZE),
        "common-sets",
    )
    salt = pmod(xxhash64("id"), ceil(col("count") / _TARGET_COHORT_SIZE))
    cohort_window = Window.partitionBy("digest", "part", *cohort_keys).orderBy("id")
    full_window = cohort_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = (
        members.join(hot_keys, "digest", "left")
        .withColumn("part", salt)
        .withColumns(
            {
                "place": row_number().over(cohort_window),
                "cohort": first("id").over(full_window),
                "free": F.count("*").over(full_window),
            }
        )
    )
    cohort_columns = (
        when(col("place") == 1, col(name)).alias(name)
        for name in ("group", "items", "free")
    )
    return materialise_to_scratch(
        numbered.select("id", "seeker", "cohort", "place", *cohort_columns), "places"
    )


def _add_overlap_threshold(tiles: DataFrame) -> DataFrame:
    """Add ``least``, the overlap a pair needs to outrank all pairs in other tiles of the same row or column.

    ``most`` is an upper bound on a tile's overlap. Blocks are ordered by ``lot``, so ties go to the earlier tile.
    """
    lower_bounds = [lit(1)]
    for partition_key, order_key in (("row", "column"), ("column", "row")):
        preceding_tiles = Window.partitionBy("group", partition_key).rowsBetween(
            Window.unboundedPreceding, -1
        )
        lower_bounds += [
            F.max("most").over(preceding_tiles.orderBy(order_key)) + 1,
            F.max("most").over(preceding_tiles.orderBy(desc(order_key))),
        ]
    return materialise_to_scratch(
        tiles.withColumn("least", greatest(*lower_bounds)), "tiles"
    )


def _group_cohorts_by_tile(cohorts: DataFrame, tiles: DataFrame) -> GroupedData:
    tile_blocks = tiles.withColumn("seeker", explode(lit([True, False])))
    tile_blocks = tile_blocks.withColumn(
        "block", when(col("seeker"), col("row")).otherwise(col("column"))
    )
    return (
        cohorts.join(tile_blocks, ["group", "seeker", "block"])
        .drop("block", "most")
        .groupBy(*_TILE_KEYS)
    )


def _get_unmatched_cohorts(cohorts: DataFrame, matches: DataFrame) -> DataFrame:
    matched_counts = matches.select(
        explode(array("id", "partner_id")).alias("id"), "count"
    )
    joined = cohorts.join(
        matched_counts.groupBy("id").agg(F.sum("count").alias("taken")), "id", "left"
    )
    return (
        joined.withColumn("free", col("free") - coalesce_zero("taken"))
        .where(col("free") > 0)
        .drop("taken")
    )


def _expand_to_member_pairs(matches: DataFrame, assignments: DataFrame) -> DataFrame:
    pairs = matches.withColumn("step", explode(_index_range("count")))
    pairs = pairs.withColumns(
        {name: col(name) - col("step") for name in ("place", "partner_place")}
    )
    pairs = pairs.withColumnsRenamed({"id": "cohort", "partner_id": "partner_cohort"})
    columns = ["id", "cohort", "place"]
    seekers = assignments.where("seeker").select(*columns)
    partners = assignments.where(~col("seeker")).select(
        *(col(name).alias(f"partner_{name}") for name in columns)
    )
    return (
        pairs.join(seekers, seekers.columns[1:])
        .join(partners, partners.columns[1:])
        .select(*_PAIR_COLUMNS)
    )


def _materialise_members(members: DataFrame) -> DataFrame:
    sorted_sets = members.select(
        "group", "id", "seeker", sort_array("items").alias("items")
    )
    return materialise_to_scratch(sorted_sets, "members").where(size("items") > 0)


def _index_range(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _compute_grid_sizes(members: DataFrame, block_items: int) -> DataFrame:
    """Return the number of tile ``rows`` and ``columns`` for each group with both seekers and partners."""

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, size("items") + _MEMBER_WEIGHT)) / block_items
        )

    is_seeker = col("seeker")
    return (
        members.groupBy("group")
        .agg(
            count_blocks(is_seeker).alias("rows"),
            count_blocks(~is_seeker).alias("columns"),
        )
        .dropna()
    )


def _group_members_by_tile(members: DataFrame, block_items: int) -> GroupedData:
    """Replicate members to their block's tiles and group by tile, dropping groups that lack seekers or partners."""

    def explode_tile_indices(condition: Column, count_column: str) -> Column:
        return explode(
            when(condition, array(pmod(xxhash64("id"), count_column))).otherwise(
                _index_range(count_column)
            )
        )

    is_seeker = col("seeker")
    tiled = join_summary(
        members, _compute_grid_sizes(members, block_items), ["group"], "inner"
    )
    tiled = tiled.withColumn("row", explode_tile_indices(is_seeker, "rows")).withColumn(
        "column", explode_tile_indices(~is_seeker, "columns")
    )
    return tiled.drop("rows", "columns").groupBy(*_TILE_KEYS)
