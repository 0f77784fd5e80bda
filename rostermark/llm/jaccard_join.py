"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

1. Each distinct shingle set is a *point*. Sets with too many unique shingles to match any other are pruned.
2. Central points become pivots, and each point is assigned to the Voronoi region of its nearest pivot.
3. A point is replicated to another region if the triangle inequality cannot rule out a match there.
4. Each region is joined with its replicas, recursively partitioning by new pivots (:mod:`rostermark.llm.voronoi`).

Nearly all documents are at distance one from each other, so a fixed number of pivots would replicate every point
to every region. Instead, there is one pivot per cluster, and prefix filtering limits the distances computed:
two matching sets always share one of their rarest shingles (Chaudhuri, Ganti and Kaushik, 2006).

Text is split into words on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle width
yields one shingle; a null or blank text yields none and matches nothing. Shingles are compared by 64-bit hash.
Rows with duplicate or null ids are processed like any others. Extra columns are ignored, and empty input produces
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rostermark.llm import voronoi
from rostermark.llm.arrays import RaggedArray
from rostermark.llm.census import (
    DOCUMENT_KEY,
    Corpus,
    is_singleton,
    profile_key_frequencies,
)
from rostermark.llm.runtime import ScratchTable, map_batches, make_unique_column_name
from rostermark.llm.words import shingle_sets
from rostermark.operators.graphs import connected_components
from rostermark.operators.joins import join_summary

TILE_SHINGLES = 1_000_000

_BYTES_PER_WORD = 6
# Per-point overhead counted toward the tile size, which caps each side of a tile at a few thousand points.
_POINT_WEIGHT = 256
_PROFILE_SCHEMA = "doc_id long, doc long, tag long, n_shingles long, digest binary, shingles array<long>"


def _profiles(
    width: int, threshold: Fraction, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's size, plus its digest and shared shingles if it could match another set."""
    sets = shingle_sets(batch["text"], width)
    shared = sets.keep(~is_singleton(sets, batch["lone"]))
    can_match = (sets.lengths > 0) & (
        shared.lengths * threshold.denominator >= sets.lengths * threshold.numerator
    )
    digests = [
        hashlib.sha256(sets[row]).digest()[:16] if eligible else None
        for row, eligible in enumerate(can_match)
    ]
    shared = shared.keep(np.repeat(can_match, shared.lengths))
    yield pa.record_batch(
        {name: batch[name].cast(pa.int64()) for name in ("doc_id", *DOCUMENT_KEY)}
        | {"n_shingles": sets.lengths, "digest": pa.array(digests, pa.binary())}
        | {
            "shingles": RaggedArray(
                shared.values.view(np.int64), shared.bounds
            ).to_lists()
        }
    )


def _join_tile(threshold: Fraction, all_links: bool, tile: pa.Table) -> pa.Table:
    """Return a tile's probe-target matches if ``all_links``, otherwise just enough edges to preserve connectivity."""
    shingles = RaggedArray.of_lists(tile["shingles"].combine_chunks())
    encoded = RaggedArray(
        pa.array(shingles.values).dictionary_encode().indices.to_numpy(),
        shingles.bounds,
    )
    points, is_probe, is_replica = (
        tile[name].to_numpy() for name in ("point", "is_probe", "visits")
    )
    sets = voronoi.SetCollection(encoded, tile["size"].to_numpy())
    matches = voronoi.links(
        sets, np.flatnonzero(is_probe), np.flatnonzero(~is_probe), threshold
    )
    if all_links:
        left, right = np.concatenate(
            [np.empty((2, 0), np.int64), *map(np.stack, matches)], axis=1
        )
        edge_mask = is_replica[left] | (points[left] < points[right])
    else:
        left = np.arange(len(points))
        right = voronoi.find_component_roots(len(points), matches)
        edge_mask = points[left] != points[right]
    return pa.table(
        {"source": points[left[edge_mask]], "target": points[right[edge_mask]]}
    )


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Each task holds at most roughly ``tile_shingles`` shingles from either side of a region's join.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_shingles: int = TILE_SHINGLES,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator()
        self._tile_shingles = tile_shingles
        self._corpus = Corpus.of(documents)
        expected_shingles = self._corpus.n_bytes // _BYTES_PER_WORD
        texts, _ = profile_key_frequencies(
            self._corpus, partial(shingle_sets, width=width), expected_shingles
        )
        profiles = map_batches(
            texts, partial(_profiles, width, self._threshold), _PROFILE_SCHEMA
        )
        self._profiles = ScratchTable(
            profiles.withColumn("row", monotonically_increasing_id()), "shingle-sets"
        ).rows
        self._points = self._ordered_points()
        self._members = self._voronoi_regions()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

        Exact duplicates collapse to one point, and near duplicates that match their pivot are never compared with
        each other, so even a very large group of either takes linear work.
        """
        singletons = self._profiles.where(col("digest").isNull()).withColumn(
            "component_id", col("doc_id")
        )
        columns = ["doc_id", "n_shingles", "component_id"]
        return singletons.select(columns).unionByName(self._grouped().select(columns))

    def representatives(self) -> DataFrame:
        """Deduplicate to the minimum-id row of each component, keeping all columns. Also drops repeated rows."""
        documents = self._corpus.documents
        key_cols = [make_unique_column_name(documents, name) for name in DOCUMENT_KEY]
        duplicates = (
            self._grouped()
            .where(struct(*DOCUMENT_KEY) != col("first"))
            .select(DOCUMENT_KEY)
            .toDF(*key_cols)
        )
        keyed_df = documents.withColumns(dict(zip(key_cols, self._corpus.key)))
        deduped_df = keyed_df.join(duplicates, key_cols, "left_anti")
        return (
            deduped_df.dropDuplicates(key_cols)
            if self._corpus.ids_repeat
            else deduped_df
        ).drop(*key_cols)

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id`` (the minimum id with the same non-empty shingle set)."""
        class_ids = self._classes().select("digest", "class_id")
        singletons = self._profiles.where(col("digest").isNull()).select(
            "doc_id", col("doc_id").alias("class_id")
        )
        return singletons.unionByName(
            join_summary(self._profiles, class_ids, ["digest"], "inner").select(
                singletons.columns
            )
        )

    def links(self) -> DataFrame:
        """Return each matching pair of :meth:`classes` once, as ``left_id``, ``right_id`` and ``similarity``."""
        matches = self._measured(
            self._join_regions(all_links=True).toDF("point", "pivot")
        )
        for endpoint in ("point", "pivot"):
            ids = (
                self._classes()
                .select("point", "class_id")
                .toDF(endpoint, f"{endpoint}_id")
            )
            matches = join_summary(matches, ids, [endpoint], "inner")
        ids = sort_array(array("point_id", "pivot_id"))
        return matches.select(ids[0], ids[1], 1 - col("distance")).toDF(
            "left_id", "right_id", "similarity"
        )

    def _classes(self) -> DataFrame:
        candidates = self._profiles.where(col("digest").isNotNull())
        return candidates.groupBy("digest").agg(
            F.min("row").alias("point"),
            F.min("doc_id").alias("class_id"),
            F.min(struct(*DOCUMENT_KEY)).alias("first"),
            first("n_shingles").alias("size"),
            first("shingles").alias("shingles"),
        )

    def _ordered_points(self) -> DataFrame:
        """Return the candidate points with their shared shingles, rarest first, and the ``prefix`` to filter on."""
        distinct_sets = ScratchTable(
            self._classes().select("point", "size", "shingles"), "distinct-sets"
        )
        exploded_df = distinct_sets.rows.select(
            "point", "size", explode("shingles").alias("shingle")
        )
        counts = ScratchTable(
            exploded_df.groupBy("shingle").count().where(col("count") > 1),
            "shingle-counts",
        )
        shared_shingles = exploded_df.join(counts.rows, "shingle").repartition("point")
        points = shared_shingles.groupBy("point", "size").agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shingles"
            ),
            avg("count").alias("centrality"),
        )
        threshold = self._threshold
        min_overlap = expr(
            f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
        )
        prefix = F.slice(
            "shingles", 1, (size("shingles") - min_overlap + 1).cast("int")
        )
        points = ScratchTable(
            points.where(size("shingles") >= min_overlap).withColumn("prefix", prefix),
            "points",
        )
        distinct_sets.discard()
        counts.discard()
        return points.rows

    def _measured(self, pairs: DataFrame) -> DataFrame:
        """Add the Jaccard ``distance`` between ``point`` and ``pivot``, and a ``linked`` flag for matching pairs."""
        sets = self._points.select("point", "size", "shingles")
        joined_df = pairs.where(col("point") != col("pivot")).join(sets, "point")
        joined_df = joined_df.join(
            sets.toDF("pivot", "pivot_size", "pivot_shingles"), "pivot"
        )
        joined_df = joined_df.withColumn(
            "common", size(array_intersect("shingles", "pivot_shingles")).cast("long")
        )
        overlap = col("common")
        union_size = col("size") + col("pivot_size") - col("common")
        is_match = (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
        scored_pairs = joined_df.select(
            *pairs.columns,
            (1 - overlap / union_size).alias("distance"),
            is_match.alias("linked"),
        )
        self_pairs = pairs.where(col("point") == col("pivot"))
        return scored_pairs.unionByName(
            self_pairs.withColumns({"distance": lit(0.0), "linked": lit(True)})
        )

    def _voronoi_regions(self) -> DataFrame:
        """Assign each point to the nearest ``pivot`` among its neighbours.

        For each shingle in a point's prefix, the most central point whose prefix contains that shingle is a
        neighbour. Each point's most central neighbour becomes a pivot.
        """
        prefixes = self._points.select(
            "point", "centrality", explode("prefix").alias("shingle")
        )
        rank_key = struct(
            "centrality", xxhash64("point").alias("lot"), col("point").alias("pivot")
        )
        top_points = prefixes.groupBy("shingle").agg(F.max(rank_key).alias("leader"))
        neighbours = (
            join_summary(prefixes, top_points, ["shingle"], "inner")
            .select("point", "leader")
            .distinct()
        )
        neighbours = ScratchTable(neighbours, "neighbours").rows
        pivots = (
            neighbours.groupBy("point")
            .agg(F.max("leader")["pivot"].alias("pivot"))
            .select("pivot")
            .distinct()
        )
        candidates = self._measured(
            join_summary(
                neighbours.select("point", "leader.pivot"), pivots, ["pivot"], "inner"
            )
        )
        nearest = candidates.groupBy("point").agg(
            F.min(struct("distance", "pivot", "linked")).alias("nearest")
        )
        return ScratchTable(nearest.select("point", "nearest.*"), "regions").rows

    def _visitors(self) -> DataFrame:
        """Return the points to replicate to other regions. Replication is only from a smaller to a larger region."""
        regions = self._members.groupBy("pivot").agg(
            count("*").alias("members"), F.max("distance").alias("radius")
        )
        assigned = self._points.join(self._members, "point")
        prefixes = ScratchTable(
            assigned.select("point", "pivot", explode("prefix").alias("shingle")),
            "prefixes",
        ).rows
        shingle_regions = join_summary(
            prefixes.select("shingle", "pivot").distinct(), regions, ["pivot"], "inner"
        )
        shingle_regions = shingle_regions.select(
            "shingle", struct("members", "pivot").alias("host"), "radius"
        )
        source_regions = shingle_regions.select("shingle", col("host").alias("home"))
        region_pairs = source_regions.join(shingle_regions, "shingle").where(
            col("home") < col("host")
        )
        region_pairs = region_pairs.select(
            "shingle", "home.pivot", col("host.pivot").alias("host"), "radius"
        )
        candidates = join_summary(prefixes, region_pairs, ["shingle", "pivot"], "inner")
        candidates = ScratchTable(
            candidates.select("point", col("host").alias("pivot"), "radius").distinct(),
            "borders",
        ).rows
        return self._measured(candidates).where(
            col("distance")
            <= col("radius") + voronoi.compute_search_radius(self._threshold)
        )

    def _join_regions(self, all_links: bool) -> DataFrame:
        """Join each region's probes to its members (the targets) and return the edges. Large regions are tiled."""

        def with_role(df: DataFrame, is_probe: bool, is_replica: bool) -> DataFrame:
            return df.select(
                "point",
                "pivot",
                lit(is_probe).alias("is_probe"),
                lit(is_replica).alias("visits"),
            )

        def count_blocks(on_side: Column) -> Column:
            return ceil(
                F.sum(when(on_side, col("size") + _POINT_WEIGHT)) / self._tile_shingles
            )

        def assign_blocks(on_side: Column, count_col: str) -> Column:
            hashed_block = array(pmod(xxhash64("point"), count_col))
            all_blocks = sequence(lit(0), col(count_col) - 1)
            return explode(when(on_side, hashed_block).otherwise(all_blocks))

        local_probes = (
            self._members if all_links else self._members.where(~col("linked"))
        )
        roles = with_role(self._members, False, False).union(
            with_role(local_probes, True, False)
        )
        roles = roles.union(with_role(self._visitors(), True, True)).join(
            self._points.select("point", "size"), "point"
        )
        roles = ScratchTable(roles, "roles").rows
        is_probe = col("is_probe")
        grids = roles.groupBy("pivot").agg(
            count_blocks(is_probe).alias("rows"),
            count_blocks(~is_probe).alias("columns"),
        )
        assigned = join_summary(roles, grids.where(col("rows") > 0), ["pivot"], "inner")
        assigned = assigned.join(self._points.select("point", "shingles"), "point")
        assigned = assigned.withColumn(
            "row", assign_blocks(is_probe, "rows")
        ).withColumn("column", assign_blocks(~is_probe, "columns"))
        tiles = assigned.groupBy("pivot", "row", "column")
        join_fn = partial(_join_tile, self._threshold, all_links)
        return tiles.applyInArrow(
            lambda tile: join_fn(tile), "source long, target long"
        )

    def _grouped(self) -> DataFrame:
        """Return the candidate profiles, labelled with their component's minimum id and minimum key (``first``)."""
        pivot_edges = (
            self._members.where("linked")
            .select("point", "pivot")
            .toDF("source", "target")
        )
        components = connected_components(
            pivot_edges.union(self._join_regions(all_links=False))
        )
        classes = self._classes().drop("size", "shingles")
        classes = classes.join(
            components.select(col("node").alias("point"), "component"), "point", "left"
        )
        classes = ScratchTable(
            classes.withColumn("component", coalesce("component", "point")), "classes"
        ).rows
        representatives = classes.groupBy("component").agg(
            F.min("class_id").alias("component_id"), F.min("first").alias("first")
        )
        labels = join_summary(
            classes.select("digest", "component"),
            representatives,
            ["component"],
            "inner",
        )
        return join_summary(self._profiles, labels, ["digest"], "inner")
