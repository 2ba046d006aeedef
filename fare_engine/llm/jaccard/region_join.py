"""Distributed similarity join that recursively partitions regions until each fits in a single task."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fare_engine.llm.frames import Materializer
from fare_engine.llm.jaccard.shingles import BYTES_PER_SHINGLE, ShingleSets
from fare_engine.llm.jaccard.voronoi import (
    NUM_PIVOTS,
    USEFUL_SPLIT_RATIO,
    Region,
    JaccardSpace,
)

SHINGLES_PER_TASK = 500_000
# Fixed per-member overhead in a task, in units of shingles.
_MEMBER_OVERHEAD = 32
_LINK_SCHEMA = pa.schema(
    [("node", pa.int64()), ("partner", pa.int64()), ("similarity", pa.float64())]
)
_REASSIGNMENT_FIELDS = [
    ("region", pa.int64()),
    ("part", pa.int32()),
    ("shingles", pa.binary()),
]
_LINK_AND_REASSIGNMENT_SCHEMA = pa.schema(
    [
        *_LINK_SCHEMA,
        *_REASSIGNMENT_FIELDS,
        ("is_resident", pa.bool_()),
        ("is_in_window", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class RegionJoin:
    """Finds pairs at or above ``similarity``: all of them if ``every_link``, otherwise enough to connect each group.

    Each task holds about ``task_shingles`` shingles per join side (residents and window). A region that exceeds
    this on both sides is split by multiple tasks using the same pivots. If pivots can't split a region further, it
    is joined in tiles, each pairing a resident shard with a window shard, so no region can exhaust a task's memory.
    """

    similarity: Fraction
    every_link: bool = False
    task_shingles: int = SHINGLES_PER_TASK

    def links(self, members: DataFrame, materialize: Materializer) -> DataFrame:
        """Given (region, node, shingles) rows, return the similar pairs in each region: node, partner and similarity."""
        members = materialize(members).withColumns(
            {"is_resident": lit(True), "is_in_window": lit(True)}
        )
        sizes = materialize(
            self._oversized(members, "region").withColumn("has_shrunk", lit(True))
        )
        should_split = col("has_shrunk") & (
            least("residents", "window") > self.task_shingles
        )
        ready_to_join, links = [], []
        while True:
            ready_to_join.append(
                members.join(sizes, "region", "left").where(
                    isnull("window") | (_candidate_pair_count() > 0) & ~should_split
                )
            )
            regions_to_split = sizes.where(should_split)
            if regions_to_split.isEmpty():
                return reduce(
                    DataFrame.unionByName,
                    links,
                    self._joined(reduce(DataFrame.unionByName, ready_to_join)),
                )
            split_result = materialize(
                self._parted(members.join(regions_to_split, "region"))
            )
            links.append(
                split_result.where(col("partner").isNotNull()).select(
                    *_LINK_SCHEMA.names
                )
            )
            reassigned = split_result.where(col("partner").isNull()).withColumnRenamed(
                "region", "parent"
            )
            reassigned = reassigned.withColumn("region", xxhash64("parent", "part"))
            parents = regions_to_split.select(
                col("region").alias("parent"),
                _candidate_pair_count().alias("parent_pairs"),
            )
            subregions = self._oversized(reassigned, "parent", "region").join(
                parents, "parent"
            )
            has_shrunk = _candidate_pair_count() <= USEFUL_SPLIT_RATIO * col(
                "parent_pairs"
            )
            sizes = materialize(
                subregions.withColumn("has_shrunk", has_shrunk).select(*sizes.columns)
            )
            members = reassigned.select(*members.columns)

    def _parted(self, members: DataFrame) -> DataFrame:
        members = members.withColumn(
            "shares", self._shares(greatest("residents", "window"))
        )
        on_smaller_side = when(col("residents") <= col("window"), col("is_resident"))
        pivots = (
            members.where(on_smaller_side.otherwise(col("is_in_window")))
            .groupBy("region", _node_hash_bucket(lit(NUM_PIVOTS)))
            .agg(min_by(struct(*members.columns), "node").alias("pivot"))
            .select(
                "pivot.*",
                explode(sequence(lit(0), col("pivot.shares") - 1)).alias("share"),
            )
        )
        sharded_members = members.withColumns(
            {"share": _node_hash_bucket(col("shares")), "is_pivot": lit(False)}
        )
        shards = sharded_members.unionByName(pivots.withColumn("is_pivot", lit(True)))
        return _apply_per_group(
            shards, "share", self._part_share, _LINK_AND_REASSIGNMENT_SCHEMA
        )

    def _joined(self, members: DataFrame) -> DataFrame:
        num_rows = self._shares(col("residents"))
        num_cols = self._shares(col("window"))
        tile_row = _node_hash_bucket(num_rows)
        tile_col = _node_hash_bucket(num_cols)
        empty_array = array().cast("array<bigint>")
        resident_tiles = when(
            col("is_resident"),
            sequence(tile_row * num_cols, (tile_row + 1) * num_cols - 1),
        ).otherwise(empty_array)
        window_tiles = when(
            col("is_in_window"), sequence(tile_col, num_rows * num_cols - 1, num_cols)
        ).otherwise(empty_array)
        tiled = members.withColumn(
            "tile", explode(array_union(resident_tiles, window_tiles))
        ).select(
            "region",
            "tile",
            "node",
            "shingles",
            (col("is_resident") & (floor(col("tile") / num_cols) == tile_row)).alias(
                "is_resident"
            ),
            (col("is_in_window") & (col("tile") % num_cols == tile_col)).alias(
                "is_in_window"
            ),
        )
        return _apply_per_group(tiled, "tile", self._join_tile, _LINK_SCHEMA)

    def _oversized(self, members: DataFrame, *keys: str) -> DataFrame:
        """Return the resident and window sizes, in shingles, of each region that is too large for one task."""
        weight = length("shingles") / BYTES_PER_SHINGLE + _MEMBER_OVERHEAD
        sizes = members.groupBy(*keys).agg(
            F.sum(weight * col("is_resident").cast("int")).alias("residents"),
            F.sum(weight * col("is_in_window").cast("int")).alias("window"),
        )
        return sizes.where(greatest("residents", "window") > self.task_shingles)

    def _shares(self, num_shingles: Column) -> Column:
        return coalesce(ceil(num_shingles / self.task_shingles), lit(1))

    def _part_share(self, shard: pa.Table) -> pa.Table:
        pivots = shard.filter(shard["is_pivot"]).sort_by("node")
        members = pa.concat_tables(
            [pivots, shard.filter(pc.invert(pc.is_in(shard["node"], pivots["node"])))]
        )
        space, region = self._space(members)
        reassignments = [
            members.select(["region", "node", "shingles"])
            .take(subregion.members)
            .append_column(
                "part", pa.array(np.full(len(subregion.members), index, np.int32))
            )
            .append_column("is_resident", pa.array(subregion.is_resident))
            .append_column("is_in_window", pa.array(subregion.is_in_window))
            for index, subregion in enumerate(
                space.split(region, np.arange(len(pivots)))
            )
        ]
        split_result = pa.concat_tables(
            [_build_link_table(space, members), *reassignments],
            promote_options="default",
        )
        return split_result.select(_LINK_AND_REASSIGNMENT_SCHEMA.names).cast(
            _LINK_AND_REASSIGNMENT_SCHEMA
        )

    def _join_tile(self, tile: pa.Table) -> pa.Table:
        members = tile.sort_by("node")
        space, region = self._space(members)
        space.join(region)
        return _build_link_table(space, members)

    def _space(self, members: pa.Table) -> tuple[JaccardSpace, Region]:
        region = Region(
            np.arange(len(members)),
            members["is_resident"].to_numpy(),
            members["is_in_window"].to_numpy(),
        )
        return (
            JaccardSpace(
                ShingleSets.from_arrow(members["shingles"]),
                self.similarity,
                self.every_link,
            ),
            region,
        )


def _apply_per_group(
    members: DataFrame,
    subgroup_column: str,
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each (region, ``subgroup_column``) group.

    The concatenated key forces a shuffle. Grouping by the two columns would reuse an earlier join's partitioning
    by region, leaving all of a region's groups in one partition.
    """
    grouped = members.withColumn(
        "task", concat_ws("/", "region", subgroup_column)
    ).groupBy("task")
    return grouped.applyInArrow(lambda table: func(table), from_arrow_schema(schema))


def _candidate_pair_count() -> Column:
    return col("residents") * col("window")


def _node_hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("node"), num_buckets)


def _build_link_table(space: JaccardSpace, members: pa.Table) -> pa.Table:
    nodes = members["node"].to_numpy()
    pivots, partners, similarities = space.links()
    return pa.table([nodes[pivots], nodes[partners], similarities], schema=_LINK_SCHEMA)
