"""Partition a group's pairwise comparisons into tiles that each fit in one task, regardless of group size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.operators.merging import join_summary

TILE_KEY = ("group", "tile")


def assign_tiles(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Replicate ``members`` (``group``, ``id``, ``probe``) into tiles so each probe-member pair occurs exactly once.

    A tile pairs a block of probes, flagged ``left``, with a block of members, flagged ``right``. ``block_fraction``
    is the fraction of a block that a member occupies. Groups with a single member or no probe are dropped.
    """
    grid_shapes = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("probe"), block_fraction))).alias("height"),
        F.ceil(F.sum(block_fraction)).alias("width"),
        F.count("*").alias("members"),
    )
    with_shape = join_summary(
        members,
        grid_shapes.filter((F.col("height") > 0) & (F.col("members") > 1)),
        ["group"],
    )
    return assign_tiles_by_shape(with_shape.drop("members"))


def assign_tiles_by_shape(members: DataFrame) -> DataFrame:
    """Like `assign_tiles`, given each group's block counts as columns: ``height`` for probes, ``width`` for members."""
    height = F.col("height")
    width = F.col("width")
    tile = F.col("tile")
    row = F.pmod(F.xxhash64("id"), height)
    column = F.pmod(F.xxhash64("id"), width)
    col_tiles = F.sequence(column, height * width - 1, width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    replicated = members.withColumn(
        "tile",
        F.explode(
            F.when(F.col("probe"), F.array_union(col_tiles, row_tiles)).otherwise(
                col_tiles
            )
        ),
    )
    side_flags = {
        "left": F.col("probe") & (tile - tile % width == row * width),
        "right": tile % width == column,
    }
    return replicated.withColumns(side_flags).drop("height", "width", "probe")


def get_side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's left rows and right rows."""
    return np.flatnonzero(tile["left"].to_numpy()), np.flatnonzero(
        tile["right"].to_numpy()
    )
