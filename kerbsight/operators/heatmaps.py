"""Traffic heatmaps: daily grids of ground positions, and hotspots in each camera's view."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import lookup, checkpoint_rows
from kerbsight.functions import times
from kerbsight.imaging.regions import least_connected
from kerbsight.operators.detections import BOX_ORDER, box_bottom_centre
from kerbsight.operators.graphs import connected_components
from kerbsight.operators.groups import is_skewed
from kerbsight.operators.ordered import with_balanced_row_number, with_row_number
from kerbsight.operators.reports import DAY_KEY


def _axis_extent(axis: str) -> Column:
    """Aggregate an axis into a struct of its minimum (``least``), ``margin`` and ``span``.

    If all values are equal, the range is padded by a margin of half a metre on each side.
    """
    min_value = F.min(f"world_{axis}")
    max_value = F.max(f"world_{axis}")
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    span = max_value - min_value + margin * 2
    return F.struct(
        min_value.alias("least"), margin.alias("margin"), span.alias("span")
    ).alias(axis)


def _bin_expressions(axis: str, bins: int) -> list[str]:
    """Return SQL expressions for a point's bin index and bin centre. Requires the :func:`_axis_extent` column."""
    normalized = f"(world_{axis} - {axis}.least + {axis}.margin) / {axis}.span"
    return [
        f"least(int({normalized} * {bins}), {bins - 1}) AS bin_{axis}",
        f"{axis}.least - {axis}.margin + (bin_{axis} + 0.5D) * {axis}.span / {bins} AS centre_{axis}",
    ]


def position_heatmap(points: DataFrame, bins: int = 50) -> DataFrame:
    """Bin ground positions into a grid spanning their extent per day and camera, and return the non-empty cells.

    The input is scanned twice, for the extents and for the counts, and only partial aggregates are shuffled.
    """
    dated_points = points.filter("world_x IS NOT NULL").withColumn(
        "date", times.utc_date("timestamp")
    )
    extents = dated_points.groupBy(*DAY_KEY).agg(_axis_extent("x"), _axis_extent("y"))
    return (
        dated_points.join(lookup(extents), DAY_KEY)
        .selectExpr(
            *DAY_KEY, *_bin_expressions("x", bins), *_bin_expressions("y", bins)
        )
        .groupBy(*DAY_KEY, "bin_x", "bin_y")
        .agg(
            F.count("*").alias("points"),
            F.min("centre_x").alias("centre_x"),
            F.min("centre_y").alias("centre_y"),
        )
    )


def downsample_positions(points: DataFrame, threshold: int = 3000) -> DataFrame:
    """Rank points by time per camera and day, keeping every second one in groups larger than ``threshold``."""
    dated_points = points.withColumn("date", times.utc_date("timestamp"))
    large_groups = (
        dated_points.groupBy(*DAY_KEY)
        .count()
        .filter(F.col("count") > threshold)
        .selectExpr(*DAY_KEY, "true AS busy")
    )
    if is_skewed(points, "camera_id", "batch_group"):
        ranked = with_balanced_row_number(
            dated_points, DAY_KEY, BOX_ORDER, "point_rank"
        )
    else:
        ranked = with_row_number(
            dated_points, DAY_KEY, BOX_ORDER, F.col("batch_group"), "point_rank"
        )
    return (
        ranked.join(lookup(large_groups), DAY_KEY, "left")
        .filter("busy IS NULL OR point_rank % 2 = 1")
        .drop("busy")
    )


def _find_hot_cells(boxes: DataFrame, cell_px: int, factor: float) -> DataFrame:
    u, v = box_bottom_centre()
    cells = boxes.groupBy(
        "camera_id", F.floor(u / cell_px).alias("x"), F.floor(v / cell_px).alias("y")
    ).agg(F.count("*").alias("boxes"))
    camera_totals = cells.groupBy("camera_id").agg(
        F.count("*").alias("used_cells"), F.sum("boxes").alias("camera_boxes")
    )
    return cells.join(camera_totals, "camera_id").filter(
        F.expr("boxes * used_cells") >= F.col("camera_boxes") * factor
    )


def _label_tile_components(cells: pa.Table) -> pa.Table:
    """Label each cell of a tile with the first cell, in row-major order, of its connected component in that tile."""
    cells = cells.sort_by([("y", "ascending"), ("x", "ascending")])
    x = cells["x"].to_numpy()
    y = cells["y"].to_numpy()
    stride = np.ptp(x) + 2
    offsets = (y - y.min()) * stride + (x - x.min())
    neighbour_offsets = offsets[:, None] + [1, stride - 1, stride, stride + 1]
    candidate_idx = np.searchsorted(offsets, neighbour_offsets).clip(
        max=len(offsets) - 1
    )
    cell_idx, direction = np.nonzero(offsets[candidate_idx] == neighbour_offsets)
    root_idx = least_connected(
        len(offsets), cell_idx, candidate_idx[cell_idx, direction]
    )
    return cells.append_column("first_x", pa.array(x[root_idx])).append_column(
        "first_y", pa.array(y[root_idx])
    )


def find_hotspots(
    boxes: DataFrame, cell_px: int = 20, factor: float = 2.0, tile_bits: int = 8
) -> DataFrame:
    """Find connected regions of cells with at least ``factor`` times the mean count of their camera's non-empty cells.

    Components are first labelled within square tiles of bounded size; a single tile covers a whole frame. Each tile
    also gets a copy of the last row and column of the preceding tiles, and this overlap is used to merge components
    that cross tile boundaries.
    """
    hot_cells = _find_hot_cells(boxes, cell_px, factor).drop("used_cells")
    for axis in "xy":
        tile_index = f"shiftright({axis}, {tile_bits})"
        mask = (1 << tile_bits) - 1
        tiles = f"sequence({tile_index}, {tile_index} + int({axis} & {mask} = {mask}))"
        hot_cells = hot_cells.selectExpr(
            "*", f"posexplode({tiles}) AS (copy_{axis}, tile_{axis})"
        )
    cells = checkpoint_rows(
        hot_cells.groupBy("camera_id", "tile_x", "tile_y")
        .applyInArrow(
            _label_tile_components,
            f"{hot_cells.schema.toNullable().toDDL()}, first_x bigint, first_y bigint",
        )
        .selectExpr(
            "struct(camera_id, y, x) AS cell",
            "struct(camera_id, first_y AS y, first_x AS x) AS node",
            "copy_x + copy_y > 0 AS is_copy",
            "boxes",
            "camera_boxes",
        )
    )
    original_cells = cells.filter("NOT is_copy")
    edges = original_cells.join(
        cells.filter("is_copy").selectExpr("cell", "node AS other"), "cell"
    ).select("node", "other")
    return (
        original_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("first"))
        .agg(
            F.count("*").alias("cells"),
            F.sum("boxes").alias("boxes"),
            F.max("boxes").alias("peak_boxes"),
            (F.sum("boxes") / F.max("camera_boxes")).alias("box_share"),
        )
        .selectExpr(
            "first.camera_id",
            "first.x AS cell_x",
            "first.y AS cell_y",
            "* EXCEPT (first)",
        )
    )
