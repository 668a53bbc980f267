"""Area calculations for polygons that may be concave, overlapping or self-intersecting, using the even-odd rule.

A polygon is a list of [x, y] vertices, implicitly closed from the last vertex back to the first.
"""

import numpy as np


def _polygon_edges(polygon: list) -> np.ndarray:
    """Return one row of xa, ya, xb, yb per edge."""
    return np.array(
        [[*a, *b] for a, b in zip(polygon, polygon[1:] + polygon[:1])], float
    ).reshape(-1, 4)


def count_covered_pixels(polygons: list[list], width: int, height: int) -> int:
    """Count the pixel grid points on or inside any polygon, after truncating vertex coordinates to integers."""
    y = np.arange(height)[:, None]
    spans = [np.empty((3, 0))]
    for polygon in polygons:
        xa, ya, xb, yb = np.trunc(_polygon_edges(polygon)).T
        row, edge_idx = np.nonzero((ya <= y) != (yb <= y))
        x = (
            xa[edge_idx]
            + (row - ya[edge_idx]) * (xb - xa)[edge_idx] / (yb - ya)[edge_idx]
        )
        x = x[np.lexsort((x, row))]
        # Pairs of scanline crossings form the interior spans. They miss only some vertices and the horizontal
        # edges, which are added as separate spans.
        flat_end_x = np.where(ya == yb, xb, xa)
        spans += [
            [row[::2], np.ceil(x[::2]), np.floor(x[1::2])],
            [ya, np.fmin(xa, flat_end_x), np.fmax(xa, flat_end_x)],
        ]
    row, x_min, x_max = np.hstack(spans)
    starts, stops = (
        (row * width + bound.clip(0, width)).clip(0, width * height)
        for bound in (x_min, x_max + 1)
    )
    starts, stops = np.sort(starts), np.sort(stops)
    return int((stops - np.maximum(starts, np.append(0, stops[:-1]))).sum())


def _find_intersections(
    left: np.ndarray, right: np.ndarray, intercept: np.ndarray, slope: np.ndarray
) -> np.ndarray:
    """Return the x coordinates of all pairwise intersections of the segments y = intercept + slope * x."""
    a, b = np.nonzero(
        (slope[:, None] > slope) & (left[:, None] < right) & (left < right[:, None])
    )
    x = (intercept[b] - intercept[a]) / (slope[a] - slope[b])
    return x[(x > np.maximum(left[a], left[b])) & (x < np.minimum(right[a], right[b]))]


def union_boundary(polygons: list[list]) -> np.ndarray:
    """Return the boundary of the polygons' union as directed segments, one row of xa, ya, xb, yb each.

    Bottom segments run left to right and top segments run right to left.

    Uses slab decomposition: the plane is split into vertical slabs at every vertex and intersection, so the edges
    within a slab have a fixed order. Scanning down a slab, an edge is on the boundary where the number of covering
    polygons changes to or from 0.
    """
    indexed_edges = [
        np.insert(_polygon_edges(polygon), 4, i, axis=1)
        for i, polygon in enumerate(polygons)
    ]
    edges = np.vstack([np.empty((0, 5)), *indexed_edges])
    xa, ya, xb, yb, polygon_idx = edges[edges[:, 0] != edges[:, 2]].T
    left = np.minimum(xa, xb)
    right = np.maximum(xa, xb)
    slope = (yb - ya) / (xb - xa)
    slab_bounds = np.unique(
        np.concatenate(
            [left, right, _find_intersections(left, right, ya - slope * xa, slope)]
        )
    )

    def interpolate_y(edge_idx: np.ndarray, x: np.ndarray) -> np.ndarray:
        return ya[edge_idx] + slope[edge_idx] * (x - xa[edge_idx])

    edge_idx, slab_idx = np.nonzero(
        (left[:, None] <= slab_bounds[:-1]) & (slab_bounds[1:] <= right[:, None])
    )
    mid_y = interpolate_y(
        edge_idx, (slab_bounds[slab_idx] + slab_bounds[slab_idx + 1]) / 2
    )
    delta, coverage = np.zeros((2, len(edge_idx)), int)
    delta[np.lexsort((mid_y, polygon_idx[edge_idx], slab_idx))] = np.resize(
        [1, -1], len(edge_idx)
    )
    scan_order = np.lexsort((mid_y, slab_idx))
    coverage[scan_order] = delta[scan_order].cumsum()
    side = delta * ((coverage == 0) | (coverage == delta))

    run_key = edge_idx * 3 + side
    first, last = (
        np.flatnonzero((np.diff(run_key, **{pad: -2}) != 0) & (side != 0))
        for pad in ("prepend", "append")
    )
    endpoints = np.array(
        [slab_bounds[slab_idx[first]], slab_bounds[slab_idx[last] + 1]]
    )
    start, stop = np.where(side[first] < 0, endpoints, endpoints[::-1])
    return np.column_stack(
        [
            start,
            interpolate_y(edge_idx[first], start),
            stop,
            interpolate_y(edge_idx[first], stop),
        ]
    )


def enclosed_area(borders: np.ndarray) -> float:
    """Compute the area enclosed by a boundary from :func:`union_boundary`."""
    xa, ya, xb, yb = borders.T
    return float(((xb - xa) * (ya + yb)).sum() / 2)


def intersection_areas(
    boxes: np.ndarray, unions: list[np.ndarray], union_idx: np.ndarray
) -> np.ndarray:
    """Compute each box's intersection area with the union selected by ``union_idx``.

    ``boxes`` has four rows: left, top, right and bottom. Each boundary segment contributes the signed area of the
    part of the box above it: positive if the segment runs left to right, negative if it runs right to left.
    """
    sizes = np.array([len(borders) for borders in unions])
    counts = sizes[union_idx]
    box_idx = np.arange(len(counts)).repeat(counts)
    segment_idx = np.arange(len(box_idx)) + (
        sizes.cumsum()[union_idx] - counts.cumsum()
    ).repeat(counts)

    xa, ya, xb, yb = np.vstack(unions).T
    overlaps = (np.minimum(xa, xb)[segment_idx] < boxes[2][box_idx]) & (
        np.maximum(xa, xb)[segment_idx] > boxes[0][box_idx]
    )
    box_idx, segment_idx = box_idx[overlaps], segment_idx[overlaps]
    xa, ya, xb, yb = xa[segment_idx], ya[segment_idx], xb[segment_idx], yb[segment_idx]
    start, stop = (x.clip(boxes[0][box_idx], boxes[2][box_idx]) for x in (xa, xb))

    # The area above the whole union cancels out. Exclude it to avoid precision loss with very tall boxes.
    top = np.maximum(
        boxes[1],
        np.array([borders[:, 1::2].min(initial=0) for borders in unions])[union_idx],
    )
    top, height = top[box_idx], (boxes[3] - top).clip(min=0)[box_idx]
    y_start, y_stop = (
        ya - top + (yb - ya) / (xb - xa) * (x - xa) for x in (start, stop)
    )
    clipped_start = y_start.clip(0, height)
    clipped_stop = y_stop.clip(0, height)
    integral = (clipped_stop - clipped_start) * (clipped_stop + clipped_start) / 2
    integral += height * (np.maximum(y_stop, height) - np.maximum(y_start, height))
    mean_height = np.divide(
        integral, y_stop - y_start, out=clipped_start, where=y_stop != y_start
    )
    return np.bincount(box_idx, (stop - start) * mean_height, len(counts)).astype(float)
