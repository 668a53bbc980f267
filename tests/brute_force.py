"""Brute-force reference implementations of the computations that cannot be expressed in SQL."""

import base64
import binascii
import math
import struct
import zlib
from collections import defaultdict
from functools import cache

import numpy as np

from tests.building import png_filter_predictor


@cache
def decode(data: bytes | None) -> np.ndarray | None:
    """Decode a PNG to RGB pixels one sample at a time. Return None if the data is not a complete PNG."""
    if not data or not data.startswith(b"\x89PNG") or data[-8:-4] != b"IEND":
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", data[16:26])
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    raw = zlib.decompress(data[data.index(b"IDAT") + 4 :])
    stride = width * channels + 1
    rows = [[0] * (width + 1) * channels]
    for start in range(0, len(raw), stride):
        filter_type = raw[start]
        above = rows[-1]
        row = [0] * channels + list(raw[start + 1 : start + stride])
        for x in range(width * channels if filter_type else 0):
            row[x + channels] = (
                row[x + channels]
                + png_filter_predictor(
                    filter_type, row[x], above[x + channels], above[x]
                )
            ) % 256
        rows.append(row)
    samples = np.array(rows).reshape(height + 1, width + 1, channels)[1:, 1:]
    return samples[..., [0, 1, 2] if channels > 1 else [0, 0, 0]]


def decode_base64(text: str | None) -> bytes | None:
    try:
        return base64.b64decode(text or "", validate=True)
    except binascii.Error:
        return None


def find_colour_regions(pixels: np.ndarray) -> list[tuple]:
    """Return (class, x1, y1, x2, y2, pixel count) for each region of one saturated colour, using flood fill."""
    unvisited = {
        (y, x): tuple(pixels[y, x])
        for y, x in np.argwhere(np.ptp(pixels, axis=2) > 40).tolist()
    }
    regions = []
    for start in list(unvisited):
        if start not in unvisited:
            continue
        colour, members = unvisited.pop(start), [start]
        for y, x in members:
            for neighbour in ((y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)):
                if unvisited.get(neighbour) == colour:
                    del unvisited[neighbour]
                    members.append(neighbour)
        ys, xs = zip(*members)
        class_id = [colour[0], colour[2], colour[1]].index(max(colour))
        regions.append(
            (class_id, min(xs), min(ys), max(xs) + 1, max(ys) + 1, len(members))
        )
    return [region for region in regions if region[-1] >= 4]


def overlap(a: tuple, b: tuple) -> float:
    """Return the intersection over union (IoU) of two (x1, y1, x2, y2) boxes."""
    if not all(map(math.isfinite, a + b)):
        return 0.0
    intersection = max(min(a[2], b[2]) - max(a[0], b[0]), 0) * max(
        min(a[3], b[3]) - max(a[1], b[1]), 0
    )
    return intersection and intersection / (
        (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - intersection
    )


def centre_to_corners(
    x: float, y: float, w: float, h: float, width: int = 1, height: int = 1
) -> tuple:
    return (
        (x - w / 2) * width,
        (y - h / 2) * height,
        (x + w / 2) * width,
        (y + h / 2) * height,
    )


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assign_track_ids(frames: list[tuple[int, list[tuple]]]) -> list[list[int]]:
    """Assign track ids to frames of (microseconds, [(class, corners)]) by greedy IoU matching."""
    tracks, result = [], []
    for micros, boxes in frames:
        track_ids = {}
        candidates = [
            (-overlap(corners, track_corners), track_id, box_idx)
            for box_idx, (class_id, corners) in enumerate(boxes)
            for track_id, (last_seen, track_class_id, track_corners) in enumerate(
                tracks, 1
            )
            if micros - last_seen <= 2e6
            and class_id == track_class_id
            and overlap(corners, track_corners) >= 0.3
        ]
        while candidates:
            _, track_id, box_idx = min(candidates)
            track_ids[box_idx], tracks[track_id - 1] = track_id, (
                micros,
                *boxes[box_idx],
            )
            candidates = [
                pair
                for pair in candidates
                if pair[1] != track_id and pair[2] != box_idx
            ]
        for box_idx, (class_id, corners) in enumerate(boxes):
            if box_idx not in track_ids and overlap(corners, corners):
                tracks.append((micros, class_id, corners))
                track_ids[box_idx] = len(tracks)
        result.append([track_ids.get(box_idx, -1) for box_idx in range(len(boxes))])
    return result


def match_detections(
    labels: list[tuple], detections: list[tuple], iou_threshold: float
) -> list[bool]:
    """Return whether each detection, in order, matches a still unmatched label at or above the IoU threshold."""
    unmatched_labels, matched = list(labels), []
    for corners in detections:
        best_label = max(
            unmatched_labels, key=lambda label: overlap(corners, label), default=None
        )
        matched.append(
            best_label is not None and overlap(corners, best_label) >= iou_threshold
        )
        if matched[-1]:
            unmatched_labels.remove(best_label)
    return matched


def average_precision(matched: list[bool], num_labels: int) -> float:
    precision = np.cumsum(matched) / np.arange(1, len(matched) + 1)
    return float(sum(precision[i:].max() for i in np.flatnonzero(matched))) / num_labels


def assert_clusters_converged(rows: list[dict], routes: dict[tuple, tuple]) -> None:
    """Assert that each camera's tracks form up to four converged clusters.

    Each centroid must be the mean of its cluster, and at least 99% of tracks must be assigned to the nearest centroid.
    """
    assert len(rows) == len(routes)
    for tracks in group_rows(rows, lambda row: row["camera_id"]).values():
        points = np.array(
            [
                routes[row["camera_id"], row["batch_group"], row["track_id"]]
                for row in tracks
            ]
        )
        assignments = np.array([row["route_id"] for row in tracks])
        assert set(assignments) == set(range(min(4, len(np.unique(points, axis=0)))))
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in range(assignments.max() + 1)
            ]
        )
        actual_centroids = [
            [row[name] for name in ("start_x", "start_y", "end_x", "end_y")]
            for row in tracks
        ]
        np.testing.assert_allclose(actual_centroids, centroids[assignments], rtol=1e-9)
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert (
            np.mean(
                distances[np.arange(len(points)), assignments]
                <= distances.min(axis=1) + 1e-9
            )
            >= 0.99
        )
