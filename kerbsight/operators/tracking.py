"""Vehicle tracking: assign track ids to boxes and stitch fragmented tracks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import checkpoint_rows
from kerbsight.functions import times
from kerbsight.functions.boxes import CORNERS, intersection_over_union
from kerbsight.operators.detections import BOX_ORDER, IS_TRACKED, TRACK_KEY
from kerbsight.operators.graphs import find_roots
from kerbsight.operators.monitor import with_pixel_boxes
from kerbsight.settings import UNTRACKED_ID

# Maximum time gap and minimum intersection over union (IoU) for a box to match a track's last box.
MAX_AGE_SECONDS = 2
MIN_OVERLAP = 0.3

_PAIR_BATCH_SIZE = 1 << 14


def _find_overlapping_pairs(
    boxes: np.ndarray,
    prev_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_iou: float,
) -> Iterator[tuple[float, int, int]]:
    """Compare each box ``i`` in ``prev_indices`` with the boxes in the index range ``[starts[i], ends[i])``.

    ``boxes`` has one (class, x1, y1, x2, y2) column per box. Yields (IoU, previous index, new index) for every pair
    with the same class and an IoU of at least ``min_iou``.
    """
    sizes = np.maximum(ends[prev_indices] - starts[prev_indices], 0)
    for chunk in np.array_split(
        np.arange(len(prev_indices)), sizes.sum() // _PAIR_BATCH_SIZE + 1
    ):
        a = prev_indices[chunk].repeat(sizes[chunk])
        b = np.arange(len(a)) + (
            starts[prev_indices[chunk]] + sizes[chunk] - sizes[chunk].cumsum()
        ).repeat(sizes[chunk])
        x_overlaps = np.flatnonzero(
            (boxes[1][a] < boxes[3][b]) & (boxes[1][b] < boxes[3][a])
        )
        a, b = a[x_overlaps], b[x_overlaps]
        (prev_class, left, top, right, bottom), (new_class, x1, y1, x2, y2) = (
            boxes.take(a, axis=1),
            boxes.take(b, axis=1),
        )
        width = np.minimum(x2, right) - np.maximum(x1, left)
        height = np.minimum(y2, bottom) - np.maximum(y1, top)
        with np.errstate(all="ignore"):
            iou = (
                width
                * height
                / (
                    (x2 - x1) * (y2 - y1)
                    + (right - left) * (bottom - top)
                    - width * height
                )
            )
        matches = np.flatnonzero(
            (prev_class == new_class) & (width > 0) & (height > 0) & (iou >= min_iou)
        )
        yield from zip(iou[matches].tolist(), a[matches].tolist(), b[matches].tolist())


class _Tracker:
    """Greedy IoU tracker over batches of frames sorted by camera-minute and time.

    Every box is compared with the next frame using vectorised NumPy operations. Only boxes left unmatched there are
    compared with later frames within the maximum age. The per-frame loop just resolves conflicting candidate pairs.
    """

    def __init__(self, max_age_micros: int, min_iou: float):
        self._max_age = max_age_micros
        self._min_overlap = min_iou
        self._minute, self._started = None, 0
        # Active tracks carried over from the previous batch: their ids, and the times and values of their last boxes.
        self._open = [], np.empty(0, int), np.empty((5, 0))

    def assign(
        self,
        minute_keys: list[tuple],
        micros: np.ndarray,
        box_counts: np.ndarray,
        boxes: np.ndarray,
    ) -> list[int]:
        """Return a track id for each box in the batch.

        ``minute_keys``, ``micros`` and ``box_counts`` have one entry per frame: its camera-minute, its offset into that
        minute in microseconds, and its number of boxes.
        """
        new_minute_flags = [
            key != prev_key
            for key, prev_key in zip(minute_keys, [self._minute, *minute_keys])
        ]
        # Place all camera-minutes on one timeline, padded by the maximum age so that no track can span two of them.
        minute_offsets = np.cumsum(new_minute_flags) * (
            times.MINUTE * 10**6 + self._max_age
        )
        active_ids, active_times, active_boxes = self._open
        frame_indices = np.arange(-1, len(box_counts)).repeat(
            [len(active_ids), *box_counts]
        )
        boxes = np.ascontiguousarray(np.hstack([active_boxes, boxes]))
        box_times = np.append(
            active_times, (minute_offsets + micros).repeat(box_counts)
        )
        search_ends = np.searchsorted(box_times, box_times + self._max_age, "right")
        next_frame_starts, next_frame_ends = (
            np.searchsorted(frame_indices, frame_indices + step) for step in (1, 2)
        )

        candidates_by_frame = [[] for _ in box_counts]
        box_to_frame = frame_indices.tolist()

        def add_candidates(
            prev_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
        ) -> None:
            for pair in _find_overlapping_pairs(
                boxes, prev_indices, starts, ends, self._min_overlap
            ):
                candidates_by_frame[box_to_frame[pair[2]]].append(pair)

        add_candidates(
            np.arange(len(frame_indices)),
            next_frame_starts,
            np.minimum(next_frame_ends, search_ends),
        )
        tentatively_matched = {
            prev_idx for pairs in candidates_by_frame for _, prev_idx, _ in pairs
        }
        add_candidates(
            np.setdiff1d(np.arange(len(frame_indices)), list(tentatively_matched)),
            next_frame_ends,
            search_ends,
        )

        track_ids = active_ids + [UNTRACKED_ID] * (len(frame_indices) - len(active_ids))
        has_successor = [False] * len(frame_indices)
        has_area = ((boxes[1] < boxes[3]) & (boxes[2] < boxes[4])).tolist()
        frame_start = len(active_ids)
        for is_new_minute, box_count, pairs in zip(
            new_minute_flags, box_counts.tolist(), candidates_by_frame
        ):
            for _, track_id, new_idx, prev_idx in sorted(
                [
                    (-iou, track_ids[prev_idx], new_idx, prev_idx)
                    for iou, prev_idx, new_idx in pairs
                ]
            ):
                if track_ids[new_idx] == UNTRACKED_ID and not has_successor[prev_idx]:
                    track_ids[new_idx], has_successor[prev_idx] = track_id, True
            if unmatched := {
                prev_idx
                for _, prev_idx, _ in pairs
                if not has_successor[prev_idx] and prev_idx in tentatively_matched
            }:
                tentatively_matched -= unmatched
                add_candidates(np.array(list(unmatched)), next_frame_ends, search_ends)
            self._started = 0 if is_new_minute else self._started
            for new_idx in range(frame_start, frame_start + box_count):
                if track_ids[new_idx] == UNTRACKED_ID and has_area[new_idx]:
                    track_ids[new_idx] = self._started = self._started + 1
            frame_start += box_count

        carry_over = np.flatnonzero(
            np.greater(has_area, has_successor)
            & (box_times + self._max_age >= minute_offsets[-1] + micros[-1])
        )
        self._minute, self._open = minute_keys[-1], (
            [track_ids[idx] for idx in carry_over],
            box_times[carry_over] - minute_offsets[-1],
            boxes[:, carry_over],
        )
        return track_ids[len(active_ids) :]


def with_track_ids(
    frames: DataFrame,
    tiebreak_cols: Sequence[str],
    max_age_seconds: float = MAX_AGE_SECONDS,
    min_iou: float = MIN_OVERLAP,
) -> DataFrame:
    """Add a ``track_ids`` array with one id per element of ``boxes``, numbered from 1 in each camera-minute.

    ``frames`` needs ``camera_id``, ``event_time`` and a ``boxes`` array with ``class_id`` and corners;
    ``tiebreak_cols`` orders frames with the same event time. Tracking is inherently sequential, so Spark sorts each
    camera-minute and the tracker streams through it, keeping only one batch and the active tracks in memory. Boxes
    with no area stay untracked.
    """
    max_age_micros = round(max_age_seconds * 1e6)

    def track_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tracker = _Tracker(max_age_micros, min_iou)
        for batch in filter(len, batches):
            flat_boxes = batch["boxes"].flatten()
            box_counts = batch["_count"].to_numpy()
            # Fill null classes with a sentinel so that unclassified boxes can match each other.
            class_ids = (
                flat_boxes.field("class_id").cast(pa.float64()).fill_null(np.inf)
            )
            boxes = np.array([class_ids, *map(flat_boxes.field, CORNERS)], float)
            minute_keys = list(
                zip(batch["camera_id"].to_pylist(), batch["batch_group"].to_pylist())
            )
            track_ids = pa.array(
                tracker.assign(
                    minute_keys, batch["_micros"].to_numpy(), box_counts, boxes
                ),
                pa.int32(),
            )
            yield batch.append_column(
                "track_ids",
                pa.ListArray.from_arrays(np.append(0, box_counts.cumsum()), track_ids),
            )

    sorted_frames = (
        frames.withColumn("batch_group", times.tracking_minute("event_time"))
        .repartition("batch_group", "camera_id")
        .sortWithinPartitions("batch_group", "camera_id", "event_time", *tiebreak_cols)
        .withColumn(
            "_micros", F.pmod(F.unix_micros("event_time"), times.MINUTE * 10**6)
        )
        .withColumn("_count", F.expr("coalesce(array_size(boxes), 0)"))
    )
    return sorted_frames.mapInArrow(
        track_partition, f"{sorted_frames.schema.toDDL()}, track_ids array<int>"
    ).drop("_micros", "_count")


def track_boxes(
    boxes: DataFrame, frame_keys: Sequence[str], should_track: Column
) -> DataFrame:
    """Recompute ``track_id`` for each box, grouping boxes into frames by camera, timestamp and ``frame_keys``.

    Only frames where ``should_track`` is true are tracked; all other boxes get ``UNTRACKED_ID``.
    """
    box_cols = [
        name
        for name in boxes.columns
        if name not in ("camera_id", "timestamp", "track_id", *frame_keys)
    ]
    frames = (
        boxes.groupBy(
            "camera_id",
            F.col("timestamp").alias("event_time"),
            *frame_keys,
            should_track.alias("_followed"),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("object_idx", F.struct(*box_cols).alias("box")))
            )["box"].alias("_all")
        )
        .withColumn("boxes", F.expr("if(_followed, _all, NULL)"))
    )
    return (
        with_track_ids(frames, frame_keys)
        .selectExpr(
            "camera_id",
            "event_time",
            *frame_keys,
            "inline(arrays_zip(_all, track_ids))",
        )
        .toDF("camera_id", "timestamp", *frame_keys, "box", "track_id")
        .selectExpr(
            "camera_id",
            "timestamp",
            *frame_keys,
            "box.*",
            f"coalesce(track_id, {UNTRACKED_ID}) AS track_id",
        )
    )


def track_labels(frames: DataFrame) -> DataFrame:
    """Return one row per integer-pixel box with its track id, given landed frames with an ``event_time``."""
    corner_boxes_expr = """transform(pixel_boxes, box -> struct(
        box.object_idx, box.class_id,
        box.cx - box.width_px / 2 AS x1, box.cy - box.height_px / 2 AS y1,
        box.cx + box.width_px / 2 AS x2, box.cy + box.height_px / 2 AS y2))"""
    frames_with_boxes = with_pixel_boxes(frames).selectExpr(
        "frame_id", "camera_id", "event_time", f"{corner_boxes_expr} AS boxes"
    )
    return (
        with_track_ids(frames_with_boxes, ["frame_id"])
        .selectExpr("frame_id", "camera_id", "inline(arrays_zip(boxes, track_ids))")
        .selectExpr(
            "frame_id",
            "boxes.object_idx",
            "camera_id",
            "boxes.class_id",
            "track_ids AS track_id",
        )
    )


def get_track_endpoints(boxes: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` box of each track as structs of timestamp, ``box_id``, class and corners."""
    box_struct = F.struct(*BOX_ORDER, "class_id", *CORNERS)
    return (
        boxes.filter(IS_TRACKED)
        .groupBy(*TRACK_KEY)
        .agg(F.min(box_struct).alias("first"), F.max(box_struct).alias("last"))
    )


def _find_mutual_best_matches(
    endpoints: DataFrame, max_gap_seconds: int, min_iou: float
) -> DataFrame:
    """Return pairs of consecutive tracks that are each other's best IoU match, identified by their first ``box_id``."""
    end_bucket, start_bucket = (
        times.period(f"{endpoint}.timestamp", max_gap_seconds)
        for endpoint in ("last", "first")
    )
    track_ends = endpoints.withColumn(
        "slot", F.explode(F.array(end_bucket, end_bucket + 1))
    ).selectExpr("slot", "camera_id", "last.class_id", "first.box_id AS parent", "last")
    track_starts = endpoints.withColumn("slot", start_bucket).selectExpr(
        "slot", "camera_id", "first.class_id", "first.box_id AS node", "first"
    )
    gap_seconds = times.seconds_between("last.timestamp", "first.timestamp")
    candidates = (
        track_ends.join(track_starts, ["slot", "camera_id", "class_id"])
        .filter((gap_seconds > 0) & (gap_seconds <= max_gap_seconds))
        .select(
            "parent",
            "node",
            intersection_over_union(F.col("last"), F.col("first")).alias("overlap"),
        )
        .filter(F.col("overlap") >= min_iou)
    )
    best_successors = candidates.groupBy("parent").agg(
        F.expr("min(struct(-overlap, node)).node AS node")
    )
    best_predecessors = candidates.groupBy("node").agg(
        F.expr("min(struct(-overlap, parent)).parent AS parent")
    )
    return best_successors.join(best_predecessors, ["node", "parent"], "left_semi")


def stitch_tracks(
    boxes: DataFrame,
    max_gap_seconds: int = MAX_AGE_SECONDS,
    min_iou: float = MIN_OVERLAP,
) -> DataFrame:
    """Link tracks split by a minute boundary or a lost id into chains. ``vehicle_id`` is the chain's first ``box_id``.

    Only endpoints with the same camera and class, in the same or adjacent time buckets, are compared.
    """
    endpoints = checkpoint_rows(get_track_endpoints(boxes))
    chains = find_roots(_find_mutual_best_matches(endpoints, max_gap_seconds, min_iou))
    chain_lengths = chains.groupBy(F.col("root").alias("vehicle_id")).agg(
        F.max("depth").alias("links")
    )
    return (
        endpoints.selectExpr(*TRACK_KEY, "first.box_id AS node")
        .join(chains, "node", "left")
        .selectExpr(
            *TRACK_KEY,
            "coalesce(root, node) AS vehicle_id",
            "int(coalesce(depth, 0) + 1) AS chain_position",
        )
        .join(chain_lengths, "vehicle_id", "left")
        .selectExpr(
            *TRACK_KEY,
            "vehicle_id",
            "chain_position",
            "int(coalesce(links, 0) + 1) AS chain_tracks",
        )
    )


def count_daily_vehicles(stitched_tracks: DataFrame) -> DataFrame:
    """Count vehicles and their tracks per day and camera, attributing each vehicle to the day it was first seen."""
    date = times.utc_date(F.timestamp_seconds(F.col("batch_group") * times.MINUTE))
    return (
        stitched_tracks.filter("chain_position = 1")
        .groupBy(date.alias("date"), "camera_id")
        .agg(F.count("*").alias("vehicles"), F.sum("chain_tracks").alias("tracks"))
    )
