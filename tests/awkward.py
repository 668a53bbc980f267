"""A small synthetic dataset with many ties, boundary values and deliberately malformed rows.

The data is skewed: one camera has more than a third of the rows. Bursts cross minute, time slice and day boundaries.
"""

import base64
import json
import math
import random
from itertools import product
from pathlib import Path

from tests import building as make

MIDNIGHT_OFFSET_SECONDS = 16 * 3600
CAMERAS = ["cam_01"] * 6 + [
    "cam_02",
    "cam_03",
    "cam_04",
    "cam_11",
    "CAM_01",
    " cam_01",
    "",
    "a/b=c",
    None,
]
BURST_STARTS = [
    -8,
    22,
    585,
    3590,
    MIDNIGHT_OFFSET_SECONDS - 12,
    MIDNIGHT_OFFSET_SECONDS + 50,
    3 * 86400 + 7,
]
TIME_STEPS = [0, 0.01, 0.25, 0.5, 0.5, 1, 1, 1, 2, 2]
EDGE_CASE_TIMES = [
    None,
    "",
    "yesterday",
    "2025-02-30T08:00:00",
    "2025-03-03 08:00:00",
    "2025-03-03T08:00:00.1234567",
    "2025-03-03T24:00:00",
    "2025-03-03T08:00:00\n",
    "2025-03-03T02:30:01.5-05:30",
    "2025-03-03T08:00:02Z",
]
EDGE_CASE_OBJECTS = [
    None,
    make.item(None, 0.5, 0.5, 0.1, 0.1),
    make.item(7, 0.5, 0.5, 0.1, 0.1),
    make.item(1),
    {"class_id": 2, "bbox": None},
    make.item(1, 0.5, 0.5, 0.1),
    make.item(1, 0.5, 0.5, 0.1, 0.1, 0.9),
    make.item(0, 0.5, None, 0.1, 0.1),
    make.item(3, -0.25, 1.5, -0.5, 0.0078125),
    make.item(-1, 0, 0, 0, 0),
]


def _generate_bursts(rng: random.Random):
    """Yield (camera, seconds, vehicles); each vehicle is (id, class, x, y, size) and may be stationary."""
    for burst in range(45):
        camera = CAMERAS[burst % len(CAMERAS)]
        seconds = rng.choice(BURST_STARTS) + 30 * rng.randrange(4)
        size = rng.choice([0.0625, 0.125, 0.3125])
        vehicles = [
            (
                vehicle_id,
                rng.randrange(5),
                rng.randrange(2, 14) / 16,
                rng.choice([0, 0, 1, -1]) / 64,
            )
            for vehicle_id in range(1, rng.randrange(2, 6))
        ]
        for step in range(16):
            seconds += (
                rng.choice(TIME_STEPS)
                if rng.random() < 0.96
                else rng.choice([20, 30, -25])
            )
            visible = [vehicle for vehicle in vehicles if rng.random() < 0.85]
            yield camera, seconds, [
                (*vehicle, 0.4375 + velocity * (step - 6), size)
                for *vehicle, velocity in visible
            ]


def _generate_frames_and_boxes(rng: random.Random) -> tuple[list[dict], list[dict]]:
    frames, boxes = [], []
    for camera, seconds, vehicles in _generate_bursts(rng):
        objects = [
            make.item(class_id, x, y, size, size)
            for _, class_id, x, y, size in vehicles
        ]
        objects += [rng.choice(EDGE_CASE_OBJECTS)] * (rng.random() < 0.1)
        row = make.frame(0, seconds, objects if rng.random() < 0.97 else None, camera)
        row["image_id"] = rng.choice([None, "é/x", "Z", *map(str, range(40))])
        if rng.random() < 0.05:
            row["time_text"] = rng.choice(EDGE_CASE_TIMES)
        for _ in range(rng.choice([1] * 9 + [3])):
            frames.append(row | {"frame_id": len(frames) * 70_001 - 5})
        for vehicle_id, class_id, x, y, size in vehicles * rng.choice(
            [0] + [1] * 12 + [2]
        ):
            corners = [
                (x - size / 2) * 1280,
                (y - size / 2) * 720,
                (x + size / 2) * 1280,
                (y + size / 2) * 720,
            ]
            corners = [corner + rng.uniform(-0.7, 0.7) for corner in corners]
            corners[1] += rng.choice([0, 0, 9, 21])
            if rng.random() < 0.03:
                corners[rng.randrange(4)] = rng.choice(
                    [math.nan, math.inf, -31.7, 5203.3]
                )
            track_id = rng.choice([vehicle_id] * 18 + [-1, vehicle_id + 10])
            overrides = {"camera_id": camera, "confidence": rng.randrange(5, 10) / 10}
            overrides |= {"frame_time": None} if rng.random() < 0.01 else {}
            boxes.append(
                make.box(
                    len(boxes) * 3, seconds, track_id, corners, class_id, **overrides
                )
            )
    frames.append(
        make.frame(
            2**62,
            1,
            [
                make.item(0, math.nan, 0.5, 0.1, 0.1),
                make.item(0, math.inf, 0.5, 0.1, 0.1),
            ],
        )
    )
    return frames, boxes


def _generate_image(rng: random.Random) -> bytes | None:
    left = rng.randrange(6)
    patches = [
        (make.RED, left, 1, left + 3, 3),
        (make.BLUE, 4, 2, 8, 5),
        (make.GREEN, 0, 5, 3, 6),
    ]
    valid_png = make.png(
        make.draw_scene(*patches, width=10, height=6), (rng.randrange(5),)
    )
    return rng.choice([valid_png] * 12 + [None, b"", valid_png[:-9], b"<html>"])


def _generate_frame_log(rng: random.Random, frames: list[dict]) -> list[dict]:
    values = [
        None,
        b"",
        b"null",
        b"[]",
        b"17",
        b"\xff\xfe",
        b"{}",
        b'{"camera_id": "cam_01"',
        b'{"objects": "soon"}',
        b'{"camera_id": "cam_01"} trailing',
        b"{}{}",
        b"{'camera_id': 'cam_01'}",
        b'[{"camera_id": "cam_01"}]',
        b'{"objects": [{"class_id": 1.5}]}',
        b'{"objects": [{"bbox": ["1"]}]}',
        b'{"camera_id": "\xff"}',
        b'{"Camera_ID": "cam_01", "image_id": 17,\n "timestamp": true, "misfit": "x", "closed": false}',
    ]
    for frame in frames[:-1]:
        image = _generate_image(rng)
        encoded = (
            None
            if image is None
            else rng.choice([base64.b64encode(image).decode()] * 30 + ["%% static %%"])
        )
        fields = {
            "camera_id": frame["camera_id"],
            "timestamp": frame["time_text"],
            "image_id": frame["image_id"],
        }
        values.append(fields | {"image": encoded, "objects": frame["objects"]})
    keys = [
        None,
        b"cam_01",
        b"cam_00",
        b"cam_ 12 _b",
        b"cam_-3",
        b"lobby",
        b"cam_x",
        b"cam_99999999999999999992",
    ]
    records, offset = [], 65_400
    for i, value in enumerate(values):
        offset += rng.choice([1] * 20 + [2, 70_000])
        appended_at = make.at(rng.choice([0, 10, MIDNIGHT_OFFSET_SECONDS, 4 * 86400]))
        records.append(
            make.record(
                offset,
                value,
                i // 90 % 2,
                msg_key=rng.choice(keys),
                appended_at=appended_at,
            )
        )
    return records


def _generate_roads() -> tuple[list[dict], list[dict]]:
    shapes = [
        {
            "label": "road",
            "points": [
                [-20.7, 200.2],
                [900.5, 150.9],
                [1400, 800],
                [600.3, 401.1],
                [100, 700],
            ],
        },
        {
            "label": "road",
            "points": [[100, 100], [700.9, 500], [700.9, 100], [100, 500]],
        },
        {"label": "road", "points": [[0, 0], [90, 30]]},
        {"label": "road", "points": [[5, 50]]},
        {
            "label": "cam_02",
            "points": make.rectangle(800, 20.5, 1000, 300) + [[800, 20.5]],
        },
        {"label": "Road", "points": make.rectangle(1000, 20.5, 1100, 200)},
        {"points": [[10, 600], [90, 610], [30, 690]]},
        {"label": "road"},
    ]
    files = [
        {
            "geometry_file": "junction",
            "json_text": json.dumps({"shapes": shapes, "version": 5}, indent=2),
        },
        {"geometry_file": "cut off", "json_text": json.dumps({"shapes": shapes})[:-20]},
        make.geometry_file("blank"),
        make.geometry_file("outside", make.rectangle(2000, 0, 2100, 100)),
    ]
    file_by_camera = {
        "cam_01": "junction",
        "cam_02": "junction",
        "cam_03": "cut off",
        "cam_04": "lost",
        "cam_05": None,
        "cam_06": "blank",
        "cam_11": "outside",
    }
    homographies = [
        [1, 0, 0, 0, 2, 0, 0, 0.001, 1],
        [0] * 9,
        [1] * 8,
        [1] * 8 + [None],
        None,
        None,
        [math.nan] * 9,
    ]
    cameras = [
        {"camera_id": camera, "geometry_file": file, "homography": homography}
        for (camera, file), homography in zip(file_by_camera.items(), homographies)
    ]
    return cameras, files


def _generate_archive_and_uploads(rng: random.Random) -> tuple[list[dict], list[dict]]:
    valid = [
        [0] + [0.3] * 4,
        [1.9, 0.6, 0.6, 0.4, 0.5, None],
        [-0.5, 1.5, -0.1, 0, 0.1],
        [7] + [0.1] * 4,
    ]
    edge_cases = [
        None,
        [],
        [None],
        [[1, 0.5, 0.5, 0.1]],
        [valid[0], [1, math.nan, 0.5, 0.1, 0.1]],
        [[None, 1, 1, 1, 1]],
    ]
    archive = [
        {
            "camera_id": camera,
            "image_id": f"i{i}",
            "image": _generate_image(rng),
            "captured_at": rng.choice(
                [None, make.at(0.5), make.at(MIDNIGHT_OFFSET_SECONDS)]
            ),
            "boxes": rng.choice([valid[:2], valid] * 5 + edge_cases),
        }
        for camera in ("cam_01", "CAM_01", "cam_12", "gâte 7", "")
        for i in range(12)
    ]
    labels = [
        b"",
        b"1 0.5 0.5 0.25 0.5\n",
        b"class x y w h\r\n 2\t.5  5e-1 +1. 1E-1 \r\n\r\n \t\n1 2 3",
        b"1 nan 1 1 1\n1 1 1 1 1e999\n1 1 1 1 1f\n1 1 1 1 1 1\n0 0 0 2 3\n0 0 0 2 3",
    ]
    path_parts = product(
        ("in", "Re", "é"), ("cam_01", "gâte 7", "new"), range(6, 18), ("png", "txt")
    )
    paths = {
        "{}/{}/i{}.{}".format(*parts) for parts in path_parts if rng.random() < 0.35
    }
    paths |= {
        "i1.png",
        "in//i1.png",
        "in/cam_01/.png",
        "a/in/cam_01/i1.png",
        "in/cam_01/i1.PNG",
        "in/cam_01/a.b.png",
    }
    uploads = [
        {
            "file_path": path,
            "modified_at": make.at(rng.randrange(2)),
            "file_bytes": (
                rng.choice(labels)
                if path.endswith("txt")
                else _generate_image(rng) or b""
            ),
        }
        for path in sorted(paths)
    ]
    return archive, uploads


def _generate_runs_and_progress(rng: random.Random) -> tuple[list[dict], list[dict]]:
    offsets = [
        None,
        '{"traffic_data": {"0": 1, "1": 2}}',
        '{"traffic_data": {}}',
        '{"traffic_data": {"0": 1}',
        '{"traffic_data": "{\\"0\\": 1}"}',
        '{"traffic_data": [1]}',
        '{"logOffset": 3}',
        "4",
    ]
    durations = [
        None,
        {},
        {"triggerExecution": 9, "addBatch": 5, "getBatch": 1},
        {"addBatch": None, "Zip": 0, "é": 2},
    ]
    rates = [None, 0.0, math.nan, math.inf, 79.0, 80.0, 100.0, 100.0]
    runs = [
        {
            "run_id": f"run{i}",
            "query_id": f"query{i % 2}",
            "started_at": make.at(rng.randrange(3) * 2000),
            "ended_at": rng.choice([None] + [make.at(2000)] * 4),
            "error_text": rng.choice([None, None, "", "boom"]),
        }
        for i in range(16)
    ]
    progress = []
    for run in range(2, 18):
        for batch in rng.sample(
            range(65_520, 65_560), 30 if run == 2 else rng.randrange(1, 8)
        ):
            for report in range(rng.choice([1, 1, 2])):
                row = {
                    "run_id": f"run{run}",
                    "batch_id": batch,
                    "reported_at": make.at(batch % 100 * 70 + report),
                    "num_input_rows": rng.choice([0, -1, 5, 5, 900]),
                    "input_rate": rng.choice(rates),
                    "process_rate": rng.choice(rates),
                    "duration_ms": rng.choice(durations),
                    "start_offset": rng.choice(offsets),
                }
                progress += [row] * rng.choice([1, 1, 2])
    return runs, progress


def _generate_training_logs() -> list[dict]:
    csv_texts = [
        None,
        "",
        "epoch,metrics/mAP50-95(B)\n",
        "\n \nepoch,metrics/mAP50-95(B)\n1,0.5\n\n2,0.5\n1,nan",
        " epoch , metrics/mAP50-95(B),metrics/precision(B)\r\n 1.0 , 0.5 ,.25\r\n2.5,,1e-1\r\n",
        "metrics/mAP50-95(B),epoch,metrics/mAP50-95(B),Epoch,\n0.9,1,0.4,7,3\n0.9,2,0.6,inf,4,5",
        "epoch,metrics/mAP50-95(B),val/box_loss\n1,0.6,2\n2,0.1",
        "lr/pg0\n0x10\n1d",
        "epoch,metrics/mAP50-95(B)\n1,0",
    ]
    return [
        {
            "run_id": f"job{9 - i}",
            "created_at": make.at(i // 2 * 2500),
            "csv_text": csv_text,
        }
        for i, csv_text in enumerate(csv_texts)
    ]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all input tables and return the path of their directory."""
    rng = random.Random(seed)
    frames, boxes = _generate_frames_and_boxes(rng)
    cameras, geometry = _generate_roads()
    archive, uploads = _generate_archive_and_uploads(rng)
    runs, progress = _generate_runs_and_progress(rng)
    durations = [None, math.nan, math.inf, -0.01, 0.05, 0.2, 0.25] + [0.004] * 6
    send_log = [
        {
            "camera_id": rng.choice(CAMERAS[:-1] + ["silent"]),
            "image_id": str(rng.randrange(60)),
            "sent_at": make.at(i),
            "send_seconds": rng.choice(durations + [rng.random()] * 6),
        }
        for i in range(700)
    ]
    return make.write_tables(
        folder,
        frames=frames,
        detector_boxes=boxes,
        frame_log=_generate_frame_log(rng, frames),
        cameras=cameras,
        road_geometry=geometry,
        frame_archive=archive,
        upload_files=uploads,
        send_log=send_log,
        stream_runs=runs,
        progress_log=progress,
        training_logs=_generate_training_logs(),
    )
