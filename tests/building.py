"""Builders for small test inputs: timestamps, frames, boxes, messages, images and Parquet tables."""

import base64
import json
import os
import struct
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbsight.schemas import SCHEMAS

BASE_TIME = datetime(2025, 3, 3, 8, 0, tzinfo=UTC)
GREY = (90, 90, 90)
RED = (220, 40, 40)
BLUE = (40, 40, 220)
GREEN = (40, 220, 40)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def naive_timestamp(seconds: float) -> datetime:
    """Return ``at(seconds)`` as a naive UTC timestamp, the form used to compare results."""
    return at(seconds).replace(tzinfo=None)


def item(class_id: int | None, *bbox: float | None) -> dict:
    return {"class_id": class_id, "bbox": list(bbox)}


def car(x: float) -> dict:
    """Build a 160x90 pixel car object, vertically centred in the frame."""
    return item(1, x, 0.5, 0.125, 0.125)


def frame(
    frame_id: int,
    seconds: float,
    objects: list | None,
    camera: str | None = "cam_01",
    **other,
) -> dict:
    row = {
        "frame_id": frame_id,
        "camera_id": camera,
        "time_text": naive_timestamp(seconds).isoformat(),
        "objects": objects,
    }
    return row | {"image_id": f"f{frame_id:05d}"} | other


def box(
    box_id: int,
    seconds: float,
    track_id: int,
    corners: tuple,
    class_id: int = 1,
    **other,
) -> dict:
    row = {
        "box_id": box_id,
        "camera_id": "cam_01",
        "frame_time": at(seconds),
        "class_id": class_id,
        "confidence": 0.9,
    }
    return (
        row
        | {"track_id": track_id}
        | dict(zip(("x1", "y1", "x2", "y2"), corners))
        | other
    )


def record(
    offset: int, value: bytes | dict | None, partition: int = 0, **other
) -> dict:
    value = json.dumps(value).encode() if isinstance(value, dict) else value
    row = {
        "log_offset": offset,
        "topic_partition": partition,
        "appended_at": BASE_TIME,
        "msg_key": b"cam_01",
    }
    return row | {"msg_value": value} | other


def message(
    seconds: float, objects: list | None, image: bytes | None = None, **other
) -> dict:
    fields = {
        "camera_id": "cam_01",
        "timestamp": naive_timestamp(seconds).isoformat(),
        "image_id": f"m{seconds:05.0f}",
    }
    return (
        fields
        | {"image": image and base64.b64encode(image).decode(), "objects": objects}
        | other
    )


def geometry_file(name: str, *polygons: list, label: str | None = "road") -> dict:
    shapes = [{"label": label, "points": points} for points in polygons]
    return {
        "geometry_file": name,
        "json_text": json.dumps({"shapes": shapes}, indent=1),
    }


def rectangle(left: float, top: float, right: float, bottom: float) -> list:
    return [[left, top], [right, top], [right, bottom], [left, bottom]]


def draw_scene(*patches: tuple, width: int = 32, height: int = 18) -> np.ndarray:
    """Draw (colour, x1, y1, x2, y2) patches on a grey background."""
    pixels = np.full((height, width, 3), GREY, np.uint8)
    for colour, x1, y1, x2, y2 in patches:
        pixels[y1:y2, x1:x2] = colour
    return pixels


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png_filter_predictor(filter_type: int, left: int, up: int, upper_left: int) -> int:
    """Return the value that a PNG row filter predicts from a sample's neighbours."""
    paeth = min(
        (left, up, upper_left),
        key=lambda neighbour: abs(left + up - upper_left - neighbour),
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def png(
    pixels: np.ndarray, filters: tuple[int, ...] = (0,), palette: bytes | None = None
) -> bytes:
    """Encode a height x width x channels array as a PNG, cycling through the row filters."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.reshape(height, -1), ((1, 0), (channels, 0))).tolist()
    raw = bytearray()
    for y in range(height):
        filter_type, above, row = filters[y % len(filters)], padded[y], padded[y + 1]
        raw.append(filter_type)
        raw.extend(
            (
                row[x + channels]
                - png_filter_predictor(
                    filter_type, row[x], above[x + channels], above[x]
                )
            )
            % 256
            for x in range(width * channels)
        )
    colour_type = 3 if palette else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    chunks = [
        png_chunk(
            b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
        )
    ]
    chunks += [png_chunk(b"PLTE", palette)] if palette else []
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        [*chunks, png_chunk(b"IDAT", zlib.compress(raw)), png_chunk(b"IEND", b"")]
    )


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of an input table; missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def add_stream_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Add a file to a streaming source directory, with a later modification time than the existing files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"{file_index:04d}.parquet"
    pq.write_table(arrow_table(table_name, rows), path)
    os.utime(path, (at(file_index).timestamp(),) * 2)
