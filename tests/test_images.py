"""Test image decoding, region detection and detector inference. The corrupt files are synthetic."""

import struct
import sys
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from kerbsight.models.onnx_detector import build_onnx_detector_loader
from kerbsight.operators.images import explode_detections, with_detections
from tests.building import BLUE, GREEN, RED, png, png_chunk, draw_scene, table
from tests.comparing import collect_sorted_tuples

VALID_PNG = png(draw_scene((RED, 1, 1, 4, 3), width=6, height=4))
HEADER = VALID_PNG[:33]
END = png_chunk(b"IEND", b"")


def build_png(
    scanlines: bytes,
    width: int,
    height: int,
    bit_depth: int,
    colour_type: int,
    interlace: int = 0,
) -> bytes:
    header = png_chunk(
        b"IHDR",
        struct.pack(">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlace),
    )
    palette = (
        png_chunk(b"PLTE", np.arange(256, dtype=np.uint8).repeat(3).tobytes())
        if colour_type == 3
        else b""
    )
    return (
        VALID_PNG[:8]
        + header
        + palette
        + png_chunk(b"IDAT", zlib.compress(scanlines, 1))
        + END
    )


# Adam7 pass number for each pixel in an 8x8 tile of an interlaced PNG.
ADAM7_PATTERN = [
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
]
PNG_FORMATS = [
    (0, 1),
    (0, 2),
    (0, 4),
    (0, 16),
    (2, 8),
    (2, 16),
    (3, 1),
    (3, 4),
    (4, 16),
    (6, 16),
]


def create_archive_df(spark, **images):
    rows = [
        {"camera_id": "cam_01", "image_id": name, "image": image}
        for name, image in images.items()
    ]
    return table(spark, "frame_archive", rows).coalesce(1)


def test_detector_load_error_fails_job(spark):
    def failing_loader():
        raise FileNotFoundError("no weights")

    with pytest.raises(PythonException, match="no weights"):
        with_detections(create_archive_df(spark, a=None), failing_loader).collect()


def build_constant_onnx_model(output: np.ndarray) -> bytes:
    """Build an ONNX model that returns the same output for every image, encoding the protobuf fields by hand."""

    def encode_bytes(field: int, *parts: bytes) -> bytes:
        body = b"".join(parts)
        return bytes([field << 3 | 2, len(body) & 127 | 128, len(body) >> 7]) + body

    def encode_int(field: int, value: int) -> bytes:
        return bytes([field << 3, value])

    float_tensor_type = encode_bytes(2, encode_bytes(1, encode_int(1, 1)))
    shape = [encode_int(1, dim) for dim in output.shape]
    graph = [
        encode_bytes(
            1,
            encode_bytes(1, b"answer"),
            encode_bytes(2, b"boxes"),
            encode_bytes(4, b"Identity"),
        ),
        encode_bytes(2, b"constant"),
        encode_bytes(
            5,
            *shape,
            encode_int(2, 1),
            encode_bytes(8, b"answer"),
            encode_bytes(9, output.astype("<f4").tobytes())
        ),
        encode_bytes(11, encode_bytes(1, b"images"), float_tensor_type),
        encode_bytes(12, encode_bytes(1, b"boxes"), float_tensor_type),
    ]
    return (
        encode_int(1, 8) + encode_bytes(7, *graph) + encode_bytes(8, encode_int(2, 13))
    )


def test_onnx_detector_returns_boxes_in_image_coordinates(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    model_path = tmp_path / "constant.onnx"
    model_path.write_bytes(
        build_constant_onnx_model(
            np.array([[[8, 4, 32, 60, 0.5, 2], [0, 0, 9, 9, 0.1, 1]]])
        )
    )
    detections_df = with_detections(
        create_archive_df(spark, a=png(draw_scene())),
        build_onnx_detector_loader(spark, str(model_path), side=64),
    )
    assert collect_sorted_tuples(explode_detections(detections_df, ["image_id"])) == [
        ("a", 0, 2, 0.5, 4, 2, 16, 18, 192)
    ]
