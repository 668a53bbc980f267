"""Test column functions against hand-computed expected values."""

import base64
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from kerbsight.functions import boxes, cameras, numbers, text, times
from tests.building import at, item
from tests.comparing import collect_dicts


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values of a given type and collects the results in order."""

    def evaluate(function, data_type: str, values) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [
            row["result"]
            for row in collect_dicts(
                df.select(function(F.col("value")).alias("result"))
            )
        ]

    return evaluate


def test_event_time_parses_only_complete_iso_timestamps(apply):
    cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-03T08:00:00.5Z": datetime(2025, 3, 3, 8, 0, 0, 500_000),
        "2025-03-03T01:00:00.000001+02:00": datetime(2025, 3, 2, 23, 0, 0, 1),
        "2024-02-29T23:59:59-00:30": datetime(2024, 3, 1, 0, 29, 59),
    }
    invalid = [
        None,
        "",
        "now",
        "2025-03-03",
        "2025-02-29T00:00:00",
        "2025-03-03T08:00:60",
        " 2025-03-03T08:00:00",
    ]
    cases |= dict.fromkeys(
        invalid
        + ["2025-03-03T08:00:00.", "2025-03-03T08:00:00z", "2025-03-03T08:00:00+0200"]
    )
    assert apply(times.event_time, "string", cases) == list(cases.values())


def test_time_parts_use_utc_before_and_after_epoch(apply):
    def extract_time_parts(value):
        time = times.event_time(value)
        extractors = (
            times.utc_date,
            times.utc_hour,
            times.fractional_hour,
            times.tracking_minute,
            times.time_text,
        )
        return F.struct(*[extract(time) for extract in extractors])

    actual = apply(
        extract_time_parts, "string", ["1970-01-02T17:30:00.9", "1969-12-31T23:59:59.5"]
    )
    assert [tuple(row.values()) for row in actual] == [
        (date(1970, 1, 2), 17, 17.5, 2490, "1970-01-02T17:30:00.900000"),
        (date(1969, 12, 31), 23, 86399 / 3600, -1, "1969-12-31T23:59:59.500000"),
    ]


def test_timestamp_falls_in_two_sliding_windows(apply):
    [starts] = apply(
        lambda time: F.transform(times.window_starts(time), times.time_text),
        "timestamp",
        [at(10)],
    )
    assert sorted(start[11:19] for start in starts) == ["07:59:30", "08:00:00"]


def test_camera_partition(apply):
    cases = {
        "cam_01": 0,
        "cam_10": 9,
        "cam_11": 0,
        "cam_00": 9,
        "cam_ 7 _north": 6,
        "cam_-3": 6,
    }
    cases |= dict.fromkeys(["lobby", "cam_2.5", "cam__3", None], 0)
    assert apply(cameras.camera_partition, "string", cases) == list(cases.values())


def test_camera_sets():
    assert cameras.camera_set("DeMo") == [f"cam_{number}" for number in range(11, 21)]
    assert cameras.camera_set("anything")[::9] == ["cam_01", "cam_10"]


def test_class_names(apply):
    assert (
        apply(boxes.class_name, "int", [0, 3, 4, -1, None])
        == ["motorbike", "container"] + ["other"] * 3
    )


def test_decimal_numbers(apply):
    cases = {"1": 1, "-.5": -0.5, "+2.e1": 20} | dict.fromkeys(
        ["", "nan", "inf", "1f", "0x1p3", "1e999", " 1", None]
    )
    assert apply(numbers.decimal_number, "string", cases) == list(cases.values())


def test_truncate_does_not_overflow(apply):
    assert apply(numbers.truncate, "double", [2.9, -2.9, 1e300, None]) == [
        2,
        -2,
        1e300,
        None,
    ]


def test_round_metric_rounds_half_to_even(apply):
    assert apply(
        lambda v: numbers.round_metric(v, 2), "double", [0.125, 0.375]
    ) == pytest.approx([0.12, 0.38])


def test_project_to_ground_maps_calibration_points(apply):
    actual = apply(
        lambda p: F.array(*boxes.project_to_ground(p[0], p[1])),
        "array<double>",
        [[50.0, 270.0], [300.0, 200.0]],
    )
    assert actual == [pytest.approx([-2.5, 5]), pytest.approx([1, 10])]


def test_base64_has_no_line_breaks_and_round_trips(apply):
    data = bytes(range(256))
    assert apply(text.encode_image, "binary", [data, b"", None]) == [
        base64.b64encode(data).decode(),
        None,
        None,
    ]
    assert apply(
        lambda v: text.image_bytes(text.encode_image(v)), "binary", [data]
    ) == [data]


def test_invalid_base64_is_not_treated_as_missing_image(apply):
    assert apply(text.image_bytes, "string", ["%%", " ", "", None]) == [
        b"%%",
        b" ",
        b"",
        None,
    ]


def test_safe_names_do_not_collide(apply):
    ids = [
        "cam_01",
        "CAM_01",
        "cam_01 ",
        "cam__01",
        "cam/01",
        "../x",
        "",
        None,
        "id--null",
        "x" * 300,
        "x" * 301,
    ]
    names = apply(text.safe_name, "string", ids)
    assert names[0] == "cam_01"
    assert len(set(names)) == len(ids)
    for name in names:
        assert (
            len(name) <= 70
            and "__" not in name
            and name.replace("_", "").replace("-", "").isalnum()
        )


def test_parse_json_object_rejects_envelope_injection(apply):
    injections = [
        '{"a":"x"}],"x":[1',
        '{"a":"x"}],"closed":true} junk',
        '{"a":"x"},{}]} junk',
        '1],"items":[{"a":"x"}',
    ]
    parsed = apply(
        lambda value: text.parse_json_object(value, "a string"),
        "string",
        ['{"a":"x"}', *injections],
    )
    assert parsed == [{"a": "x"}] + [None] * 4


def test_parse_json_object_rejects_invalid_utf8_in_dropped_field(apply):
    valid = [b"x", "é漢🙂".encode(), "\N{REPLACEMENT CHARACTER}".encode()]
    # Synthetic invalid UTF-8: a lone continuation byte, a truncated sequence, an overlong encoding, a surrogate
    # and an out-of-range code point.
    invalid = [
        b"\x80",
        b"\xf0\x9f\x99",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
    ]
    values = [b'{"a":"x","b":"%b"}' % value for value in valid + invalid] + [None]
    parsed = apply(
        lambda value: text.parse_json_object(
            value.cast("string"), "a string, b string", ["b"]
        ),
        "binary",
        values,
    )
    assert parsed == [{"a": "x"}] * len(valid) + [None] * (len(invalid) + 1)


def test_parse_json_object_accepts_very_long_strings(spark):
    message = F.concat(
        F.lit('{"image":"'),
        F.repeat(F.col("id").cast("string"), 21_000_000),
        F.lit('"}'),
    )
    assert (
        spark.range(1)
        .select(F.length(text.parse_json_object(message, "image string")["image"]))
        .first()[0]
        == 21_000_000
    )
