"""Test per-frame metrics against hand-computed values. Each case uses its own camera, whose road fills the frame."""

import pytest

from kerbsight.operators.monitor import build_monitor_rows
from kerbsight.settings import MonitorRules
from tests.building import car, frame, item, table
from tests.comparing import collect_dicts

HERE, AHEAD = car(0.5), car(0.53125)

# Case name -> (input frames as {seconds: objects}, expected values for the last frame).
CASES = {
    "first frame": (
        {0: [HERE]},
        {"count_car": 1, "speed_car": 0, "density": 0.0156, "traffic_status": "NORMAL"},
    ),
    "moves 40 px": ({0: [HERE], 1: [AHEAD]}, {"speed_car": 7.2, "speed_bus": 0}),
    "moves 1 px": ({0: [HERE], 1: [car(0.5009765625)]}, {"speed_car": 0}),
    "moves 2 px": ({0: [HERE], 1: [car(0.501953125)]}, {"speed_car": 0.36}),
    "moves 400 px": ({0: [HERE], 1: [car(0.8125)]}, {"speed_car": 0}),
    "shared predecessor": (
        {0: [HERE], 1: [HERE, AHEAD]},
        {"count_car": 2, "speed_car": 3.6},
    ),
    "empty frame between": ({0: [HERE], 1: [], 2: [AHEAD]}, {"speed_car": 3.6}),
    "malformed frame between": ({0: [HERE], 1: [None], 2: [AHEAD]}, {"speed_car": 3.6}),
    "boxless object between": ({0: [HERE], 1: [item(1)], 2: [AHEAD]}, {"speed_car": 0}),
    "stale": ({0: [HERE], 20: [AHEAD]}, {"speed_car": 0}),
    "too soon": ({0: [HERE], 0.01: [AHEAD]}, {"speed_car": 0}),
    "across two slices": ({582: [HERE], 600: [AHEAD]}, {"speed_car": 0.4}),
    "a quarter": (
        {0: [item(1, 0.5, 0.5, 0.5, 0.5)]},
        {"traffic_status": "NORMAL", "alert_message": None},
    ),
    "a half": (
        {0: [item(1, 0.5, 0.5, 1, 0.5)]},
        {"traffic_status": "CROWDED", "alert_message": "Crowded!"},
    ),
    "three quarters": (
        {0: [item(1, 0.5, 0.5, 1, 0.75)]},
        {"traffic_status": "JAMMED", "alert_message": "Jammed!"},
    ),
    "unknown class": (
        {0: [HERE | {"class_id": 9}]},
        {"count_car": 0, "density": 0.0156},
    ),
    "truncated width": ({0: [item(1, 0.5, 0.5, 0.7, 1)]}, {"density": 0.6992}),
    "enormous box": (
        {0: [HERE], 1: [item(1, 1e30, 0.5, 1e30, 1)]},
        {"traffic_status": "JAMMED", "speed_car": 0},
    ),
    "no objects": (
        {0: None},
        {"traffic_status": "NORMAL", "density": 0, "count_car": 0, "speed_car": 0},
    ),
    "short box": (
        {0: [item(1, 0.5, 0.5, 0.1)]},
        {"traffic_status": "ERROR", "density": 0, "speed_car": None},
    ),
}


@pytest.fixture(scope="module")
def last_rows(spark, whole_frames) -> dict[str, dict]:
    frame_specs = [
        (seconds, objects, name)
        for name, (frames, _) in CASES.items()
        for seconds, objects in frames.items()
    ]
    frames_df = table(
        spark,
        "frames",
        [frame(frame_id, *spec) for frame_id, spec in enumerate(frame_specs)],
    )
    rows = collect_dicts(
        build_monitor_rows(frames_df, whole_frames).orderBy("frame_id")
    )
    assert len(rows) == len(frame_specs)
    return {row["camera_id"]: row for row in rows}


@pytest.mark.parametrize("case", CASES)
def test_last_frame_metrics(last_rows, case):
    expected = CASES[case][1]
    assert {name: last_rows[case][name] for name in expected} == pytest.approx(expected)


def test_custom_rules_override_defaults(spark, whole_frames):
    rules = MonitorRules(crowded_above=0.01, pixels_per_metre=0.1, max_gap_seconds=2000)
    frames_df = table(spark, "frames", [frame(1, 0, [HERE]), frame(2, 1440, [AHEAD])])
    [last_row] = collect_dicts(
        build_monitor_rows(frames_df, whole_frames, rules).filter("frame_id = 2")
    )
    assert (last_row["traffic_status"], last_row["speed_car"]) == ("CROWDED", 1)
