"""Test physical plans for pruning, predicate pushdown, shuffles and broadcasts."""

import re

import pytest

from kerbsight.execution import lookup, repartition_small_scan
from kerbsight.operators.geometry import build_road_lookup, with_road_overlap
from kerbsight.operators.monitor import build_monitor_rows
from kerbsight.plans import inputs
from kerbsight.plans.catalog import QUERIES
from kerbsight.sources.tables import read_table
from kerbsight.sources.warehouse import Table
from tests.comparing import collect_sorted_tuples

EXPECTED_SHUFFLES = {
    "road_overlap": 0,
    "ground_points": 0,
    "box_corners": 0,
    "frame_occupancy": 1,
    "track_speeds": 1,
    "stopped_vehicles": 1,
    "track_objects": 1,
    "window_class_stats": 2,
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_monitor_uses_one_shuffle_and_no_python_udfs(spark, awkward_dir, plan_of):
    plan = plan_of(
        build_monitor_rows(
            read_table(spark, awkward_dir, "frames"),
            inputs.road_pixels(spark, awkward_dir),
        )
    )
    assert (
        count_shuffles(plan) == 1
        and "BroadcastHashJoin" in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_shuffle_count(spark, awkward_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert (
        count_shuffles(plan) == EXPECTED_SHUFFLES[name]
        and plan.count("ArrowEvalPython") <= 1
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("archive_objects", "image"),
        ("offset_gaps", "msg_value"),
        ("late_frame_report", "objects"),
    ],
)
def test_unused_large_columns_are_pruned(spark, awkward_dir, plan_of, name, unread):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(QUERIES[name](spark, awkward_dir))
    )
    assert schemas and not any(f"{unread}:" in schema for schema in schemas)


def test_road_polygons_are_joined_to_boxes_only_above_broadcast_limit(
    spark, awkward_dir, plan_of
):
    boxes_df = inputs.boxes(spark, awkward_dir)
    road_tables = inputs.road_tables(spark, awkward_dir)
    broadcast_roads = build_road_lookup(*road_tables)
    inline_roads = build_road_lookup(*road_tables, limit_bytes=0)
    assert (
        "borders"
        not in re.search(
            "ArrowEvalPython.*", plan_of(with_road_overlap(boxes_df, broadcast_roads))
        )[0]
    )
    assert [
        dict(roads.cameras.dtypes)["road"] for roads in (broadcast_roads, inline_roads)
    ] == ["bigint", "binary"]
    assert collect_sorted_tuples(
        with_road_overlap(boxes_df, broadcast_roads)
    ) == collect_sorted_tuples(with_road_overlap(boxes_df, inline_roads))


def test_non_date_partitions_use_dynamic_partition_pruning(spark, output, plan_of):
    table = Table(
        "by_camera",
        "n bigint, camera string, date date",
        partition_by=("camera", "date"),
    )
    df = spark.range(3).selectExpr(
        "id AS n", "string(id) AS camera", "DATE'2025-03-03' AS date"
    )
    output.replace(table, df)
    pruned_df = output.read_near(table, df.filter("n = 1"))
    assert "dynamicpruning" in plan_of(pruned_df) and collect_sorted_tuples(
        pruned_df, "n"
    ) == [(1,)]


def test_camera_set_filter_is_pushed_down(spark, awkward_dir, plan_of):
    assert "PushedFilters: [In(camera_id" in plan_of(
        QUERIES["select_camera_set"](spark, awkward_dir)
    )


def test_message_filter_does_not_reparse_json(spark, awkward_dir, plan_of):
    assert (
        plan_of(QUERIES["delivery_audit"](spark, awkward_dir)).count("from_json") == 1
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of):
    df = spark.range(99)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        broadcast_join_df, shuffle_join_df = (
            df.join(lookup(spark.range(50), limit), "id") for limit in (10_000, 100)
        )
        assert "BroadcastHashJoin" in plan_of(
            broadcast_join_df
        ) and "Broadcast" not in plan_of(shuffle_join_df)
        assert broadcast_join_df.count() == shuffle_join_df.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark, tmp_path, plan_of):
    num_cores = spark.sparkContext.defaultParallelism
    if num_cores < 2:
        pytest.skip("there are no idle cores to spread to")
    df = spark.range(0, 100_000, numPartitions=1).selectExpr("md5(string(id)) AS text")
    writers = {
        "one_row_group": df.write,
        "one_split": df.write.option("parquet.block.size", 16_000),
        "a_file_per_core": df.repartition(num_cores).write,
    }
    for name, writer in writers.items():
        writer.parquet(str(tmp_path / name))
    assert [
        count_shuffles(
            plan_of(repartition_small_scan(spark.read.parquet(str(tmp_path / name))))
        )
        for name in writers
    ] == [1, 1, 0]
