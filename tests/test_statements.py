"""Tests that each query matches its DuckDB reference SQL, where one exists."""

import pytest

from kerbsight.operators import groups
from kerbsight.plans.catalog import QUERIES
from kerbsight.plans.statements import has_statement
from tests.comparing import assert_matches_reference_sql, run_checks_concurrently


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    return run_checks_concurrently(
        request,
        lambda name: assert_matches_reference_sql(
            QUERIES[name](spark, data_dir), name, data_dir
        ),
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "previous_frame",
        "nearest_previous_box",
        "backfill_monitor",
        "congestion_episodes",
        "build_detections",
        "track_speeds",
        "line_crossing_flow",
        "stopped_vehicles",
        "window_class_stats",
        "thinned_positions",
    ],
)
def test_splitting_skewed_groups_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(groups, "CROWDED_ROWS", 2)
    assert_matches_reference_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
