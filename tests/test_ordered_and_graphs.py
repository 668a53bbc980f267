"""Test the operators that replace whole-partition window functions and recursive queries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbsight.operators import graphs, groups, ordered
from kerbsight.operators.graphs import connected_components, find_roots
from tests.comparing import collect_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have a null key and most of those share one name."""
    return spark.range(0, 30_000, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 7) AS key",
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 3 > 0 THEN 'same' ELSE md5(string(id)) END AS name",
        "nullif(hash(id) % 1000, 3) AS value",
    )


@pytest.mark.parametrize("reverse", [False, True])
def test_chunked_aggregates_match_window_aggregates(skewed, reverse):
    aggs = {
        "total": (F.sum, F.col("value")),
        "most": (F.max, F.col("value")),
        "least": (F.min, F.col("name")),
    }
    chunked_df = ordered.with_balanced_chunk(skewed, ["key", "name", "id"])
    actual_df = ordered.with_preceding_aggregates(
        chunked_df, ["key"], ["name", "id"], F.col("chunk"), reverse, **aggs
    ).drop("chunk")
    sort_cols = [F.desc(name) if reverse else F.asc(name) for name in ("name", "id")]
    window = (
        Window.partitionBy("key")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {name: agg_func(value).over(window) for name, (agg_func, value) in aggs.items()}
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_balanced_chunks_split_hot_keys_and_values(skewed):
    chunk_sizes_df = (
        ordered.with_balanced_chunk(skewed, ["key", "name", "id"])
        .groupBy("chunk")
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 3_000


def test_is_skewed_flags_only_groups_above_threshold(skewed, monkeypatch):
    assert not groups.is_skewed(skewed, "key")
    monkeypatch.setattr(groups, "CROWDED_ROWS", 5_000)
    assert groups.is_skewed(skewed, "key")
    assert not groups.is_skewed(skewed.filter("key IS NOT NULL"), "key")


def test_top_n_per_group_matches_row_number(skewed):
    ranked_df = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("name", "id"))
    )
    assert collect_sorted_tuples(
        ordered.top_n_per_group(skewed, ["key"], ["name", "id"], 9)
    ) == collect_sorted_tuples(ranked_df.filter("rank <= 9"))


def test_find_roots_resolves_long_chain(spark):
    edges_df = (
        spark.range(1, 70)
        .filter("id != 66")
        .selectExpr("id AS node", "id - 1 AS parent")
    )
    expected = [(node, 0, node) for node in range(1, 66)] + [
        (node, 66, node - 66) for node in range(67, 70)
    ]
    roots_df = find_roots(edges_df)
    assert collect_sorted_tuples(roots_df) == expected
    estimated_bytes = int(
        roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert (
        estimated_bytes.bit_length() <= 20
    ), "the size estimate grows from pass to pass"


def test_connected_components_of_randomly_numbered_paths(spark):
    nodes = random.Random(1).sample(range(60), 60)
    paths = [nodes[:45], nodes[45:58], nodes[58:]]
    edges = [pair for path in paths for pair in zip(path, path[1:])] + [
        (nodes[0], nodes[0]),
        (nodes[9], nodes[3]),
    ]
    expected = sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )
    assert (
        collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "node int, other int"))
        )
        == expected
    )


def test_connected_components_deduplicates_edges_before_join(spark, monkeypatch):
    join_row_counts = []
    original_renamed = graphs._renamed
    monkeypatch.setattr(
        graphs,
        "_renamed",
        lambda df, *args: join_row_counts.append(df.count())
        or original_renamed(df, *args),
    )
    edges_df = spark.createDataFrame(
        [(1, 0), (0, 1), (2, 1)] * 100, "node int, other int"
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == [(1, 0), (2, 0)]
    assert max(join_row_counts) == 2
