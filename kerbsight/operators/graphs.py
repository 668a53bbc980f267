"""Root finding and connected components by pointer jumping: each self-join doubles the path length covered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import (
    new_temp_dir,
    checkpoint_rows,
    checkpoint_to_parquet,
    written,
)
from kerbsight.storage import Location


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given acyclic edges with one ``parent`` per node."""
    spark = edges.sparkSession
    edges = checkpoint_rows(edges)
    previous_checkpoint = None
    paths = edges.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS settled"
    )
    while not paths.filter("NOT settled").isEmpty():
        ancestors = paths.selectExpr(
            "node AS root", "struct(root, depth, settled) AS above"
        )
        extended_paths = (
            paths.filter("NOT settled")
            .join(ancestors, "root", "left")
            .selectExpr(
                "node",
                "coalesce(above.root, root) AS root",
                "depth + coalesce(above.depth, 0) AS depth",
                "coalesce(above.settled, true) AS settled",
            )
        )
        current_checkpoint = Location(spark, new_temp_dir(spark))
        paths = checkpoint_to_parquet(
            paths.filter("settled").unionByName(extended_paths), str(current_checkpoint)
        )
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = current_checkpoint
    return paths.drop("settled")


def _renamed(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined = rows.join(roots.selectExpr(f"node AS {column}", "root"), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(*rows.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, given edges between ``node`` and ``other``.

    The smallest node itself is omitted. Each node is contracted into its smallest neighbour, and the remaining edges
    are processed recursively. Edges are deduplicated before joining.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = checkpoint_rows(oriented_edges.filter("node != other").distinct())
    if edges.isEmpty():
        return edges.limit(0).withColumnRenamed("other", "component")
    roots = find_roots(edges.groupBy("node").agg(F.min("other").alias("parent")))
    with written(
        _renamed(_renamed(edges, "node", roots), "other", roots).filter("node != other")
    ) as contracted_edges:
        root_components = connected_components(contracted_edges)
    members = _renamed(
        roots.selectExpr("node", "root AS component"),
        "component",
        root_components.toDF("node", "root"),
    )
    return checkpoint_to_parquet(members.unionByName(root_components))
