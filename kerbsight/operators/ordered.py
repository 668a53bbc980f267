"""Running aggregates over ordered groups of any size.

A window partitioned only by camera would sort all of that camera's rows in one task. Instead, each group is split into
*chunks* of consecutive rows. Every chunk is aggregated to one row, those partial aggregates are accumulated, and each
chunk then runs its own window, seeded with the aggregate of the preceding chunks. No task processes more than a chunk,
or one row per chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

RunningAggregate = tuple[Callable[[str], Column], Column]

_ROWS_PER_CHUNK = 250_000
_MIN_CHUNKS = 96
_MAX_CHUNKS = 65_536


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    reverse: bool = False,
    **agg_specs: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all strictly preceding rows with the same keys; they are null for a group's first row.

    ``chunk`` must be non-decreasing within a group sorted by ``order_by`` (ascending, nulls first). ``agg_specs`` maps
    each new column name to a pair of ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate. To get the previous
    row, take the maximum of a struct that begins with the order columns. With ``reverse``, the aggregates cover the
    following rows instead.
    """
    direction = F.desc if reverse else F.asc
    frame_bounds = (Window.unboundedPreceding, -1)
    values = df.withColumns(
        {"_chunk": chunk} | {name: value for name, (_, value) in agg_specs.items()}
    )
    aggregates = {name: agg_func(name) for name, (agg_func, _) in agg_specs.items()}

    chunk_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_chunk"))
        .rowsBetween(*frame_bounds)
    )
    seed_rows = (
        values.groupBy(*keys, "_chunk")
        .agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
            F.lit(True).alias("_carried"),
        )
        .withColumns(
            {
                name: aggregate.over(chunk_window)
                for name, aggregate in aggregates.items()
            }
        )
    )
    row_window = (
        Window.partitionBy("_chunk", *keys)
        .orderBy(F.desc("_carried"), *map(direction, order_by))
        .rowsBetween(*frame_bounds)
    )
    return (
        values.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: aggregate.over(row_window) for name, aggregate in aggregates.items()}
        )
        .filter("_carried IS NULL")
        .drop("_chunk", "_carried")
    )


def chunk_by_counter(counter_col: str) -> Column:
    """Bucket an increasing counter, such as an offset or batch ID, into chunks of 65,536 values."""
    return F.shiftright(counter_col, 16)


def build_range_chunker(
    like: DataFrame,
    columns: Sequence[str],
    rows_per_chunk: int = _ROWS_PER_CHUNK,
    min_chunks: int = _MIN_CHUNKS,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``chunk``, splitting rows distributed as in ``like`` into ranges of similar size.

    ``columns`` lists the keys followed by the order columns. Range boundaries come from a random sample of bounded
    size. They only affect how the work is partitioned, never the result.
    """
    sort_key_sql = f"struct({', '.join(columns)})"
    sort_keys = like.selectExpr(f"{sort_key_sql} AS border")
    row_count = sort_keys.count()
    target_chunks = min(max(row_count // rows_per_chunk, min_chunks), _MAX_CHUNKS)
    sample = sort_keys.sample(target_chunks / max(row_count, 4 * target_chunks), seed=0)
    boundaries_json, num_boundaries = sample.selectExpr(
        "to_json(collect_list(border))", "count(*)"
    ).first()
    boundaries = F.sort_array(
        F.from_json(
            F.lit(boundaries_json), ArrayType(sort_keys.schema["border"].dataType)
        )
    )

    def with_chunk(df: DataFrame) -> DataFrame:
        # Binary search for the number of boundaries at or before each row, one step per projection.
        chunk_idx = F.lit(0)
        sort_key = F.expr(sort_key_sql)
        for bit in reversed(range(max(num_boundaries, 1).bit_length())):
            candidate_idx = chunk_idx + (1 << bit)
            should_advance = F.try_element_at(boundaries, candidate_idx) <= sort_key
            df = df.withColumn(
                "chunk", F.when(should_advance, candidate_idx).otherwise(chunk_idx)
            )
            chunk_idx = F.col("chunk")
        return df

    return with_chunk


def with_balanced_chunk(
    df: DataFrame, columns: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Add ``chunk`` using :func:`build_range_chunker`. Pass ``like`` to sample a similar table that is cheaper to read."""
    return build_range_chunker(df if like is None else like, columns)(df)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, as a 64-bit integer."""
    counted = with_preceding_aggregates(
        df, keys, order_by, chunk, **{output_col: (F.sum, F.lit(1))}
    )
    return counted.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def with_balanced_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Like :func:`with_row_number`, for orderings with no natural chunk expression, such as by a string column."""
    return with_row_number(
        with_balanced_chunk(df, [*keys, *order_by]),
        keys,
        order_by,
        F.col("chunk"),
        output_col,
    ).drop("chunk")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``. The ordering must have no ties.

    A first pass takes the top rows within buckets of input partitions, so that a large group does not send ``n`` rows
    from every input partition to a single task.
    """
    df = df.withColumn("_share", F.spark_partition_id() % 1024)
    for partition_cols in ([*keys, "_share"], keys):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn("rank", rank).filter(f"rank <= {n}")
    return df.drop("_share")
