"""Skew-aware window operations for groups that are normally small, such as a track or ten minutes of one camera.

A stuck clock, or a producer that keeps resending one frame, can still put a large share of a table into a single
group, so every input is checked for skew. Without skew, a plain window and a single shuffle are used. Skewed inputs
get the same results from the chunked implementation in :mod:`kerbsight.operators.ordered`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbsight.operators.ordered import (
    RunningAggregate,
    with_balanced_chunk,
    with_preceding_aggregates,
)

# Skew threshold: a group with more rows than this is too large for one task.
CROWDED_ROWS = 1_000_000


def is_skewed(df: DataFrame, *keys: Column | str) -> bool:
    """Return whether any group has too many rows for one task, estimated from a small random sample."""
    fraction = min(100 / CROWDED_ROWS, 1.0)
    sample_counts = df.sample(fraction, seed=0).groupBy(*keys).count()
    return not sample_counts.filter(F.col("count") > CROWDED_ROWS * fraction).isEmpty()


@dataclass(frozen=True)
class GroupedWindow:
    """Window operations partitioned by ``keys``. The ``order`` columns must have no ties within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    crowded: bool

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _chunked(self, df: DataFrame) -> DataFrame:
        return with_balanced_chunk(df, [*self.keys, *self.order])

    def _with_earlier(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        return with_preceding_aggregates(
            self._chunked(df), self.keys, self.order, F.col("chunk"), **aggregates
        ).drop("chunk")

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the given columns from the preceding row; null for a group's first row."""
        values = F.struct(*columns)
        if not self.crowded:
            return df.withColumn("previous", F.lag(values).over(self._window))
        lagged = self._with_earlier(
            df, previous=(F.max, F.struct(*self.order, values.alias("values")))
        )
        return lagged.withColumn("previous", F.col("previous.values"))

    def with_count(self, df: DataFrame, name: str, condition: Column) -> DataFrame:
        """Add a running count, including the current row, of rows matching ``condition``, which must not be null."""
        if not self.crowded:
            running_window = self._window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return df.withColumn(name, F.count_if(condition).over(running_window))
        counted = self._with_earlier(df, **{name: (F.sum, condition.cast("int"))})
        return counted.withColumn(
            name, F.coalesce(name, F.lit(0)) + condition.cast("int")
        )

    def with_overall(self, df: DataFrame, name: str, aggregate: Column) -> DataFrame:
        """Add an aggregate over each row's whole group. The keys must not be null."""
        if not self.crowded:
            return df.withColumn(name, aggregate.over(Window.partitionBy(*self.keys)))
        chunked = self._chunked(df)
        chunk_key = [*self.keys, "chunk"]
        per_group = df.groupBy(*self.keys).agg(aggregate.alias(name))
        per_chunk = (
            chunked.select(*chunk_key).distinct().join(per_group, list(self.keys))
        )
        return chunked.join(per_chunk, chunk_key).drop("chunk")
