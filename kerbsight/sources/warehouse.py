"""Result tables stored as plain Parquet directories, written so that interrupted jobs can be safely rerun."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbsight.execution import lookup, checkpoint_rows
from kerbsight.sources.tables import create_empty_df
from kerbsight.storage import Location

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition columns whose cardinality depends on the time range, not on data volume.
_TIME_PARTITION_COLUMNS = ("date", "hour")

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A result table definition: schema, primary key and file layout.

    Rows are rebalanced by ``cluster_by`` before writing to avoid small files; adaptive query execution splits any
    partition that is too large for one task.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"

    @property
    def names(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.columns).names

    @property
    def places(self) -> list[str]:
        """The partition columns derived from row data, which excludes the ingestion ``batch`` column."""
        return [name for name in self.partition_by if name != "batch"]


def filter_null_safe_matches(
    df: DataFrame, keys_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi-join (or anti-join) ``df`` to ``keys_df`` on all columns of ``keys_df``, using null-safe equality."""
    renamed_df = keys_df.toDF(*[f"_other_{name}" for name in keys_df.columns])
    return df.join(
        renamed_df,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in keys_df.columns],
        how,
    )


def _list_partition_dirs(
    df: DataFrame, partition_cols: Sequence[str], literal_cols: Sequence[str]
) -> list[str]:
    """Return the distinct partition paths of ``df``, with a wildcard for columns not in ``literal_cols``."""
    value_exprs = {
        name: (
            f"coalesce(string({name}), '{_NULL_PARTITION}')"
            if name in literal_cols
            else "'*'"
        )
        for name in partition_cols
    }
    path_exprs = [f"'{name}=' || {value}" for name, value in value_exprs.items()]
    return df.selectExpr(
        f"collect_set(concat_ws('/', {', '.join(path_exprs)}))"
    ).first()[0]


class Warehouse:
    """A directory with one subdirectory per result table. Concurrent writers to the same table are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, str(root))

    def holds(self, table: Table) -> bool:
        """Return whether the table exists."""
        return (self.root / table.name).exists()

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self._load(table, self.root / table.name)

    def read_batch(self, table: Table, batch_id: str) -> DataFrame:
        """Read one appended batch without listing the directories of other batches."""
        path_parts = [
            f"batch={batch_id}" if name == "batch" else f"{name}=*"
            for name in table.partition_by
        ]
        return self._load(table, self.root / table.name, "/".join(path_parts))

    def read_since(self, table: Table, start_hour: int) -> DataFrame:
        """Read a table partitioned by ``hour`` from ``start_hour`` onwards, without listing earlier partitions."""
        table_dir = self.root / table.name
        hour_dirs = [
            name
            for name in table_dir.names()
            if name.startswith("hour=") and int(name[5:]) >= start_hour
        ]
        return (
            self._load(table, table_dir, "{" + ",".join(hour_dirs) + "}")
            if hour_dirs
            else create_empty_df(self.spark, table.columns)
        )

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the stored partitions that match the partition values in ``df``, across all batches.

        Date and hour partitions are pruned by path, before file listing. Other partition columns are pruned by a join.
        """
        if not table.places or not self.holds(table):
            return self.read(table)
        partition_dirs = _list_partition_dirs(df, table.places, _TIME_PARTITION_COLUMNS)
        if not partition_dirs:
            return create_empty_df(self.spark, table.columns)
        existing_df = self._load(
            table, self.root / table.name, "{" + ",".join(partition_dirs) + "}"
        )
        non_time_cols = [
            name for name in table.places if name not in _TIME_PARTITION_COLUMNS
        ]
        if not non_time_cols:
            return existing_df
        partitions_df = lookup(df.select(*table.places).distinct())
        for name in non_time_cols:
            # Dynamic partition pruning requires a plain equality condition and a filter on the other side of the join.
            partition_value = F.expr(f"coalesce(string({name}), '{_NULL_PARTITION}')")
            values_df = partitions_df.select(partition_value.alias("_folder")).filter(
                "_folder != ''"
            )
            existing_df = existing_df.join(
                values_df, partition_value == F.col("_folder"), "semi"
            )
        return filter_null_safe_matches(existing_df, partitions_df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. An unpartitioned table is overwritten in full."""
        self._save(table, self._clustered(table, df), self.root / table.name, "dynamic")

    def append(self, table: Table, df: DataFrame, batch_id: str) -> None:
        """Append a batch to a table partitioned by ``batch``. Rerunning with the same ``batch_id`` overwrites it."""
        self.replace(table, df.withColumn("batch", F.lit(batch_id)))

    def upsert(self, table: Table, updates_df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key."""
        updates_df = updates_df.select(*table.names)
        self.merge(
            table,
            updates_df,
            lambda old, new: filter_null_safe_matches(
                old, new.select(*table.key), "anti"
            ).unionByName(new),
        )

    def merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        txn_id: str | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        New partitions are fully staged before they replace the old ones, and a merge interrupted after staging is
        completed by the next merge. Passing a ``txn_id`` makes the merge idempotent: each id is applied only once.
        """
        self.complete_merges(table)
        journal_dir = self._journal(table)
        txn_id = txn_id or uuid.uuid4().hex
        if (journal_dir / "done" / txn_id).exists():
            return
        if not self.holds(table) or (journal_dir / "first" / txn_id).exists():
            # A new table has no data to protect, so skip staging. The marker lets a retry redo the initial write.
            (journal_dir / "first" / txn_id).write()
            self.replace(
                table, merge_fn(create_empty_df(self.spark, table.columns), updates_df)
            )
            (journal_dir / "done" / txn_id).write()
            return
        updates_df = checkpoint_rows(updates_df)
        self._rewrite(
            table, merge_fn(self.read_near(table, updates_df), updates_df), txn_id
        )

    def exchange(
        self,
        table: Table,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        txn_id: str | None = None,
    ) -> None:
        """Delete the rows matching ``deletes_df`` and insert ``inserts_df``, with the same guarantees as a merge.

        ``deletes_df`` must contain the table's partition columns and any other columns that identify the rows to
        delete. Call :meth:`complete_merges` before deriving either DataFrame from the table itself.
        """
        self.complete_merges(table)
        if not txn_id and not self.holds(table):
            self.replace(table, inserts_df)
        elif not txn_id or not (self._journal(table) / "done" / txn_id).exists():
            deletes_df = checkpoint_rows(deletes_df)
            inserts_df = checkpoint_rows(inserts_df.select(*table.names))
            existing_df = self.read_near(
                table,
                deletes_df.select(*table.places).union(
                    inserts_df.select(*table.places)
                ),
            )
            merged_df = filter_null_safe_matches(
                existing_df, deletes_df, "anti"
            ).unionByName(inserts_df)
            self._rewrite(table, merged_df, txn_id or uuid.uuid4().hex, existing_df)

    def complete_merges(self, table: Table) -> None:
        """Commit any merges that are fully staged but not yet marked as done."""
        journal_dir = self._journal(table)
        table_dir = self.root / table.name
        for txn_id in (journal_dir / "staged").names():
            staging_dir = journal_dir / "staged" / txn_id
            done_marker = journal_dir / "done" / txn_id
            if (staging_dir / "_complete").exists() and not done_marker.exists():
                empty_df = create_empty_df(self.spark, table.columns).drop(
                    *table.places
                )
                for partition_dir in (
                    (staging_dir / "_vacated").read().decode().splitlines()
                ):
                    subpartition_cols = table.partition_by[len(table.places) :]
                    empty_df.write.mode("overwrite").partitionBy(
                        *subpartition_cols
                    ).save(str(table_dir / partition_dir), table.format)
                self._save(table, self._load(table, staging_dir), table_dir, "dynamic")
                done_marker.write()

    def _rewrite(
        self,
        table: Table,
        df: DataFrame,
        txn_id: str,
        existing_df: DataFrame | None = None,
    ) -> None:
        """Stage and commit the partitions in ``df``, truncating partitions of ``existing_df`` that have no rows left."""
        staging_dir = self._journal(table) / "staged" / txn_id
        dirs_to_truncate = []
        self._save(table, self._clustered(table, df), staging_dir, "static")
        if existing_df is not None:
            old_df, new_df = (
                side.select(*table.partition_by).distinct()
                for side in (existing_df, self._load(table, staging_dir))
            )
            dirs_to_truncate = _list_partition_dirs(
                old_df.subtract(new_df), table.places, table.places
            )
        (staging_dir / "_vacated").write("\n".join(dirs_to_truncate))
        (staging_dir / "_complete").write()
        self.complete_merges(table)
        staging_dir.discard()

    def _journal(self, table: Table) -> Location:
        return self.root / "_journal" / table.name

    def _load(
        self, table: Table, folder: Location, partition_glob: str = ""
    ) -> DataFrame:
        if not (folder / partition_glob).exists():
            return create_empty_df(self.spark, table.columns)
        reader = self.spark.read.schema(table.columns).option("basePath", str(folder))
        return reader.load(str(folder / partition_glob), table.format).selectExpr(
            *table.names
        )

    @staticmethod
    def _clustered(table: Table, df: DataFrame) -> DataFrame:
        df = df.selectExpr(*table.names)
        return df.hint("rebalance", *table.cluster_by) if table.cluster_by else df

    @staticmethod
    def _save(
        table: Table, df: DataFrame, folder: Location, overwrite_mode: str
    ) -> None:
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*table.partition_by).save(str(folder), table.format)
