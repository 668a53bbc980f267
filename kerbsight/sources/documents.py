"""MongoDB sink that serves result tables to dashboards. Requires the MongoDB Spark connector on the classpath."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from kerbsight.sources.warehouse import Table


@dataclass(frozen=True)
class DocumentStore:
    """A MongoDB database with one collection per result table. Writes upsert by key, so reruns are idempotent."""

    uri: str = field(repr=False)
    database: str = "traffic_db"

    def upsert(self, table: Table, updates_df: DataFrame) -> None:
        """Insert rows, replacing existing documents with the same key. A failed write fails the job."""
        options = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": table.name,
            "operationType": "replace",
            "idFieldList": ",".join(table.key),
        }
        updates_df.write.format("mongodb").mode("append").options(**options).save()
