"""Load folders of road geometry and training result files into input tables, with an audit row per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.operators import geometry, training_logs
from kerbsight.schemas import SCHEMAS
from kerbsight.sources import files
from kerbsight.sources.warehouse import Table, Warehouse

ROAD_GEOMETRY = Table("road_geometry", f"{SCHEMAS['road_geometry']}, size_bytes bigint")
TRAINING_LOGS = Table("training_logs", f"{SCHEMAS['training_logs']}, size_bytes bigint")
INPUT_FILES = Table(
    "input_files",
    "kind string, name string, size_bytes bigint, text_sha256 string, records int, status string",
)


def _build_file_audit(
    kind: str,
    files_df: DataFrame,
    name_col: str,
    text_col: str,
    record_counts: DataFrame,
) -> DataFrame:
    return (
        files_df.withColumn("text_sha256", F.sha2(text_col, 256))
        .join(record_counts, name_col)
        .selectExpr(
            f"'{kind}' AS kind",
            f"{name_col} AS name",
            "size_bytes",
            "text_sha256",
            "records",
            "CASE WHEN size_bytes = 0 THEN 'empty' WHEN records = 0 THEN 'unusable' ELSE 'ok' END AS status",
        )
    )


def load_input_folders(
    output: Warehouse, road_folder: str | None = None, result_folder: str | None = None
) -> DataFrame:
    """Load one or both folders into :data:`ROAD_GEOMETRY` and :data:`TRAINING_LOGS` for downstream jobs.

    Returns :data:`INPUT_FILES`, which lists each loaded file with its shape or data line count and a status of ``ok``,
    ``empty`` or ``unusable``. Malformed file content never fails the job.
    """
    if road_folder:
        output.replace(
            ROAD_GEOMETRY, files.read_road_geometry(output.spark, road_folder)
        )
    if result_folder:
        output.replace(
            TRAINING_LOGS, files.read_training_logs(output.spark, result_folder)
        )
    roads = output.read(ROAD_GEOMETRY)
    results = output.read(TRAINING_LOGS)
    shape_counts = geometry.parse_geometry(roads).selectExpr(
        "geometry_file", "size(shapes) AS records"
    )
    line_counts = training_logs.run_documents(results).selectExpr(
        "run_id", "total_epochs AS records"
    )
    road_audit = _build_file_audit(
        "road", roads, "geometry_file", "json_text", shape_counts
    )
    output.replace(
        INPUT_FILES,
        road_audit.union(
            _build_file_audit("result", results, "run_id", "csv_text", line_counts)
        ),
    )
    return output.read(INPUT_FILES)
