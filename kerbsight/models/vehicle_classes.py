"""Gaussian vehicle classifier based on bounding box position, size and colour, with one Gaussian per class.

Training is a single aggregation that computes the count, mean and covariance of each class's examples.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import lookup
from kerbsight.imaging.decoding import try_decode
from kerbsight.operators.archive import ARCHIVE_KEY, filter_valid_records
from kerbsight.operators.dataset import HOLDOUT
from kerbsight.operators.images import is_jpeg_enabled
from kerbsight.operators.ordered import top_n_per_group
from kerbsight.settings import CLASS_IDS
from kerbsight.sources.warehouse import Table

# Perspective scales a vehicle's size with its y coordinate, so y, width and height are log-transformed.
FEATURES = ("x", "log_y", "log_w", "log_h", "red", "green", "blue")

CLASS_MODEL = Table(
    "vehicle_class_model",
    "class_id int, examples bigint, mean array<double>, covariance array<double>",
)

# Added to the covariance diagonal to keep it invertible for classes with few or identical examples.
_VARIANCE_FLOOR = 1e-3


def with_holdout_flag(
    archive: DataFrame, max_records: int = HOLDOUT, divisor: int = 5
) -> DataFrame:
    """Add ``held_out``: true for the first ``1 / divisor`` of a camera's records by image id, up to ``max_records``."""
    quotas = archive.groupBy("camera_id").agg(
        F.ceil(F.count("*") / divisor).alias("quota")
    )
    cutoffs = (
        top_n_per_group(
            archive.select(*ARCHIVE_KEY), ["camera_id"], ["image_id"], max_records
        )
        .join(quotas, "camera_id")
        .filter("rank <= quota")
        .groupBy("camera_id")
        .agg(F.max("image_id").alias("border"))
    )
    return archive.join(lookup(cutoffs), "camera_id").selectExpr(
        "* EXCEPT (border)", "image_id <= border AS held_out"
    )


def _extract_box_features(pixels: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Extract features for one image's [x, y, w, h] boxes. Colour is the median of a 3x3 grid around the centre."""
    height, width, _ = pixels.shape
    x, y, w, h = boxes.clip(-1, 2).T
    offsets = np.array([-0.25, 0, 0.25])
    rows = (
        ((y[:, None] + h[:, None] * offsets) * height).clip(0, height - 1).astype(int)
    )
    columns = (
        ((x[:, None] + w[:, None] * offsets) * width).clip(0, width - 1).astype(int)
    )
    colours = np.sort(
        pixels[rows[:, :, None], columns[:, None, :]].reshape(len(boxes), 9, 3), axis=1
    )[:, 4]
    return np.column_stack([x, *np.log(np.maximum([y, w, h], 0.005)), colours / 255])


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch], jpeg: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        feature_blocks = [np.empty((0, 3 + len(FEATURES)))]
        for row_idx, (image, boxes) in enumerate(
            zip(batch["image"].to_pylist(), batch["boxes"].to_pylist())
        ):
            if (pixels := try_decode(image, jpeg)) is not None:
                labels = np.array([box[:5] for box in boxes])
                id_columns = [
                    np.full(len(labels), row_idx),
                    np.arange(len(labels)),
                    np.trunc(labels[:, 0]),
                ]
                feature_blocks.append(
                    np.column_stack(
                        [*id_columns, _extract_box_features(pixels, labels[:, 1:])]
                    )
                )
        matrix = np.concatenate(feature_blocks)
        row_indices, object_indices, class_ids, *features = matrix[
            np.isin(matrix[:, 2], CLASS_IDS)
        ].T
        records = batch.drop_columns(["image", "boxes"]).take(row_indices.astype(int))
        new_columns = [
            object_indices.astype(np.int32),
            class_ids.astype(np.int32),
            *features,
        ]
        yield pa.record_batch(
            [*records.columns, *new_columns],
            [*records.schema.names, "object_idx", "class_id", *FEATURES],
        )


def build_box_examples(archive: DataFrame) -> DataFrame:
    """Return one feature row per labelled box of a known class in a decodable image, with the record's other columns."""
    features_ddl = ", ".join(f"{name} double" for name in FEATURES)
    schema = f"{archive.drop('image', 'boxes').schema.toDDL()}, object_idx int, class_id int, {features_ddl}"
    extract_features = partial(_extract_feature_batches, jpeg=is_jpeg_enabled(archive))
    return (
        filter_valid_records(archive)
        .filter("array_size(boxes) > 0")
        .mapInArrow(extract_features, schema)
    )


def fit_class_model(examples: DataFrame) -> DataFrame:
    """Fit one Gaussian per class and return the parameters as :data:`CLASS_MODEL` rows."""
    means = ", ".join(f"avg({name})" for name in FEATURES)
    covariances = ", ".join(
        f"avg({min(a, b)} * {max(a, b)}) - avg({a}) * avg({b})"
        for a in FEATURES
        for b in FEATURES
    )
    return examples.groupBy("class_id").agg(
        F.count("*").alias("examples"),
        F.expr(f"array({means}) AS mean"),
        F.expr(f"array({covariances}) AS covariance"),
    )


def _log_likelihood_sql(
    num_examples: int, mean: list[float], covariance: list[float]
) -> str:
    """Build the SQL for a class's log prior plus log density, up to a constant shared by all classes."""
    dim = len(FEATURES)
    whitening = np.linalg.inv(
        np.linalg.cholesky(
            np.reshape(covariance, (dim, dim)) + _VARIANCE_FLOOR * np.eye(dim)
        )
    )
    squares = []
    for weights in whitening:
        terms = [
            f"{weight}D * {name}" for weight, name in zip(weights, FEATURES) if weight
        ]
        squares.append(f"pow({' + '.join(terms)} + {-weights @ mean}D, 2)")
    return f"{np.log(num_examples) + np.log(np.diag(whitening)).sum()}D - ({' + '.join(squares)}) / 2"


def with_predicted_class(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most probable class and its probability as ``predicted_class`` and ``score``; null for an empty model."""
    classes = sorted(model.take(len(CLASS_IDS)))
    if not classes:
        return examples.selectExpr(
            "*", "int(NULL) AS predicted_class", "double(NULL) AS score"
        )
    scores_sql = ", ".join(
        f"struct({_log_likelihood_sql(*moments)} AS fit, {class_id} AS id)"
        for class_id, *moments in classes
    )
    return (
        examples.selectExpr("*", f"array({scores_sql}) AS votes")
        .selectExpr("*", "array_max(votes) AS best")
        .selectExpr(
            *examples.columns,
            "best.id AS predicted_class",
            "round(1 / aggregate(votes, 0D, (sum, vote) -> sum + exp(vote.fit - best.fit)), 6) AS score",
        )
    )
