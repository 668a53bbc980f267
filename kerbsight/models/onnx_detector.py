"""Object detector backed by an ONNX model. Requires ``onnxruntime`` on the executors."""

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from kerbsight.imaging.detectors import Detector, DetectorLoader, Found


def build_onnx_detector_loader(
    spark: SparkSession, path: str, side: int = 640, min_confidence: float = 0.25
) -> DetectorLoader:
    """Distribute an ONNX model to the executors and return a loader for its detector.

    The model must accept one RGB image as a 1 x 3 x ``side`` x ``side`` float tensor with values from 0 to 1. It must
    return rows of (x1, y1, x2, y2, confidence, class) in input pixel coordinates, as models exported with built-in
    non-maximum suppression do.
    """
    spark.sparkContext.addFile(path)
    file_name = path.rpartition("/")[2]

    def load_detector() -> Detector:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(SparkFiles.get(file_name), options)
        input_name = session.get_inputs()[0].name

        def detect(images: np.ndarray) -> Found:
            _, height, width, _ = images.shape
            scale = side / max(height, width)
            rows, columns = (
                (np.arange(round(length * scale)) / scale).astype(int)
                for length in (height, width)
            )
            input_tensor = np.full((1, 3, side, side), 0.5, np.float32)
            detections = []
            for image_idx, image in enumerate(images):
                input_tensor[0, :, : len(rows), : len(columns)] = (
                    image[rows][:, columns].transpose(2, 0, 1) / 255
                )
                output = session.run(None, {input_name: input_tensor})[0].reshape(-1, 6)
                detections.append(
                    np.insert(
                        output[output[:, 4] >= min_confidence], 6, image_idx, axis=1
                    )
                )
            boxes = np.vstack(detections)
            corners = (boxes[:, :4] / scale).clip(0, [width, height, width, height])
            areas = (corners[:, 2:] - corners[:, :2]).prod(axis=1)
            return Found(
                boxes[:, 6].astype(int),
                boxes[:, 5].astype(int),
                boxes[:, 4],
                corners,
                areas,
            )

        return detect

    return load_detector
