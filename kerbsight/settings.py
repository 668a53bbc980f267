"""Camera network constants and default analysis settings."""

from dataclasses import dataclass

# Size of a full camera frame in pixels.
FRAME_WIDTH = 1280
FRAME_HEIGHT = 720

# Class names for ids 0-3. The live monitor uses MONITOR_CLASSES; batch reports and training sets use REPORT_CLASSES.
MONITOR_CLASSES = ("motorbike", "car", "bus", "container")
REPORT_CLASSES = ("motorcycle", "car", "bus", "truck")
CLASS_IDS = (0, 1, 2, 3)

# Sentinel track id for untracked boxes.
UNTRACKED_ID = -1

# Name and partition count of the frame topic.
TOPIC_NAME = "traffic_data"
TOPIC_PARTITIONS = 10

# Default pixel-to-metre homography for uncalibrated cameras: a 3 x 3 matrix in row-major order.
SHARED_HOMOGRAPHY = (-0.028, 0.0, 7.0, 0.0, 0.04, -22.0, 0.0, -0.012, 1.0)


@dataclass(frozen=True)
class MonitorRules:
    """Thresholds for the per-frame analysis."""

    crowded_above: float = 0.25
    jammed_above: float = 0.5
    pixels_per_metre: float = 20.0
    min_move_px: float = 2.0
    max_match_px: float = 400.0
    min_gap_seconds: float = 0.01
    max_gap_seconds: float = 20.0


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for a training job specification."""

    epochs: int = 10
    batch_size: int = 8
    img_size: int = 640


DEFAULT_RULES = MonitorRules()
DEFAULT_TRAINING = TrainingSettings()

# Number of messages required to trigger detector retraining.
RETRAIN_THRESHOLD = 1000
