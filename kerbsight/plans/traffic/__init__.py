"""Query plans for detections, tracks and the reports derived from them."""
