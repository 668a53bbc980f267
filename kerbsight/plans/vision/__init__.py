"""Query plans for images, detectors and detector training."""
