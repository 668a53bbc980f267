"""Health metrics for frame producers and streaming jobs."""
