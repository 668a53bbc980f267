"""Per-frame analysis and summary queries."""
