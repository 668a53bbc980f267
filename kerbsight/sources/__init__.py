"""Data sources and sinks: tables, the frame topic, raw files and result stores."""
