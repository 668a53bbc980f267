"""Models trained on traffic data. Each model is a small set of statistics that Spark aggregates from the examples."""
