"""Query plans for road polygons, road areas and bounding box positions on the road."""
