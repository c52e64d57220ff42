"""Geospatial analyses of depots, grid cells, roads and proximity between trucks."""
