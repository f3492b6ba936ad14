"""Shared corpus utilities: word splitting, tiled comparisons, link graphs and materialization."""
