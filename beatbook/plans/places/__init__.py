"""Spatial analysis of incidents by block, street and map area."""
