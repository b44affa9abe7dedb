"""Readers: plain text tables, point text files, GeoJSON, shapefiles."""
