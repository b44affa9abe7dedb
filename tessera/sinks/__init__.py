"""Writers: GeoJSON lines and collections, shapefile sets, PNG tiles."""
