"""Column expressions: geometry boxes, web mercator, box text, tile text."""
