"""DataFrame operators over feature, catalogue and request tables."""
