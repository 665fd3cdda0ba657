"""Silver layer: typed, deduplicated tables enriched from the directory lookup tables."""
