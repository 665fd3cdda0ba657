"""Data sources and sinks: source folders, landing folders and catalog tables."""
