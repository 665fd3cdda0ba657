"""Bronze layer: raw source data with lineage metadata (ingestion time and source)."""
