"""Pipeline monitoring: event volume, schema and score drift, and storage costs."""
