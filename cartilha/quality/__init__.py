"""Data quality reports on missing, duplicate, out-of-range and inconsistent data. Violations never fail a run."""
