"""Pipelines that span the medallion layers, with per-stage run logging."""
