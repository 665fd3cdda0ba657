"""Gold layer: tables for dashboards, policy analysis and models, built from the Silver students and targets.

Students are aggregated by municipality before any join or window, so even the largest municipality is reduced to
one row per year. Functions that take a ``directory`` expect ``silver.indicators.municipality_directory``.
"""
