"""Spark MLlib models trained on Gold data: target risk, next year's indicator forecast and municipality clustering."""
