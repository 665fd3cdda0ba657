"""CLI entry point for ``python -m cartilha`` and ``spark-submit cartilha/__main__.py``."""

from cartilha.cli import main

main()
