"""Bronze, Silver and Gold data jobs for a yearly school literacy assessment, on Apache Spark."""

__version__ = "0.1.0"
