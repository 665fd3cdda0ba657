"""The ready-made jobs by name: the public functions of each package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "quality",
    "streaming",
    "estimates",
    "models",
    "monitoring",
    "plans",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job under a name such as ``gold.region_gap``. Each takes a session and the data to work on."""
    jobs = {}
    for package in PACKAGES:
        module = import_module(f"cartilha.{package}.queries")
        for name, member in vars(module).items():
            if (
                isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[f"{package}.{name}"] = member
    return jobs
