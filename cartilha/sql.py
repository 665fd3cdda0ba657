"""Reference DuckDB SQL that specifies the expected result of each query.

Each statement is stored in the ``sql`` directory of its query's package, is named after the query function, and
reads views named after the source tables. The statements favor readability over performance and share no code
with the Spark jobs, so tests can compare the two implementations. The jobs never run them.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\.(\w+)\}")


def load_statement(package: str, name: str) -> str:
    """Load a SQL statement and expand its includes."""
    return expand_includes(
        (files(f"cartilha.{package}") / "sql" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
    )


def expand_includes(sql: str) -> str:
    """Replace each ``${package.name}`` with the referenced statement as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(*match.groups())})", sql
    )
