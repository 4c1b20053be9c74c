"""DuckDB SQL reference queries: simple, unoptimised implementations that share no logic with the Spark code."""

import re
from importlib.resources import files

# A statement includes another as a subquery with a {{name}} placeholder.
INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_statement_names() -> list[str]:
    """Return the sorted statement names accepted by :func:`load_statement`."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in (files(__package__) / "sql").iterdir()
    )


def load_statement(name: str) -> str:
    """Load a SQL statement and expand its includes so that it depends only on the source tables."""
    return expand_includes(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement as a subquery."""
    return INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
