"""Independent DuckDB SQL implementations of the queries, over views named after the tables.

A file named after a query produces that query's full result. The other files are shared
fragments, which a statement includes with ``{{name}}``.
"""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Load a SQL file, recursively expanding its includes as subqueries."""
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    filenames = (entry.name for entry in files(__package__).iterdir())
    stems = sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
    return {stem: load_statement(stem) for stem in stems}
