"""Independent reference implementations of the reports, in plain DuckDB SQL over the input tables.

The queries prioritize clarity and correctness over performance. The tests compare the Spark plans against them,
and they can be used to verify a figure on a small extract without a cluster.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of all SQL statements, both report queries and their shared CTEs."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Return the named SQL statement with its transitive dependencies prepended as CTEs."""
    known_names, ctes = set(names()), {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in known_names and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
