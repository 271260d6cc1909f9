"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each file in ``sql`` is written for clarity rather than scale, and the tests check the Spark plans
against them. A file may select from another by name after declaring it in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_FOLDER = files(__package__) / "sql"


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(entry.name.removesuffix(".sql") for entry in _FOLDER.iterdir())


def read_definition(name: str) -> str:
    """Build a self-contained SQL statement over the study tables, with dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = (_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    load_with_dependencies(dependency)
            sql_by_name[cte_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
