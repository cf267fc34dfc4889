"""Build self-contained DuckDB queries from the SQL definitions stored alongside the jobs.

A definition references the input tables by name. Dependencies on other definitions are declared
in a comment: `-- uses: clean_orders, city_region_merge`.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_definition_sql(name: str) -> str:
    """Build a single query that computes the named definition from the input tables."""
    return with_dependencies(definition_files()[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Return the query with its direct and transitive dependencies prepended as CTEs."""
    sql_by_name = {
        name: path.read_text(encoding="utf-8")
        for name, path in definition_files().items()
    }

    def resolve_dependencies(query: str) -> Iterator[str]:
        for names in _USES_PATTERN.findall(query):
            for name in names.split(", "):
                yield from resolve_dependencies(sql_by_name[name])
                yield name

    ctes = [
        f"{name} AS MATERIALIZED (\n{sql_by_name[name]})"
        for name in dict.fromkeys(resolve_dependencies(sql))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql
