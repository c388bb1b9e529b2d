"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

The statements favor obvious correctness over speed: they compare every pair of products and sort
whole groups. A file's first line may declare dependencies as ``-- uses: a, b``; these are prepended
as common table expressions. The ``steps`` folder holds fragments that are not standalone queries.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    *dependencies, (_, body) = _load_with_dependencies(name).items()
    if not dependencies:
        return body
    ctes = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8").strip()
    first_line = sql.partition("\n")[0]
    dependencies: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            dependencies |= _load_with_dependencies(dependency.strip())
    return dependencies | {name: sql}
