"""Reference implementations of the corpus queries in plain DuckDB SQL, over the same tables."""

from pathlib import Path


def get_statement(name: str) -> str:
    """Return the SQL statement for the named query function."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
