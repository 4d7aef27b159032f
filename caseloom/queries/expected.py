"""Independent DuckDB SQL reference implementations that define each query's expected result."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def list_sql_queries(folder: Path = SQL_FOLDER) -> list[str]:
    """List the query names with a SQL file, skipping shared fragments (underscore prefix)."""
    return sorted(path.stem for path in folder.glob("[!_]*.sql"))


def load_expected_sql(name: str, *folders: Path) -> str:
    """Load the SQL for ``name`` from ``folders`` or this package, expanding ``$other`` includes."""
    paths = (folder / f"{name}.sql" for folder in (*folders, SQL_FOLDER))
    if not (path := next((path for path in paths if path.exists()), None)):
        raise FileNotFoundError(f"no statement is named {name}")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$(\w+)", lambda match: load_expected_sql(match[1], *folders), template
    )
