"""Reference SQL statements, in DuckDB's dialect, that define the expected result of each query.

They are written for clarity, not for scale, and the tests compare each query with its statement.
A ``-- include NAME`` directive expands to ``sql/parts/NAME.sql``, which contains shared common table expressions.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        return _expand_includes(SQL_FOLDER / "parts" / f"{match[1]}.sql")

    return re.sub(
        r"^-- include (\w+)\n",
        resolve_include,
        path.read_text(encoding="utf-8"),
        flags=re.MULTILINE,
    )


def load_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load the statements in ``folder``, keyed by query name. They expect raw tables to be registered as views."""
    return {path.stem: _expand_includes(path) for path in sorted(folder.glob("*.sql"))}
