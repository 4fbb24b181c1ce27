"""DuckDB SQL that states what several jobs return, kept beside the jobs.

Each ``NAME.sql`` file in this folder is a second, independent statement of the
job ``NAME`` over the raw tables, used to test it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
# Inserted as {ws}: the white-space characters stripped from feed values.
WHITE_SPACE = "white_space"


def _text(name: str) -> str:
    sql = (HERE / f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def query_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    return _text(name).replace("{ws}", "(" + _text(WHITE_SPACE) + ")")


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != WHITE_SPACE)
