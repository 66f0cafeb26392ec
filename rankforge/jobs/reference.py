"""Reference SQL of the jobs, kept beside them as ``sql/<what it computes>.sql``.

Each file states in DuckDB SQL, over views named after the tables, what a job returns. They
serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
