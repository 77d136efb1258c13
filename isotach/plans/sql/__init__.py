"""Reference DuckDB queries that define each job's expected output over the input table views.

The queries favour clarity over performance. Tests compare each job's output against them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Load each ``<job>.sql`` file, keyed by job name, with the shared definitions prepended."""
    shared_sql = (_SQL_DIR / "_terms.sql").read_text()
    return {
        path.stem: f"{shared_sql}SELECT * FROM (\n{path.read_text()})"
        for path in sorted(sql_dir.glob("[!_]*.sql"))
    }
