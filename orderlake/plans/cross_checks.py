"""Independent DuckDB SQL implementations of the queries, used by tests to verify results.

``sql/<query>.sql`` reads the input tables by name. A ``-- uses: a, b`` directive includes the
CTEs in ``sql/shared/a.sql`` and ``sql/shared/b.sql``. The statements in ``sql/without_ids`` omit
surrogate keys whose values are implementation-dependent.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_cross_checks(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load each SQL file in ``folder`` with its shared CTEs, keyed by query name."""
    return {
        path.stem: _prepend_shared_ctes(path.read_text())
        for path in sorted(folder.glob("*.sql"))
    }


def _prepend_shared_ctes(sql: str) -> str:
    directive = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not directive:
        return sql
    ctes = [
        (SQL_FOLDER / "shared" / f"{name}.sql").read_text()
        for name in directive[1].split(", ")
    ]
    return f"WITH\n{','.join(ctes)}SELECT * FROM (\n{sql})"
