"""Reference SQL definitions of the jobs.

The queries live in a `sql` directory next to each job's code, use the DuckDB dialect, and refer to
datasets by name. They favor clarity over speed, and the tests compare job output against them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_USES_DIRECTIVE = re.compile(r"^-- uses: (\w+)$", re.MULTILINE)


def list_sql_definitions() -> list[str]:
    """Return the names accepted by `load_sql_definition`, excluding the shared CTEs."""
    return sorted(name for name in _SQL_FILES if not name.startswith("_"))


def load_sql_definition(name: str) -> str:
    """Load a self-contained query. A `-- uses: x` directive includes the file `_x.sql` as CTE `x`."""
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = [
        f"{cte_name} AS (\n{load_sql_definition(f'_{cte_name}')})"
        for cte_name in _USES_DIRECTIVE.findall(query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n" if ctes else query
