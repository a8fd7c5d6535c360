"""Reference SQL of the reports, as plain SQL over the source tables.

Each report with a fully specified result has a ``<name>.sql`` file in ``sql/``, written
independently of the DataFrame code, that states the same result in standard SQL
(DuckDB dialect) over views named after the source tables. Tests compare the two.
Shared common table expressions live in files starting with ``_``; any file can be
included in another with ``{{name}}``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{([a-z_]+)\}\}")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)).rstrip().rstrip(";"), text)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
