"""DuckDB reference queries over the raw tables, one for each job with an exact result.

The queries share no code with the jobs, and the tests compare their results. Within a query,
`${job}` is a placeholder for another job's query.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_TABLES_NAME = "shared_tables"


def job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    names = (file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _SHARED_TABLES_NAME)


def statement(job_name: str) -> str:
    """Return a job's complete reference SQL, which expects the raw tables to exist as views."""
    return with_shared_tables(_read(job_name))


def with_shared_tables(query: str) -> str:
    """Prepend the common table expressions from `shared_tables.sql` to `query`."""
    return f"{_read(_SHARED_TABLES_NAME)}SELECT * FROM (\n{query})\n"


def _read(name: str) -> str:
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: _read(match[1]), template)
