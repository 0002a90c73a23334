"""DuckDB reference queries defining the output of some corpus jobs over a `documents` view."""

from importlib.resources import files


def read_statement(job: str) -> str:
    return (files(__package__) / "sql" / f"{job}.sql").read_text(encoding="utf-8")
