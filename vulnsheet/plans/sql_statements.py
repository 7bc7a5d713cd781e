"""Reference SQL (DuckDB dialect) stating what several jobs return, kept beside the plans.

Each ``sql/<job>.sql`` reads the landing tables registered as views under their own names and
shares no code with the Spark plans; tests compare the two results as multisets of rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("vulnsheet.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("vulnsheet.plans") / "sql" / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
