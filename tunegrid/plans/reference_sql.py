"""DuckDB SQL stating what some queries return, used to test them.

Each ``plans/sql/<name>.sql`` file computes the result of the query ``<name>``
over the service's tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names that have a reference SQL file."""
    folder = resources.files("tunegrid.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """Text of ``plans/sql/<name>.sql``."""
    return (resources.files("tunegrid.plans") / "sql" / f"{name}.sql").read_text("utf-8")
