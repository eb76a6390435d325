"""Brute-force DuckDB statements stating what several jobs return.

Each ``sql/<job>.sql`` file reads the input tables registered as views under
their own names.  The statements favour obviousness over speed (the panel is
a stations-by-days grid, the lag sweep a join per lag), which makes them a
useful independent check of the Spark plans on small data.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("climaledger.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return (resources.files("climaledger.plans") / "sql" / f"{name}.sql").read_text("utf-8")
