"""SQL stating what each job returns, one file per job, named after it.

Each file states in plain SQL what its job returns, over views named after the
input tables.  They are written for DuckDB and serve as independent checks: tests
run both and compare.  Jobs whose result cannot be stated exactly (estimates,
streams compared with their batch form) have no file here.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
