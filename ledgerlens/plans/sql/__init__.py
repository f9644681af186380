"""Reference SQL, written independently of the Spark jobs, that states what each job returns.

Each ``<job>.sql`` file is one DuckDB query over the landing tables, registered as views under
their table names. The tests run a job and its SQL on the same data and compare the results.
Money and counts are rounded half-up on exact integers (cents and counts), as the jobs do.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
