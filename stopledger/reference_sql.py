"""Reference SQL kept beside the operators.

Some jobs have a plain-SQL statement of what they return, written for DuckDB over views named
after the tables (``stop_log``, ``sheet_rows`` ...).  The test suite runs both and compares.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL for job ``name``, or None when the job has none."""
    root = resources.files("stopledger")
    for package in ("operators", "sources", "plans", "streaming"):
        candidate = root / package / f"{name}.sql"
        if candidate.is_file():
            return candidate.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    """Every reference statement in the library, by job name."""
    root = resources.files("stopledger")
    found = {}
    for package in ("operators", "sources", "plans", "streaming"):
        for entry in (root / package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text()
    return found
