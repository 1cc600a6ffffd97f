"""Reference SQL of the reports, kept beside them as ``<report>.sql`` files.

Each file states in plain SQL (DuckDB dialect, over views named as the raw
tables) what its report returns; the tests compare every report with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name -> reference SQL, for every report that has a ``.sql`` file."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
