"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` computes the query ``NAME`` over the stored tables
registered as views under their own names (``log_events``, ...). Tests run
them in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """All reference SQL files by query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
