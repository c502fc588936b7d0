"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<query>.sql`` file states one job's result in plain SQL (DuckDB
dialect) over the raw tables, registered as views under their table names.
The shared prefixes ``stat_lines.sql`` and ``feature_tables.sql`` define the
curated stat lines and the feature tables as CTEs; each query file continues
that ``WITH`` clause.  The SQL assumes each job's default parameters.
"""

from __future__ import annotations

from importlib import resources

PREFIXES = ("stat_lines.sql", "feature_tables.sql")


def _read(name: str) -> str:
    return resources.files("gridform.plans").joinpath("sql", name).read_text(encoding="utf-8")


def shared_prefix() -> str:
    """The shared ``WITH`` clause (curated stat lines and feature tables), for
    writing further checks in the same terms."""
    return "\n".join(_read(p) for p in PREFIXES)


def reference_sql() -> dict[str, str]:
    """Query name -> complete SQL text, for every query with a reference."""
    prefix = shared_prefix()
    out = {}
    for entry in sorted(resources.files("gridform.plans").joinpath("sql").iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name in PREFIXES:
            continue
        out[name[: -len(".sql")]] = prefix + "\n" + entry.read_text(encoding="utf-8")
    return out
