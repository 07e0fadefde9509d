"""DuckDB SQL stating the expected result of the reports it can express.

Each ``<report>.sql`` file is written against views named after the tables
(income_lines, expense_lines, budget_codes, code_ranges, ...) and returns the
report's columns. A file may include another report's SQL as a subquery by
writing ``{{other_report}}``; files starting with ``_`` are shared parts,
not reports. The test suite runs the SQL in DuckDB and
compares it with the Spark report.
"""

from __future__ import annotations

import re
from importlib import resources

INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str, _seen: tuple[str, ...] = ()) -> str:
    """The SQL of one report with its includes expanded."""
    if name in _seen:
        raise ValueError(f"include cycle through {name}")
    return INCLUDE.sub(lambda m: load(m.group(1), _seen + (name,)), _raw(name))


def load_all() -> dict[str, str]:
    return {
        p.name[: -len(".sql")]: load(p.name[: -len(".sql")])
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    }
