"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``<query>.sql`` computes one query directly over the landed tables, registered as views
under their table names. The library never runs these; tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
