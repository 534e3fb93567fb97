"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the result of the query of the same name
over the tables registered as views under their table names. The tests run
the SQL and the Spark job on the same data and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every query that has reference SQL."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
