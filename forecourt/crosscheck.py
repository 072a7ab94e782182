"""Independent reference implementations of the queries in DuckDB SQL.

Each is stored in the ``sql`` folder next to its Spark query. They favour clarity over scalability
and are used only by the tests to verify the output of the Spark jobs.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def crosscheck_sql() -> dict[str, str]:
    """Return the available reference queries as self-contained SQL, keyed by query name."""
    files = sorted(_PACKAGE.glob("*/sql/*.sql"))
    return {
        file.stem: with_shared_ctes(file.read_text(encoding="utf-8")) for file in files
    }


def with_shared_ctes(query: str) -> str:
    """Wrap the query so it can reference the shared CTEs in ``crosscheck.sql``."""
    ctes = (_PACKAGE / "crosscheck.sql").read_text(encoding="utf-8")
    return f"{ctes}\nSELECT * FROM (\n{query}\n)"
