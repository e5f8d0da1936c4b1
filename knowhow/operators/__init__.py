"""DataFrame-to-DataFrame operators of the pipeline, grouped by subject."""

from pathlib import Path

# Reference SQL sits beside the code of its query: operators here, storage in ``sources``.
_SQL_DIRS = (Path(__file__).parent, Path(__file__).parent.parent / "sources")


def reference_sql_names() -> list[str]:
    """Names of the queries that ship a reference SQL statement (DuckDB dialect)."""
    return sorted(p.stem for d in _SQL_DIRS for p in d.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of a query, over tables registered under their source names.

    Each statement states what its query returns for the example parameters
    (as_of 2011-12-31) and is used to test the DataFrame implementation.
    """
    for d in _SQL_DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
