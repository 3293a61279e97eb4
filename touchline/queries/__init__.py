"""Built-in queries that take a SparkSession and a folder of Parquet tables and return a DataFrame.

Queries that write data use a fresh warehouse in the shared scratch folder; use
:mod:`touchline.plans` or the CLI to persist tables across runs. Where a result can be expressed in
plain SQL, ``sql/`` contains a reference statement that the tests compare the query against.
"""

from importlib import resources


def expected_sql(name: str) -> str:
    """Return the DuckDB statement in ``sql/<name>.sql``, ready to run against the input tables."""
    return with_shared_definitions(_read_sql(name))


def with_shared_definitions(statement: str) -> str:
    """Prepend the CTEs in ``sql/shared_definitions.sql`` to a statement."""
    return f"{_read_sql('shared_definitions')}SELECT * FROM (\n{statement}\n)"


def _read_sql(name: str) -> str:
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
