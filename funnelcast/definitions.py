"""Reference SQL that defines the expected output of each exact job under the default settings.

The queries target DuckDB, favor clarity over speed, and read from views named after the input tables.
A file's first line may declare shared terms, as in ``-- uses: model_rows``, which are prepended as CTEs.
Some terms take their input through an alias: ``-- uses: open_rows as inputs, scores`` scores the open deals.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_JOB_SQL_DIRS = (_PACKAGE_DIR / "plans" / "sql", _PACKAGE_DIR / "streaming" / "sql")
_TERMS_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "terms"
_USES_DIRECTIVE = "-- uses:"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL definition."""
    return sorted(
        path.stem for sql_dir in _JOB_SQL_DIRS for path in sql_dir.glob("*.sql")
    )


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for a job or a shared term."""
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})"
        for alias, sql in _resolve_sql_dependencies(name, name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str, alias: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its transitive dependencies, keyed by alias in topological order."""
    paths = (sql_dir / f"{name}.sql" for sql_dir in (*_JOB_SQL_DIRS, _TERMS_SQL_DIR))
    sql = next(path for path in paths if path.exists()).read_text(encoding="utf-8")
    ctes = {}
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in (
            sql.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(",")
        ):
            tokens = dependency.split()
            ctes |= _resolve_sql_dependencies(tokens[0], tokens[-1])
    return ctes | {alias: sql}
