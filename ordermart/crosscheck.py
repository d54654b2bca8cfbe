"""DuckDB reference SQL for cross-checking query results against a second engine.

Each package keeps its statements in its ``sql`` directory. They read the raw tables as views of the same
names, and may use the CTEs in ``plans/sql/shared_definitions.sql``.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql(package: str, name: str) -> bool:
    """Return whether a package has reference SQL with this name. Estimates and models have none."""
    return _get_sql_path(package, name).is_file()


def load_sql(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` as a self-contained statement that includes the shared CTEs."""
    return prepend_shared_definitions(read_sql(package, name))


def prepend_shared_definitions(sql: str) -> str:
    """Prepend the shared CTEs to a statement."""
    return f"WITH\n{read_sql('ordermart.plans', 'shared_definitions')}\nSELECT * FROM (\n{sql}\n)"


def read_sql(package: str, name: str) -> str:
    """Return the raw contents of ``<package>/sql/<name>.sql``."""
    return _get_sql_path(package, name).read_text(encoding="utf-8")


def _get_sql_path(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"
