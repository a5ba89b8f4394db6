"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries write any stored data to a new directory under ``spark.checkpoint.dir``. Queries with exact
results have a DuckDB reference implementation in ``sql/<name>.sql``, and the tests compare the two.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from chatlake.plans import (
    learning,
    lifecycle,
    migration,
    profiling,
    reports,
    serving,
    streams,
    text,
)

_SQL_DIR = files(__name__) / "sql"


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            profiling,
            migration,
            lifecycle,
            serving,
            reports,
            text,
            learning,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_queries_with_sql() -> list[str]:
    """Return the names of queries that have a SQL file for :func:`load_equivalent_sql`."""
    return [
        name for name in get_named_queries() if (_SQL_DIR / f"{name}.sql").is_file()
    ]


def load_equivalent_sql(name: str) -> str:
    """Load a query's DuckDB SQL, recursively replacing each ``${other}`` with that file's SQL."""
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: load_equivalent_sql(match[1]), statement
    )
