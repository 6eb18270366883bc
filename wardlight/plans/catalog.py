"""Discover the named queries and look up their equivalent SQL."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS = Path(__file__).parent
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def named_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    queries = {}
    for path in sorted(_PLANS.glob("*/queries.py")):
        module = importlib.import_module(f"{__package__}.{path.parent.name}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PLANS.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether ``name`` has a SQL equivalent. Approximations, random samples and model fits have none."""
    return name in _sql_files()


def sql_for(name: str) -> str:
    """Build a self-contained DuckDB statement that computes ``name`` from the input tables.

    A SQL file can declare dependencies in a ``-- uses:`` line; they are prepended as common table expressions.
    """
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _sql_files()[cte_name].read_text(encoding="utf-8")
        for line in _USES.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
