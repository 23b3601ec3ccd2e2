"""Job discovery, and the reference SQL that defines a job's expected output."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGE = Path(__file__).parent
_JOB_PACKAGES = ("models", "plans", "streaming")


@cache
def all_jobs() -> dict[str, Job]:
    """Find public functions in the job packages whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for package in _JOB_PACKAGES:
        for module_info in pkgutil.walk_packages(
            [str(_PACKAGE / package)], f"{__package__}.{package}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                param_names = list(inspect.signature(function).parameters)
                if param_names[:2] == ["spark", "data_dir"] and not name.startswith(
                    "_"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _PACKAGE.rglob("*.sql")
    }


def has_sql(name: str) -> bool:
    """Check whether a job has reference SQL; see :func:`sql_for`."""
    return name in _load_sql_definitions()


def sql_for(name: str) -> str:
    """Build a DuckDB query that computes a job's expected output from views of the landing tables.

    The ``.sql`` files next to the jobs are reference implementations written for clarity rather
    than scale, and the tests compare the jobs against them. A file may select from another by name.
    """
    definitions = _load_sql_definitions()
    cte_names = []

    def visit(query_name: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[query_name]):
            if source in definitions and source not in cte_names:
                visit(source)
        cte_names.append(query_name)

    visit(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
