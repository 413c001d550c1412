"""Job discovery and loading of each job's reference SQL."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("lendframe.plans", "lendframe.streaming")
_JOB_PREFIX = "run_"
_INCLUDE = re.compile(r"^-- include (\S+)$", re.MULTILINE)


def find_jobs() -> dict[str, Job]:
    """Return all ``run_<name>`` functions in the job packages, keyed by job name."""
    jobs = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's ``run_<name>`` functions, keyed by job name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        n.removeprefix(_JOB_PREFIX): job
        for n, job in functions
        if n.startswith(_JOB_PREFIX)
    }


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB SQL equivalent to the job with default arguments, or None if there is none.

    The SQL is read from ``<name>.sql`` in the same directory as the job's module. Each
    ``-- include <path>`` line is replaced by the shared fragment at that package-relative path.
    """
    package_dir = files(job.__module__.rpartition(".")[0])
    sql_file = package_dir / f"{job.__name__.removeprefix(_JOB_PREFIX)}.sql"
    return _expand_includes(sql_file) if sql_file.is_file() else None


def _expand_includes(sql_file: Traversable) -> str:
    sql = sql_file.read_text("utf-8")
    return _INCLUDE.sub(
        lambda match: _expand_includes(files("lendframe") / match[1]), sql
    )
