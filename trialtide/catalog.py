"""Discovery of the library's batch and streaming jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from trialtide import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [p.name for p in parameters if p.default is p.empty]
    return (
        len(required) == 2 and required[0] == "spark" and required[1].endswith("_dir")
    )


def discover_jobs() -> dict[str, Job]:
    """Return all public functions requiring only `spark` and an input directory, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs.update(
                inspect.getmembers(importlib.import_module(module.name), _is_job)
            )
    return dict(sorted(jobs.items()))
