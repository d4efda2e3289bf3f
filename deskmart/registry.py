"""Job registry that lets the CLI and schedulers look up jobs by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "models",
    "plans",
    "quality",
    "identity",
    "reports",
    "sketches",
    "learning",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions of a package's ``jobs`` module, in definition order."""
    module = importlib.import_module(f"deskmart.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs of all packages, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
