"""Discovery of the jobs and reports that run on a folder of landing tables."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGES = ["dictdock.plans", "dictdock.streaming", "dictdock.models"]


@cache
def reports() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that require only ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    modules = (
        import_module(module.name)
        for package in map(import_module, _PACKAGES)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    registry = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_report)
    }
    return dict(sorted(registry.items()))


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference queries, keyed by report name. Each SQL file is stored next to its report's code."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def _is_report(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
