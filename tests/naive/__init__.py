"""Brute-force reference implementations of the queries, in pure Python and independent of the library.

Each function is named after the query it validates, takes the landing tables and yields the expected rows.
"""

import inspect
from importlib import import_module


def discover_reference_implementations():
    modules = [
        import_module(f"{__name__}.{name}")
        for name in ("packages", "files", "bundles", "claims")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
