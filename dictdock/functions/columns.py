"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable
from functools import lru_cache, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    inline,
    lit,
    struct,
    transform,
)


def reused[**P](build: Callable[P, Column]) -> Callable[P, Column]:
    """Memoize an expression builder for string and integer arguments, since each build step is a call to the JVM."""
    cached_build = lru_cache(maxsize=1024, typed=True)(build)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Column:
        is_cacheable = all(
            isinstance(value, str | int) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


@reused
def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def collection_literal(value: dict | list, data_type: str) -> Column:
    """Build a map or array literal. The optimizer constant-folds it into a single value."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all uses in ``body``; Spark has no subexpression elimination in array functions."""
    return get(transform(array(value), body), 0)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row.

    With ``withColumns``, a filter on such a column is pushed below the projection and duplicates the whole expression.
    A generator blocks that predicate pushdown, while filters on the other columns are still pushed to the scan.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Add suffixes to make names unique and distinct from ``reserved``, ignoring case: ``A``, ``a_2``."""
    used_names = {name.lower() for name in reserved}
    result = []
    for name in names:
        base_name = candidate = name or "unnamed"
        suffix = 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        used_names.add(candidate.lower())
        result.append(candidate)
    return result
