"""Helpers for writing column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def built_once[**P](build: Callable[P, Column]) -> Callable[P, Column]:
    """Memoize a column expression builder for calls with only string or integer arguments.

    Every operator in an expression is a round trip to the JVM, which is a significant share of a
    small job's runtime. Columns are immutable and not bound to a session, so they are safe to reuse.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Column:
        is_cacheable = all(
            isinstance(value, str | int) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper
