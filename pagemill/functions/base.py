"""Shared helpers for the column functions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_replace, split


def expression(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a column function so it also accepts column names. Options must be passed by keyword.

    Every expression node costs several JVM calls, and streaming jobs rebuild the same expressions
    for each micro-batch, so the result is cached when all columns are passed by name.
    """

    def build_expr(*columns: Column | str, **options) -> Column:
        return build(
            *(col(column) if isinstance(column, str) else column for column in columns),
            **options,
        )

    build_expr_cached = cache(build_expr)

    @wraps(build)
    def wrapper(*columns: Column | str, **options) -> Column:
        is_cacheable = all(isinstance(column, str) for column in columns)
        return (build_expr_cached if is_cacheable else build_expr)(*columns, **options)

    return wrapper


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def extract_leading_groups(
    text: Column, pattern: str, num_groups: int, delimiter: str
) -> Column:
    """Match `pattern` at the start of `text` and return the first `num_groups` capture groups as an array.

    The regex is evaluated once, whereas `regexp_extract` would evaluate it per group. All groups are
    empty if it doesn't match. `delimiter` must be a literal character that no group can contain.
    """
    replacement = delimiter.join(
        f"${group_index}" for group_index in range(1, num_groups + 1)
    )
    return split(
        regexp_replace(text, rf"(?s)\A(?:{pattern})?.*", replacement), delimiter
    )
