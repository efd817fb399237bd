"""Helpers for referencing columns and reusing subexpressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element when used in an array lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def string_array_literal(names: Sequence[str]) -> Column:
    """Create a string array literal. Encoding it as JSON sends it to Spark in one call, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(names))), "array<string>")


def name_at(names: Sequence[str], index: ColumnOrName) -> Column:
    """Return the name at a 0-based index, or null if the index is out of bounds."""
    return F.get(string_array_literal(names), as_column(index).cast("int"))


def index_of(names: Sequence[str], name: ColumnOrName) -> Column:
    """Return the 0-based index of ``name`` in ``names``, -1 if not found, or null for null input."""
    return (F.array_position(string_array_literal(names), as_column(name)) - 1).cast(
        "int"
    )
