"""Column expressions. All of them use only built-in Spark functions and run in the JVM."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def constant_array(values: Iterable[str | int], element_type: str = "string") -> Column:
    """Build an array literal that keeps its type when empty.

    ``lit`` makes one JVM call per element. A JSON string needs a single call, and Spark constant-folds the result.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
