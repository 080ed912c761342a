"""Helpers for embedding fitted values as literals in a query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal. The values are sent to the JVM in one call; ``lit(list)`` makes several per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
