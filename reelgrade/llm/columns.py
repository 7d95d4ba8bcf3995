"""Column expression and naming helpers shared by all corpus operators."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_valid_utf8(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"
