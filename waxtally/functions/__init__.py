"""Column expressions that use only built-in Spark functions, so no rows are serialised to Python workers."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def to_column(value: Column | str) -> Column:
    """Return a Column from either a Column or a column name, following Spark's convention."""
    return col(value) if isinstance(value, str) else value
