"""Gap-free ranges of hours, days or weeks. Their size depends on the time span, not on the input row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence


def generate_series(
    df: DataFrame, col_name: str, step: Column | None = None
) -> DataFrame:
    """Return one row for each value from the minimum to the maximum of a date or numeric column."""
    span = df.agg(sequence(F.min(col_name), F.max(col_name), step).alias("span"))
    return span.select(explode("span").alias(col_name))
