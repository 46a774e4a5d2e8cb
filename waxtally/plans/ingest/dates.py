"""Normalise mixed-format date strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, when

from waxtally.functions.date_text import dashed_date, unix_date, written_date


def convert_date_texts(df: DataFrame) -> DataFrame:
    """Add `converted` by parsing `source_text` according to its `notation`; invalid dates become null.

    'unix' seconds become DD-MM-YYYY in UTC; 'dashed' and 'written' dates become YYYY-MM-DD.
    """
    notation = col("notation")
    converted = (
        when(notation == "unix", date_format(unix_date("source_text"), "dd-MM-yyyy"))
        .when(notation == "dashed", dashed_date("source_text").cast("string"))
        .when(notation == "written", written_date("source_text").cast("string"))
    )
    return df.withColumn("converted", converted)
