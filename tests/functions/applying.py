from pyspark.sql.functions import col, explode, lit


def apply(spark, column_fn, values, dtype: str = "string") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.range(1).select(
        explode(lit(list(values)).cast(f"array<{dtype}>")).alias("value")
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]
