"""Narrow lookup tables that are broadcast when small enough, so joining them does not shuffle the corpus."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from waxtally.operators.joins import lookup_join
from waxtally.scratch import stage_with_metrics

# Broadcast threshold: tens of megabytes in memory, assuming a few numeric columns per row.
SHORT_ROWS = 500_000


class SideTable(NamedTuple):
    """A materialized table of a few fixed-width columns, with its exact row count."""

    rows: DataFrame
    length: int

    @classmethod
    def of(cls, rows: DataFrame) -> "SideTable":
        staged_df, metrics = stage_with_metrics(rows, length=count("*"))
        return cls(staged_df, metrics["length"])

    @property
    def is_short(self) -> bool:
        return self.length <= SHORT_ROWS

    def joined_to(
        self, df: DataFrame, on: str | list[str], how: str = "inner", hot: bool = True
    ) -> DataFrame:
        """Join `df` to this table: a broadcast join if it is small, else a shuffle join, salted if keys are `hot`."""
        if self.is_short:
            return df.join(broadcast(self.rows), on, how)
        return (
            lookup_join(df, self.rows, on, how) if hot else df.join(self.rows, on, how)
        )
