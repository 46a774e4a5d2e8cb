"""The subset of the warehouse needed for a few days of alerts and reports.

Few releases sell on any given day. Staging them once avoids scanning the full sales history and catalogue for every
report and alert.
"""

from datetime import date

from pyspark.sql import DataFrame

from waxtally.operators.joins import prefilter_by_keys
from waxtally.plans import star
from waxtally.scratch import stage
from waxtally.session import run_concurrently
from waxtally.sources.schemas import ARTISTS, DATED_LINKS, RELEASES, SALES, Table
from waxtally.sources.tables import Tables


class SalesSlice(Tables):
    """Sales in a date range, with at least their releases, artists and dated links. Other tables are unfiltered."""

    def __init__(self, tables: Tables, first_day: date, last_day: date):
        super().__init__(tables.spark, tables.root)
        sales = stage(star.sales_on(tables, first_day, last_day))
        sold_release_ids = sales.select("release_id")
        releases, links = run_concurrently(
            self.spark,
            lambda: stage(prefilter_by_keys(tables.releases, sold_release_ids)),
            lambda: stage(
                prefilter_by_keys(tables.read(DATED_LINKS), sold_release_ids)
            ),
        )
        artists = stage(prefilter_by_keys(tables.artists, releases.select("artist_id")))
        self._whole = tables
        self._cut_out = {
            SALES: sales,
            RELEASES: releases,
            ARTISTS: artists,
            DATED_LINKS: links,
        }

    def read(self, table: Table) -> DataFrame:
        return (
            self._cut_out[table] if table in self._cut_out else self._whole.read(table)
        )
