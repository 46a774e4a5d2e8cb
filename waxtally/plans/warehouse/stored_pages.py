"""The loader's table of parsed item pages, laid out so that a batch reads little more than the pages it needs.

Each load appends its parsed fetches. Compaction keeps one row per URL, so the table grows with the catalogue rather
than the number of fetches. Rows are sorted by URL hash, so data skipping lets a lookup avoid most of each file.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from waxtally.operators.joins import push_down_key_filter
from waxtally.operators.ranking import latest_per_key
from waxtally.plans.ingest.pages import page_details
from waxtally.plans.warehouse.dimensions import with_genre_names
from waxtally.sources.schemas import Table
from waxtally.sources.store import Batch, Snapshot

PAGES = Table(
    "page_details",
    "url_hash bigint, url string, fetch_id bigint, release_date date, genre_names array<string>",
    sorted_by="url_hash",
)


def add_pages(batch: Batch, fetches: DataFrame, place_names: DataFrame) -> int:
    """Parse and append the fetched pages, regardless of `fetch_id`, and return the number of pages written."""
    pages = with_genre_names(page_details(fetches, place_names))
    return batch.append(PAGES, pages.withColumn("url_hash", xxhash64("url")))["rows"]


def current_pages(rows: DataFrame) -> DataFrame:
    """Deduplicate PAGES rows, keeping the one with the highest `fetch_id` for each URL."""
    # URLs share a common prefix, so sorting is faster with the hash as the leading key.
    return latest_per_key(rows, ["url_hash", "url"], "fetch_id")


def get_pages_for_urls(tables: Snapshot, urls: DataFrame) -> DataFrame:
    """Return the latest page for each `url` that has one. The result may also include pages for other URLs."""
    url_hashes = urls.select(xxhash64("url").alias("url_hash"))
    return current_pages(push_down_key_filter(tables.read(PAGES), url_hashes)).drop(
        "url_hash"
    )
