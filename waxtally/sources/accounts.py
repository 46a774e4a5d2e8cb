"""Merge-on-read storage for the two subscriber tables: compacted accounts, plus the versions appended since.

A merge appends one version per changed account, including its genre links. Readers use an account's latest version
if it has one, so write cost scales with the number of changes rather than the number of accounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from waxtally.operators import union_all
from waxtally.operators.ranking import latest_per_key
from waxtally.sources.schemas import SUBSCRIBERS, Table

ACCOUNTS = Table(
    "accounts",
    "subscriber_id bigint, person string, subscribe_alert boolean, subscribe_report boolean",
    sorted_by="person",
)
ACCOUNT_VERSIONS = Table(
    "account_versions",
    f"{ACCOUNTS.ddl}, genre_ids array<bigint>, is_open boolean, version bigint",
)


def unchanged(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the rows whose `subscriber_id` does not appear in `versions`."""
    return df.join(versions.select("subscriber_id"), "subscriber_id", "left_anti")


def get_current_subscribers(
    imported: DataFrame, compacted: DataFrame, versions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return the open accounts. Those `imported` from external files have an address; others get it from `contacts`."""
    managed = union_all(
        [unchanged(compacted, versions), _get_open_accounts(versions)]
    ).join(contacts, "person", "left")
    return union_all([unchanged(imported, versions), managed]).select(
        *SUBSCRIBERS.columns
    )


def get_current_genre_links(compacted: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the current subscriber-genre links, excluding closed accounts."""
    updated_links = _get_open_accounts(versions).select(
        "subscriber_id", explode("genre_ids").alias("genre_id")
    )
    return union_all([unchanged(compacted, versions), updated_links])


def _get_open_accounts(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["subscriber_id"], "version").where("is_open")
