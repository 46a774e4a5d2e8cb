"""Append-only warehouse tables that record subscription changes from the sign-up form.

No table stores an email address, and preferences are encrypted; see `sources.address_book`. `version` is the commit
that wrote the row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join, push_down_key_filter
from waxtally.operators.ranking import latest_per_key
from waxtally.plans.subscriptions.changes import EMAIL_KEY, HISTORY, CHANGE_ORDER
from waxtally.plans.subscriptions.lists import accounts
from waxtally.sources.address_book import PREFERENCE_FIELDS, decrypt_preferences
from waxtally.sources.schemas import Table
from waxtally.sources.store import Snapshot

# Key in the store's `marks` for the last run number.
LAST_RUN_KEY = "subscription run"
_COMMAND_SCHEMA = "change_id bigint, changed_at timestamp_ntz, change_type string"
_PERSONAL_SCHEMA = "person string, choices binary, version bigint"

# Every received change, regardless of outcome, with just enough detail to detect redelivery.
RECEIVED = Table(
    "received_changes", f"{_COMMAND_SCHEMA}, run_no int", sorted_by="change_id"
)
LOG = Table(
    "subscription_log",
    f"{_COMMAND_SCHEMA}, {_PERSONAL_SCHEMA}, subscriber_id bigint",
    sorted_by="person",
)
REJECTED = Table(
    "rejected_changes",
    f"{_COMMAND_SCHEMA}, {_PERSONAL_SCHEMA}, reason string",
    sorted_by="person",
)
# A later row for the same `version_no` supersedes the earlier one, or retracts it if `subscriber_id` is null.
PERIODS = Table(
    "subscription_periods",
    f"{_PERSONAL_SCHEMA}, version_no int, subscriber_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    sorted_by="person",
)
ERASED = Table("erased_changes", "change_id bigint, erased_run int")
# The last delete for each erased email address, identified by a keyed digest of the address.
TOMBSTONES = Table(
    "tombstones",
    "digest string, changed_at timestamp_ntz, change_id bigint, version bigint",
    sorted_by="digest",
)


def read_rows_for_people(
    tables: Snapshot, table: Table, people: DataFrame
) -> DataFrame:
    """Read the rows of `table` whose `person` appears in `people`."""
    person_keys = people.select("person")
    return lookup_join(
        push_down_key_filter(tables.read(table), person_keys),
        person_keys,
        "person",
        "left_semi",
    )


def tombstones_as_deletes(tables: Snapshot, people: DataFrame) -> DataFrame:
    """Return the last delete, as a log entry, for each address book entry whose address was previously erased."""
    people = people.withColumn("digest", tables.address_book.digest())
    tombstones = latest_per_key(
        push_down_key_filter(tables.read(TOMBSTONES), people.select("digest")),
        ["digest"],
        "version",
    )
    return people.join(tombstones.select("digest", *CHANGE_ORDER), "digest").withColumn(
        "change_type", lit("delete")
    )


def effective_periods(periods: DataFrame) -> DataFrame:
    """Return the PERIODS rows that have not been superseded or retracted."""
    return latest_per_key(periods, ["person", "version_no"], "version").where(
        col("subscriber_id").isNotNull()
    )


def stored_history(tables: Snapshot) -> DataFrame:
    """Return every account version with its `subscriber_id` and validity period. Unchanged accounts have one version."""
    changed = decrypt_preferences(
        effective_periods(tables.read(PERIODS)), tables.address_book.entries()
    )
    unchanged = accounts(tables).join(
        changed.select(*EMAIL_KEY).distinct(), EMAIL_KEY, "left_anti"
    )
    return union_all([changed, unchanged.withColumn("version_no", lit(1))]).select(
        *HISTORY.columns, "subscriber_id"
    )


def change_log(tables: Snapshot) -> DataFrame:
    """Return every change as submitted, with its `run_no`, rejection `reason` (if any) and `erased_run`.

    Of the submitted fields, erased changes retain only the id, timestamp and type.
    """
    logged = union_all(
        [tables.read(LOG).where(col("changed_at").isNotNull()), tables.read(REJECTED)]
    )
    decrypted = decrypt_preferences(logged, tables.address_book.entries()).select(
        "change_id", *EMAIL_KEY, *PREFERENCE_FIELDS, "reason"
    )
    return (
        tables.read(RECEIVED)
        .join(tables.read(ERASED), "change_id", "left")
        .join(decrypted, "change_id", "left")
    )
