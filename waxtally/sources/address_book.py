"""The only table in a warehouse that stores email addresses.

Store files are immutable, so personal data could never be erased from them. Store tables therefore identify an address
only by a random pseudonym (`person`), and hold that person's preferences encrypted with a random key (`seal`). The
address book maps each address to both:

    address_book/copy=0/page=7/part-*.parquet

It is a plain table, hash-partitioned into pages and updated in place. Deleting an entry rewrites one page, after which
no current or historical file holds the address or the key to its preferences. Spark's partition overwrite is not
atomic, so each page has two replicas, and a crash during an overwrite leaves the other replica intact.
"""

import json
import secrets
import time
from collections.abc import Collection
from functools import cached_property
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    pmod,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

from waxtally.operators.joins import lookup_join, prefilter_by_keys
from waxtally.operators.ranking import latest_per_key
from waxtally.scratch import stage
from waxtally.sources.files import Folder
from waxtally.sources.schemas import Table
from waxtally.sources.tables import create_empty_df

ENTRY_COLUMNS = ("subscriber_email", "person", "seal")
ADDRESS_BOOK = Table(
    "address_book",
    "subscriber_email string, person string, seal binary, added bigint, copy int, page int",
)
PREFERENCE_FIELDS = {
    "subscribe_alert": "boolean",
    "subscribe_report": "boolean",
    "genre_names": "array<string>",
}
REPLICA_IDS = [0, 1]
ENTRIES_PER_PAGE = 2000
FEWEST_PAGES = 4
MOST_PAGES = 8192
# Beyond this many pages, page count and page size both grow with the square root of the entry count.
SHORT_PAGES = 32
_SETTINGS_FILE = "_settings.json"


class AddressBook:
    """The address book of the warehouse at `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/{ADDRESS_BOOK.name}"

    def exists(self) -> bool:
        return Folder(self.spark, self.path).holds(_SETTINGS_FILE)

    def create(self, expected_entries: int) -> None:
        """Set the page count and generate the secret key for digests.

        The count is a trade-off: one erasure rewrites a whole page, but a large batch lists and writes files in every page.
        """
        linear_page_count = expected_entries // ENTRIES_PER_PAGE
        page_count = max(
            min(linear_page_count, isqrt(linear_page_count * SHORT_PAGES), MOST_PAGES),
            FEWEST_PAGES,
        )
        Folder(self.spark, self.path).publish_text(
            _SETTINGS_FILE,
            json.dumps({"pages": page_count, "key": secrets.token_hex()}),
        )

    def digest(self) -> Column:
        """Return a keyed hash of `subscriber_email`, which can match an erased address without revealing it."""
        return sha2(concat(lit(self._settings["key"]), "subscriber_email"), 256)

    def page(self, digest: Column | None = None) -> Column:
        """Return the page number for a digest, by default the digest of `subscriber_email`."""
        return pmod(
            F.hash(self.digest() if digest is None else digest),
            lit(self._settings["pages"]),
        )

    def entries(self, pages: Collection[int] | None = None) -> DataFrame:
        """Return the ENTRY_COLUMNS of all entries, or only of those in `pages`."""
        folder_by_page = dict(self._folders(pages))
        return self._read(folder_by_page.values()).select(*ENTRY_COLUMNS).dropna()

    def enrol(
        self, addresses: DataFrame, pages: Collection[int] | None = None
    ) -> DataFrame:
        """Return the entry for each `subscriber_email`, inserting any that are missing. Pass their `pages` if known."""
        emails = addresses.select("subscriber_email").dropna()
        grouped_entries = prefilter_by_keys(self._both_copies(pages), emails).groupBy(
            *ENTRY_COLUMNS, "added"
        )
        # Files from an aborted write can become visible with the next write. Their entries are older and unreferenced.
        latest_entries = latest_per_key(
            grouped_entries.agg(collect_set("copy").alias("copies")),
            ["subscriber_email"],
            "added",
        )
        # The salt is never stored, so only the entry links a person to an address.
        salted_hash = sha2(concat(lit(secrets.token_hex()), "subscriber_email"), 256)
        column_exprs = {
            "person": coalesce(
                "person", concat_ws("-", self.page(), salted_hash.substr(1, 32))
            ),
            "seal": coalesce("seal", unhex(salted_hash.substr(33, 32))),
            "added": coalesce("added", lit(time.time_ns())),
            "missing": array_except(lit(REPLICA_IDS), coalesce("copies", array())),
            "page": self.page(),
        }
        entries = stage(
            emails.distinct()
            .join(latest_entries, "subscriber_email", "left")
            .withColumns(column_exprs)
        )
        self._write(entries.withColumn("copy", explode("missing")), "append")
        return entries.select(*ENTRY_COLUMNS)

    def strike(self, digests: DataFrame) -> None:
        """Delete the entries matching the given `digest` values, rewriting only the affected pages."""
        pages = digests.agg(collect_set(self.page(col("digest")))).first()[0]
        entries = self._both_copies(pages).withColumn("digest", self.digest())
        self._rewrite(entries.join(digests, "digest", "left_anti"), pages)

    def keep_only(self, people: DataFrame) -> None:
        """Compact each page into one file, retaining only the entries for the given `person` values."""
        self._rewrite(
            self._both_copies().join(people.distinct(), "person", "left_semi"),
            dict(self._folders()),
        )

    @cached_property
    def _settings(self) -> dict:
        return json.loads(Folder(self.spark, self.path).read_text(_SETTINGS_FILE))

    def _rewrite(self, retained_entries: DataFrame, pages: Collection[int]) -> None:
        # Dynamic partition overwrite replaces only partitions that have rows, so add a placeholder row to every page.
        placeholders = self.spark.range(1).select(
            explode(lit(list(pages)).cast("array<int>")).alias("page")
        )
        df = (
            retained_entries.select(*ENTRY_COLUMNS, "added", "page")
            .unionByName(placeholders, allowMissingColumns=True)
            .distinct()
        )
        self._write(df.withColumn("copy", explode(lit(REPLICA_IDS))), "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = (
            df.select(*ADDRESS_BOOK.columns)
            .hint("rebalance", "page")
            .write.option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path, mode, partitionBy=["copy", "page"])

    def _both_copies(self, pages: Collection[int] | None = None) -> DataFrame:
        return self._read([folder for _, folder in self._folders(pages)])

    def _folders(self, pages: Collection[int] | None = None) -> list[tuple[int, str]]:
        replica_paths = (f"{self.path}/copy={replica_id}" for replica_id in REPLICA_IDS)
        partitions = [
            (name, f"{path}/{name}")
            for path in replica_paths
            for name in Folder(self.spark, path).names()
        ]
        page_folders = [
            (int(name.removeprefix("page=")), folder) for name, folder in partitions
        ]
        return (
            page_folders
            if pages is None
            else [(page, folder) for page, folder in page_folders if page in pages]
        )

    def _read(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, ADDRESS_BOOK)
        return (
            self.spark.read.schema(ADDRESS_BOOK.ddl)
            .option("basePath", self.path)
            .parquet(*folders)
        )


def person_page_number() -> Column:
    """Extract the address book page number from `person`."""
    return substring_index("person", "-", 1).cast("int")


def encrypt_preferences(df: DataFrame) -> DataFrame:
    """Add a `choices` column containing each row's PREFERENCE_FIELDS, encrypted with its `seal` key."""
    return df.withColumn(
        "choices",
        aes_encrypt(to_json(struct(*PREFERENCE_FIELDS)), _generate_encryption_key()),
    )


def decrypt_preferences(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Join `entries` on `person` and decrypt the PREFERENCE_FIELDS. Rows of people without an entry are dropped."""
    decryptable_df = lookup_join(df, entries, "person", "left").where(
        _generate_encryption_key().isNotNull()
    )
    preferences = from_json(
        aes_decrypt("choices", _generate_encryption_key()).cast("string"),
        ", ".join(map(" ".join, PREFERENCE_FIELDS.items())),
    )
    return decryptable_df.select("*", inline(array(preferences))).drop("choices")


def _generate_encryption_key() -> Column:
    """Return `seal`, or an all-zero key if `person` is null, since a change without an address identifies nobody."""
    return when(isnull("person"), lit(bytes(16))).otherwise(col("seal"))
