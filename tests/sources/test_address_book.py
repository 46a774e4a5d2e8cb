"""Tests for the address book. All email addresses are fictitious."""

import shutil

from tests.comparing import collect_sorted_rows
from waxtally.operators import literal_frame
from waxtally.scratch import stage
from waxtally.sources.address_book import (
    PREFERENCE_FIELDS,
    AddressBook,
    encrypt_preferences,
    decrypt_preferences,
)

ADA, BEN = "ada@post.example", "ben@post.example"


def test_deleted_address_preferences_stay_unreadable_after_resubscribing(
    spark, out_dir
):
    book = AddressBook(spark, out_dir)
    addresses = literal_frame(spark, "subscriber_email", [ADA, BEN])
    book.create(2)
    preferences = (
        "true AS subscribe_alert",
        "boolean(NULL) AS subscribe_report",
        "array('Folk', NULL) AS genre_names",
    )
    encrypted = stage(
        encrypt_preferences(book.enrol(addresses).selectExpr("*", *preferences)).select(
            "person", "choices"
        )
    )
    assert "Folk" not in str(encrypted.collect())

    book.strike(
        literal_frame(spark, "subscriber_email", [ADA]).select(
            book.digest().alias("digest")
        )
    )
    book.enrol(addresses)
    decrypted = decrypt_preferences(encrypted, book.entries()).select(
        "subscriber_email", *PREFERENCE_FIELDS
    )
    assert collect_sorted_rows(decrypted) == [(BEN, True, None, ["Folk", None])]


def test_active_entry_takes_precedence_over_entry_from_aborted_run(spark, tmp_path):
    aborted_book, book = (
        AddressBook(spark, str(tmp_path / name)) for name in ("killed", "live")
    )
    aborted_book.create(1)
    shutil.copytree(aborted_book.path, book.path)
    ada = literal_frame(spark, "subscriber_email", [ADA])
    aborted_book.enrol(ada)
    active_entries = book.enrol(ada).collect()
    shutil.copytree(aborted_book.path, book.path, dirs_exist_ok=True)
    assert book.entries().count() == 2 and book.enrol(ada).collect() == active_entries


def test_page_count_scales_with_square_root_of_entry_count(spark, tmp_path):
    addresses = spark.range(20_000).selectExpr(
        "concat('fan', id, '@post.example') AS subscriber_email"
    )

    def count_pages(num_entries: int) -> int:
        book = AddressBook(spark, str(tmp_path / str(num_entries)))
        book.create(num_entries)
        return addresses.select(book.page()).distinct().count()

    assert (count_pages(64_000), count_pages(6_400_000)) == (32, 320)
