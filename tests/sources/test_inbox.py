from datetime import date

from waxtally.sources.inbox import Inbox, reopen_days
from waxtally.sources.schemas import Table
from waxtally.sources.store import Store

NUMBERS = Table("numbers", "id bigint")


def test_closed_partitions_are_not_listed_or_joined_again(spark, tmp_path, out_dir):
    inbox = Inbox(spark, str(tmp_path / "in box"), NUMBERS)
    store = Store(spark, out_dir)

    def deliver_and_ingest(**id_by_day: int) -> list[int]:
        for day_key, row_id in id_by_day.items():
            inbox.deliver(
                spark.range(row_id, row_id + 1, numPartitions=1),
                date(2025, 12, int(day_key[-1])),
            )
        batch = store.begin("take")
        new_rows = inbox.take_new(batch)
        batch.commit_if_changed()
        return [] if new_rows is None else sorted(row.id for row in new_rows.collect())

    assert deliver_and_ingest(day1=1, day2=2, day3=3) == [1, 2, 3]
    # Intentionally corrupt the closed partition's ingestion log so that reading it would fail.
    (log_file,) = tmp_path.glob("out/taken_numbers/*/landed=2025-12-01/part-*")
    original_bytes = log_file.read_bytes()
    log_file.write_bytes(b"?")
    assert deliver_and_ingest(day1=11, day2=12, day4=14) == [12, 14]
    assert deliver_and_ingest() == []

    log_file.write_bytes(original_bytes)
    reopen_days(store)
    assert deliver_and_ingest() == [11]


def test_unpartitioned_files_and_future_dates_do_not_close_partitions(
    spark, tmp_path, out_dir
):
    inbox = Inbox(spark, str(tmp_path / "inbox"), NUMBERS)
    store = Store(spark, out_dir)
    inbox.deliver(spark.range(1), date(2999, 1, 1))
    for expected in (4, 3):
        inbox.deliver(spark.range(1))
        spark.range(2).write.parquet(inbox.folder, mode="append")
        batch = store.begin("take")
        assert inbox.take_new(batch).count() == expected
        batch.commit()
