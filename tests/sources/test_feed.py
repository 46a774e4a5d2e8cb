import pytest

from tests.building import parse_timestamp, make_feed_document, item
from tests.comparing import collect_sorted_rows
from waxtally.sources import feed
from waxtally.sources.inbox import EmptyInboxError, Inbox
from waxtally.sources.tables import Tables

VALID_BODY = make_feed_document(item())
# Includes intentionally malformed bodies.
EXPECTED_STATUS_BY_BODY = {
    None: "empty",
    " \r\n\t": "empty",
    VALID_BODY[:-1]: "malformed",
    VALID_BODY[:70]: "malformed",
    VALID_BODY + "}": "malformed",
    VALID_BODY + " and more": "malformed",
    VALID_BODY + '],"closed":true} junk': "malformed",
    VALID_BODY + '],"seal":"guessed"} junk': "malformed",
    VALID_BODY + VALID_BODY: "malformed",
    f"{VALID_BODY},{VALID_BODY}": "malformed",
    f"[{VALID_BODY}]": "malformed",
    VALID_BODY.replace('"', "'"): "malformed",
    VALID_BODY.replace("7.0", "NaN"): "malformed",
    "null": "malformed",
    '"text"': "malformed",
    "{}": "no_feed",
    '{"feed_data": "down"}': "no_feed",
    '{"feed_data": {"events": {}}}': "no_feed",
    f"\n {VALID_BODY}\n": "ok",
    make_feed_document(): "ok",
    make_feed_document(item(gift={"for": ["a friend"]})): "ok",
    make_feed_document(item(art_id="not a number")): "ok",
}


@pytest.fixture
def polls_of(spark, tables_of):
    def make_polls(*bodies):
        rows = [
            (poll_id, parse_timestamp("2025-10-05 02:30:00.000001"), body)
            for poll_id, body in enumerate(bodies)
        ]
        return Tables(spark, tables_of(feed_polls=rows)).feed_polls

    return make_polls


@pytest.mark.parametrize("fields", [feed.ITEM_FIELDS, ()])
def test_parser_requires_single_complete_object_with_events(polls_of, fields):
    documents = feed.documents(polls_of(*EXPECTED_STATUS_BY_BODY), fields).collect()
    assert {row.body: row.status for row in documents} == EXPECTED_STATUS_BY_BODY
    assert all((row.feed is not None) == (row.status == "ok") for row in documents)


def test_type_mismatch_does_not_affect_other_fields(polls_of):
    polls = polls_of(
        make_feed_document(
            item("First", amount_paid_usd={"odd": 1}), None, [], item("Second")
        )
    )
    sales = feed.extract_music_sales(polls, "item_description", "amount_paid_usd")
    prices = sales.select("event_pos", "item_description", "amount_paid_usd")
    assert collect_sorted_rows(prices) == [(0, "First", None), (3, "Second", 7.0)]


def test_non_object_event_does_not_affect_other_events(polls_of):
    polls = polls_of(
        VALID_BODY.replace('"events": [', '"events": [5, {"items": ["odd"]}, ')
    )
    assert collect_sorted_rows(
        feed.extract_music_sales(polls, "utc_date").select("event_pos", "utc_date")
    ) == [(2, item()["utc_date"])]


def test_polls_round_trip_through_inbox(spark, polls_of, out_dir):
    polls = polls_of(*EXPECTED_STATUS_BY_BODY, "", "é 🎷")
    inbox = Inbox(spark, out_dir)
    inbox.deliver(polls)
    assert collect_sorted_rows(inbox.read()) == collect_sorted_rows(polls)


def test_reading_empty_inbox_raises(spark, polls_of, out_dir):
    inbox = Inbox(spark, out_dir)
    with pytest.raises(EmptyInboxError):
        inbox.read()
    inbox.deliver(polls_of())
    with pytest.raises(EmptyInboxError):
        inbox.read()
