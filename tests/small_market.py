"""Synthetic marketplace test data, small enough to verify a load manually."""

from tests.building import (
    RELEASE_DATE,
    parse_timestamp,
    make_feed_document,
    item,
    make_sale_rows,
    page,
)

MONDAY = parse_timestamp("2025-12-29 10:00")
TUESDAY = parse_timestamp("2025-12-30 10:00")
NEW_ITEM = item("Fresh", artist_name="Newcomer", country="Newland")
MARKET_TABLES = {
    "artists": [(3, "Moth"), (9, "Moth")],
    "countries": [(1, "Norland")],
    "genres": [(1, "Folk"), (2, "Hip-Hop")],
    "releases": [
        (release, "Tides", RELEASE_DATE, artist, "album")
        for release, artist in ((2, 9), (5, 3), (6, 3))
    ],
    "release_genres": [(5, 1)],
    "sale_facts": make_sale_rows(("2025-12-01", 5)),
    "place_names": [("Oslo", "city")],
    "item_pages": [
        (
            1,
            "https://moth.example/Tides",
            MONDAY,
            200,
            page("hip-hop", "HIP-HOP", "oslo"),
        ),
        (2, "https://moth.example/Fresh", MONDAY, 200, page("90s r&b")),
    ],
    # The second body is intentionally malformed.
    "feed_polls": [
        (
            1,
            MONDAY,
            make_feed_document(
                item(), NEW_ITEM, item(artist_name="Unpaid", amount_paid_usd=None)
            ),
        ),
        (2, MONDAY, "<html>Busy</html>"),
        (3, TUESDAY, make_feed_document(NEW_ITEM)),
    ],
}
