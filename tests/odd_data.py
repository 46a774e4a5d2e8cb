"""A small synthetic marketplace dataset with a high rate of edge cases.

One release accounts for a third of sales. The data includes tied prices and counts, timestamps on hour boundaries,
late-arriving sales, orphaned foreign keys, duplicate or case-variant names, and malformed documents and pages.
"""

import random
from datetime import date, datetime, timedelta

from tests.building import parse_timestamp, make_feed_document, item, page

# A full-width letter sorts before an emoji by code point, but after it in UTF-16.
GENRES = [
    "Hip-Hop",
    "Hip Hop",
    "Hiphop",
    "R&B",
    "Drum'N'Bass",
    "Oslo",
    "Éclair",
    "Eclair",
    "!!!",
    "???",
    "Ｊazz",
    "🎷",
]
ARTISTS = [
    "Moth",
    "Moth",
    "moth",
    "Various",
    "Various Artists",
    "various artists",
    "",
    "Ｏwl",
    "🦉",
    "100% Wool",
]
TITLES = ["Tides", "tides", "Tides ", 'The "B" Side', "Back\\slash", ""]
COUNTRIES = ["Norland", "Côte d'Or", "Sudland, Republic of", "Ostland"]
ADDRESSES = [f"fan{number}@post.example" for number in range(12)] + [
    "Fan0@post.example",
    "50%@post.example",
]
TAGS = [
    "hip-hop",
    "HIP-HOP",
    "r&b",
    "oslo",
    " oslo",
    "90s r&b",
    "éclair",
    "drum'n'bass",
    "NO",
    "",
    "フウbop",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "genres": list(enumerate([*GENRES, "Unused"], start=1)),
        "artists": list(enumerate(ARTISTS, start=1)),
        "countries": list(enumerate(COUNTRIES, start=1)),
        "releases": _generate_releases(rng),
        "release_genres": _generate_genre_links(rng, [*range(1, 41), 999]),
        "sale_facts": _generate_sales(rng),
        "subscribers": [
            (subscriber_id, address, *_generate_flags(rng))
            for subscriber_id, address in enumerate(ADDRESSES, start=1)
        ],
        "subscriber_genres": _generate_genre_links(
            rng, [*range(1, len(ADDRESSES) + 1), 999]
        ),
        "feed_polls": _generate_polls(rng),
        "item_pages": _generate_pages(rng),
        "place_names": [
            ("Oslo", "city"),
            ("OSLO", "state"),
            ("Oslo", "city"),
            ("no", "country_code"),
        ],
        "subscription_changes": _generate_subscription_changes(rng),
    }


def _quarter_hour_timestamp(index: int) -> datetime:
    return parse_timestamp("2025-12-31 23:00") + timedelta(minutes=15 * index)


def _generate_flags(rng) -> list:
    return rng.choices([True, True, False, None], k=2)


def _generate_genre_links(rng, entity_ids) -> list[tuple]:
    genre_ids = [*range(1, len(GENRES) + 1), 999]
    return [
        (entity_id, genre_id)
        for entity_id in entity_ids
        for genre_id in rng.sample(genre_ids, rng.randrange(7))
    ]


def _generate_releases(rng) -> list[tuple]:
    dates = [date(2025, 3, 7)] * 4 + [
        date(1969, 5, 31),
        date(2025, 12, 10),
        date(2025, 12, 22),
        date(2025, 12, 28),
    ]
    artist_ids = [*range(1, len(ARTISTS) + 1), 1, 1, 2, None, 999]
    types = ["album", "track", "album", "track", None]
    rows = [
        tuple(map(rng.choice, (TITLES, dates, artist_ids, types))) for _ in range(37)
    ]
    return [
        (release_id, *row) for release_id, row in enumerate(rows + rows[:3], start=1)
    ]


def _generate_sales(rng) -> list[tuple]:
    sales = []
    for _ in range(900):
        day = rng.choice([0, 1, 2, 3, 16, 17, 20, 24, 25, 25, 26, 26, 27, 27])
        offset_seconds = rng.choice([0, 0, 1e-6, 3599.999999, rng.uniform(0, 3600)])
        sold_at = parse_timestamp("2025-12-01") + timedelta(
            days=day, hours=rng.choice([0, 1, 7, 19, 20, 23]), seconds=offset_seconds
        )
        loaded_at = sold_at + timedelta(hours=rng.choice([0] * 8 + [1, 47, 48, 49, 90]))
        release_id = (
            1 if rng.random() < 1 / 3 else rng.choice([*range(1, 36), None, 999])
        )
        country_id = rng.choice([1, 1, 2, 3, 4, None, 999])
        sales.append(
            (
                loaded_at,
                rng.choice([0.0, 0.1, 0.2, 0.3, 7.0]),
                sold_at,
                country_id,
                release_id,
            )
        )
    sales = sorted(sales + sales[:20], key=lambda sale: sale[0])
    return [(position**2 * 10**9, *sale[1:]) for position, sale in enumerate(sales)]


def _generate_item(rng) -> dict:
    fields = item(
        rng.choice([*TITLES, "Fresh", None]),
        utc_date=rng.choice(
            [1767002400.5, 1767002400.5, 1766800000, 1767225599.999999, None]
        ),
        artist_name=rng.choice([*ARTISTS, "Moth", "Newcomer", "MOTH", None]),
        item_type=rng.choice([*"aaaatttpA", None]),
        album_title=rng.choice([None, "", "Collected"]),
        amount_paid_usd=rng.choice([0, 0.1, 7.0, 7.0, 12, None]),
        country=rng.choice([*COUNTRIES, "Newland", "", None]),
        url=rng.choice(
            ["//shop0.example/x"] * 5
            + [f"//shop{n}.example/x" for n in range(9)]
            + ["", None]
        ),
    )
    return {
        name: value
        for name, value in fields.items()
        if value is not None or rng.random() < 0.5
    }


def _generate_polls(rng) -> list[tuple]:
    bodies = [
        None,
        "",
        " \n",
        "<html>Busy</html>",
        "{}",
        '{"feed_data": {"events": null}}',
        "[]",
        make_feed_document(),
    ]
    for _ in range(24):
        events = [
            [_generate_item(rng) for _ in range(rng.choice([0, 1, 1, 1, 3]))]
            for _ in range(rng.randrange(14))
        ]
        start = 1767000000 + 300 * rng.randrange(60)
        bodies.append(
            make_feed_document(
                *events,
                None,
                start_date=start,
                end_date=start + rng.choice([0, 600, 600, 1500]),
            )
        )
    bodies += [bodies[-1], bodies[-2], bodies[-3][:-1]]
    rng.shuffle(bodies)
    timestamps = (_quarter_hour_timestamp(rng.randrange(12)) for _ in bodies)
    return [
        (poll_id, *poll)
        for poll_id, poll in enumerate(zip(timestamps, bodies, strict=True), start=1)
    ]


def _generate_pages(rng) -> list[tuple]:
    dates = ["7 March 2025"] * 6 + [
        "07 MARCH 2025",
        "31 April 2025, released 1 May 2025",
        "7 Mar 2025",
        "soon",
    ]
    comments = ["album id 007", "track id 1", "track id 2 of\nalbum id 3", "Album id 4"]
    fetches = []
    for _ in range(50):
        tags = rng.choices(TAGS, k=rng.randrange(5))
        html = page(*tags, released=rng.choice(dates), comment=rng.choice(comments))
        shop = rng.choice([0, 0, 0, *range(7)])
        fetches.append(
            (
                shop,
                rng.choice([200, 200, 200, 503, None]),
                rng.choice([html] * 10 + ["", None]),
            )
        )
    fetches += [(0, 200, page(*TAGS)), (7, 404, page("error")), (7, None, None)]
    return [
        (
            fetch_id,
            f"https://shop{shop}.example/x",
            _quarter_hour_timestamp(fetch_id // 4),
            *response,
        )
        for fetch_id, (shop, *response) in enumerate(fetches, start=1)
    ]


def _generate_subscription_changes(rng) -> list[tuple]:
    addresses = [
        *ADDRESSES[2:],
        "new@post.example",
        "a@b.c",
        "fan0@post.example\n",
        "é@post.example",
        "",
        None,
    ]
    genre_lists = [
        None,
        [],
        ["R&B", "R&B"],
        ["🎷", "Ｊazz"],
        ["Oslo"],
        ["Hiphop", "!!!"],
        ["oslo"],
        ["Oslo", None],
    ]
    changes = [
        (
            change_id,
            parse_timestamp("2026-01-01") + timedelta(hours=rng.randrange(40)),
            ADDRESSES[0] if rng.random() < 1 / 3 else rng.choice(addresses),
            rng.choice(
                ["insert", "insert", "update", "update", "update", "delete", "login"]
            ),
            *_generate_flags(rng),
            rng.choice(genre_lists),
        )
        for change_id in range(1, 241)
    ]
    return changes + changes[::9]
