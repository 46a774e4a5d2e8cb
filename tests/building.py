"""Builders for small test tables, feed documents and HTML pages. All data is synthetic."""

import json
from datetime import date, datetime
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waxtally.sources import schemas

TABLES = (
    *schemas.STAR_TABLES,
    schemas.FEED_POLLS,
    schemas.ITEM_PAGES,
    schemas.PLACE_NAMES,
    schemas.SUBSCRIPTION_CHANGES,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
RELEASE_DATE = date(2025, 3, 7)


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    assert set(rows) <= {table.name for table in TABLES}
    for table in TABLES:
        columns = dict(column.split() for column in table.ddl.split(", "))
        schema = pa.schema(
            {name: ARROW_TYPES[dtype] for name, dtype in columns.items()}
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in rows.get(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            Path(data_dir) / f"{table.name}.parquet",
        )
    return str(data_dir)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_sale_rows(*sales: tuple) -> list[tuple]:
    """Build sale rows in load order from (timestamp, release id) or (timestamp, release id, price) tuples."""
    return [
        (sale_id, price[0] if price else 1.0, parse_timestamp(timestamp), 1, release_id)
        for sale_id, (timestamp, release_id, *price) in enumerate(sales, start=1)
    ]


def item(title: str | None = "Tides", **overrides) -> dict:
    defaults = {
        "utc_date": 1767002400.5,
        "artist_name": "Moth",
        "item_type": "a",
        "item_description": title,
        "amount_paid_usd": 7.0,
        "country": "Norland",
        "url": f"//moth.example/{title}",
    }
    return defaults | overrides


def make_feed_document(*events: dict | list | None, **window) -> str:
    """Build a JSON feed document. Each event is either a single item or a list of items."""
    sale_events = [
        {"event_type": "sale", "items": [event] if isinstance(event, dict) else event}
        for event in events
    ]
    return json.dumps({"feed_data": {**window, "events": sale_events}})


def page(
    *tags: str, released: str = "7 March 2025", comment: str = "album id 7"
) -> str:
    anchors = "".join(
        f'<a class="tag" href="/browse">{escape(tag)}</a>' for tag in tags
    )
    return f'<html><meta name="description" content="released {released}">{anchors}</html><!-- {comment} -->'
