"""Reference SQL that specifies each query's expected result, in DuckDB's dialect.

Each spec is stored next to its query as `<name>.sql` and is written for clarity, not speed. An `{other}` placeholder
expands to the spec of that name. The library never runs the specs; the tests compare query results against them.
"""

import re
from pathlib import Path

SPEC_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_sql_spec(name: str) -> str:
    """Return the named SQL spec with its placeholders recursively expanded into subqueries."""
    template = SPEC_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{render_sql_spec(match[1])})", template
    )
