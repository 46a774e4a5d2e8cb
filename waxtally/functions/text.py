"""String helpers for names, email addresses and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from waxtally.functions import to_column

# The sign-up form and the subscriber table intentionally use different email patterns.
FORM_EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+"
DATABASE_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Null or an extra trailing newline returns false."""
    return coalesce(to_column(text).rlike(rf"\A(?:{pattern})\z"), lit(False))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return when(to_column(text) != "", to_column(text))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of cased letters: '90s r&b' becomes '90S R&B'.

    `initcap` treats only spaces as word boundaries, so it is applied to each run separately.
    """
    runs = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return array_join(transform(runs, lambda run: initcap(run)), "")


def normalise_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and strip non-alphanumeric characters so that spelling variants match."""
    return regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "")


def full_url(url: Column | str) -> Column:
    """Prepend 'https:' if the scheme is missing, as in most feed URLs. Null or empty input returns null."""
    url = to_column(url)
    return when(url.startswith("http"), url).when(url != "", concat(lit("https:"), url))


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host between the first '//' and the next '/' or '?', or null if absent."""
    return null_if_empty(lower(regexp_extract(url, r"//([^/?]*)", 1)))
