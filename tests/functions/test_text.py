from tests.functions.applying import apply
from waxtally.functions import text


def test_title_case_matches_python_str_title(spark):
    names = [
        "hip-hop",
        "90s r&b",
        "drum'n'bass",
        " two  SPACES\n",
        "éCLAIR",
        "фолк-рок",
        "フウbop",
        "ßa ǆa",
        "ΟΔΟΣ",
        "",
    ]
    assert apply(spark, text.title_case, names) == [name.title() for name in names]


def test_full_url_adds_scheme_only_when_missing(spark):
    urls = ["//a.example/x", "http://a.example", "https://a.example", "", None]
    assert apply(spark, text.full_url, urls) == [
        "https://a.example/x",
        *urls[1:3],
        None,
        None,
    ]


def test_url_host_excludes_path_and_query(spark):
    urls = [
        "//A.example/x//y",
        "http://b.example?from=//c",
        "//c.example",
        "///x",
        "no host",
        None,
    ]
    assert apply(spark, text.url_host, urls) == [
        "a.example",
        "b.example",
        "c.example",
        None,
        None,
        None,
    ]


def test_form_and_database_email_patterns_differ(spark):
    # Synthetic email addresses.
    emails = [
        "a.b+c@post.example",
        "50%@post.example",
        "a@b.c",
        "a@post.example\n",
        "é@post.example",
        None,
    ]
    form_matches = apply(
        spark, lambda email: text.is_full_match(email, text.FORM_EMAIL_PATTERN), emails
    )
    database_matches = apply(
        spark,
        lambda email: text.is_full_match(email, text.DATABASE_EMAIL_PATTERN),
        emails,
    )
    assert form_matches == [True, False, True, False, False, False]
    assert database_matches == [True, True, False, False, False, False]
