"""All pages and hosts in these tests are synthetic."""

import html
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest

from tests.llm.made_up import generate_text, stored, with_conflicting_columns
from waxtally.llm.html_tree import parse
from waxtally.llm.page_content import extract_article_text
from waxtally.llm.queries import page_main_texts
from waxtally.llm.site_templates import extract_main_text, find_templates

# No semantic tags or class names identify the boilerplate in this markup.
PAGE_TEMPLATE = """<html><body><div class="a1"><div>Home</div><div>About {site}</div></div>
<div class="b7"><div class="c2">{site} keeps small files on your device.</div>{article}<p>Thanks for reading {site}.</p>
<div class="d4">Offer number {offer}</div></div><div>All rights kept by {site}</div></body></html>"""


def extract_texts(spark, pages: list[tuple]) -> list[str]:
    indexed_rows = [(i, *page, "old") for i, page in enumerate(pages)]
    pages_df = spark.createDataFrame(
        indexed_rows, "i int, url string, html string, text string"
    )
    return [
        row.text
        for row in extract_main_text(with_conflicting_columns(pages_df))
        .orderBy("i")
        .collect()
    ]


def test_removes_unmarked_boilerplate_only_when_repeated_within_host(
    spark, either_plan
):
    rng, pages, expected = random.Random(6), [], []
    for site, count, paragraph in (
        ("big", 120, "<div class='e5'>{}</div>"),
        ("small", 12, "<p>{}</p>"),
    ):
        for i in range(count):
            blocks = [
                generate_text(rng, 30),
                generate_text(rng, 8),
                *["A line that many articles quote."] * (i % 3 == 0),
            ]
            article = "".join(map(paragraph.format, blocks))
            markup = PAGE_TEMPLATE.format(site=site, article=article, offer=i % 4)
            pages.append((f"https://u@{site.upper()}.example:{i}/", markup))
            expected.append("\n".join(blocks))
    # Duplicates of one page outnumber all other pages on its host.
    pages = pages + pages[-1:] * 100
    expected = expected + expected[-1:] * 100
    pages.append(("https://other.example/", "<div>All rights kept by big</div>"))
    assert extract_texts(spark, pages) == [*expected, "All rights kept by big"]


@pytest.mark.parametrize("by_page", [False, True])
def test_removes_low_frequency_notice_on_large_host(
    spark, either_plan, monkeypatch, by_page
):
    if by_page:
        monkeypatch.setattr("waxtally.llm.site_templates.HOST_ENTRIES", 10)
    markup = "<h1>Story {0}</h1><div class='k2'><p>{1}<p>{2}</div><div class='d4'>Notice {3}</div>"
    pages, expected = [("//big.example/", None)], [""]
    for host, num_pages, num_notices in (("big", 1500, 25), ("small", 12, 2)):
        for i in range(num_pages):
            # One duplicated article appears on 4% of the large host's pages, as often as each notice.
            blocks = [
                f"How tale {min(i, 1440)} began.",
                f"How tale {min(i, 1440)} ended.",
            ]
            pages.append(
                (f"//{host}.example/", markup.format(i, *blocks, i % num_notices))
            )
            expected.append("\n".join([f"Story {i}", *blocks]))
    assert extract_texts(spark, pages + pages[:3]) == expected + expected[:3]


def test_near_duplicates_in_article_tags_keep_their_text(spark):
    body = "<h1>Same title</h1><p>The same long story, told on every page.</p><p>Edition {}</p>"
    pages = [
        (
            "//a.example/",
            f"<article>{body.format(i)}<div class='x'>Like us</div></article>",
        )
        for i in range(10)
    ]
    expected = [
        f"Same title\nThe same long story, told on every page.\nEdition {i}"
        for i in range(10)
    ]
    assert extract_texts(spark, pages) == expected


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<P>a &amp;amp; b&nbsp;&#x1F600; &lt;p&gt;<p>c\n <B>d</b>e<br>f",
            "a &amp; b 😀 <p>\nc de\nf",
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><p title="a>b">1 < 2</p><style>p{}',
            "1 < 2",
        ),
        (
            "<ul><li>a<li><p>b<li>c</ul></div><table><tr><td>d<td>e<tr><td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x<footer>f</footer></article>y",
            "T\nx",
        ),
        (
            "<main><p>x</p><aside>a</aside><form>b</form><p hidden>c<p style='display: none'>d</main>",
            "x",
        ),
        (
            "<article><h1>T</h1></article><section id='comments'><article>A far longer comment</article></section>",
            "T",
        ),
        (
            "<form class='with-sidebar'><h1>T</h1><p>A story</p><div class='sidebar'>s</div></form>",
            "T\nA story",
        ),
        (
            "<div><a href=/>Home</a> <a href=/b>News</a></div><p>See <a href=/c>this page</a>",
            "See this page",
        ),
        (
            "<div><h1>T</h1><p>The lead</p></div><div><p>The rest</p></div>",
            "T\nThe lead\nThe rest",
        ),
        (
            "<article><h1>T</h1><p>one</article><article><p>two</article><aside><article>no</aside>",
            "T\none\ntwo",
        ),
        (
            "<p>Welcome<div class='content has-sidebar'><article><h2>T</h2><p>x</article></div>",
            "T\nx",
        ),
        (
            "<div class='sidebar-left'><article><h2>T</h2><p>x</article><div class='ad'>y</div></div>",
            "T\nx",
        ),
        (
            "<h1>Site</h1><article class='post tag-social'><h2>T</h2><p>x</article>",
            "T\nx",
        ),
        (
            "<article><p>x<section id='social-impact'><p>y</section><h2 id='related-work'>z</h2></article>",
            "x\ny\nz",
        ),
        (
            "<article><p>x<section id='cookies'><h2>y</h2></section><div class='notice'><p>z</div></article>",
            "x\ny\nz",
        ),
        (
            "<article><header><h2>Title</h2></header><pre>x <i class='comment'># y</i></pre></article>",
            "Title\nx # y",
        ),
        (
            "<article><p>x<div class='ad-slot'>y</div><p class='share-this'><a>z</a><div id='comments'><p>no",
            "x",
        ),
        (
            "<h1>T</h1><p>The story<div class='sidebar'><article><p>y</article></div><p role='dialog'>z",
            "T\nThe story",
        ),
        (
            "<article><p>x</article><article><a>Ann</a><p>Yes.</article><article><a>Bo</a><p>No.</article>",
            "x",
        ),
        (
            "<article><p>x<ul><li><a>Tool</a><p>Good.<li><a>Toy</a><p>Bad.</ul></article>",
            "x\nTool\nGood.\nToy\nBad.",
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<p>kept</p>" + "<a x='" * 50_000, "kept"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_without_template_counts(markup, text):
    assert extract_article_text(parse(markup), {}) == text


@pytest.mark.parametrize(
    "body",
    [
        "<section><p>{}<p>{}<p>{}<p>{}</section>",
        "<section><h2>{}</h2><p>{}<p>{}</section><section><p>{}</section>",
        "<div><p>{}<p>{}<p>{}</div><div><p>{}</div>",
        "<div class='quote'>{}</div><div>{}<br>{}</div><p>{}",
        "<div><div><b>{}</b><p>{}</div><div><b>{}</b><p>{}</div></div>",
    ],
)
@pytest.mark.parametrize("paragraphs", [1, 30])
def test_extracts_full_multi_container_article_without_comments(body, paragraphs):
    rng = random.Random(2)
    lead = [generate_text(rng, 60), generate_text(rng, 60 * paragraphs)]
    rest = ["Dawn", generate_text(rng, 300), "Dusk", "The end."]
    comment = "<div><div><a href=/u>Reader {0}</a> <time>{0} May</time></div><p>Nice story!</div>"
    thread = f"<div><h3>Two answers</h3>{comment.format(1)}{comment.format(2)}</div>"
    markup = f"<main><section><h1>T</h1><p>{lead[0]}<p>{lead[1]}</section>{body.format(*rest)}{thread}</main>"
    assert extract_article_text(parse(markup), {}) == "\n".join(["T", *lead, *rest])


@pytest.mark.parametrize("lead", [1, 299, 300, 9000])
def test_keeps_body_regardless_of_lead_length(lead):
    blocks = ["T", "By Ann", "a" * lead, "b" * 5000]
    markup = "<main><div><h1>{}</h1><p>{}<p>{}</div><div><p>{}</div></main>".format(
        *blocks
    )
    assert extract_article_text(parse(markup), {}) == "\n".join(blocks)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_html = "<p>word " * 30_000
    pages = [
        (None, "<p>a"),
        ("no host", "<p>a"),
        ("", "<p>a"),
        ("//h/", None),
        ("//h/", ""),
        ("//h/", long_html),
    ]
    assert extract_texts(spark, pages) == [
        "a",
        "a",
        "a",
        "",
        "",
        "\n".join(["word"] * 30_000),
    ]
    assert extract_texts(spark, []) == []


def expected_article_text(page: dict) -> str:
    blocks = re.split(
        "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_query_returns_text_of_every_article(spark, sample_dir):
    texts = {
        (page["page_id"], page["url"]): expected_article_text(page)
        for page in stored(sample_dir, "pages")
    }
    assert set(page_main_texts(spark, sample_dir).collect()) == {
        (*key, text, len(text)) for key, text in texts.items()
    }


def test_subtree_counts_identify_articles_without_semantic_markup(spark, sample_dir):
    """The largest host rotates 60 menus, ads and footers across 320 pages, so the recurrence threshold is two pages."""
    source_pages = stored(sample_dir.replace("sf0.01", "sf0.1"), "pages")
    ((host, _),) = Counter(
        urlsplit(page["url"]).hostname for page in source_pages
    ).most_common(1)
    # Duplicates count as one page, so deduplicate before computing the expected counts.
    source_pages = {
        expected_article_text(page): page
        for page in source_pages
        if urlsplit(page["url"]).hostname == host
    }
    tag_pattern = re.compile(r"<(/?)(?:article|nav|footer|a|div)\b[^>]*>")
    plain_html = [
        tag_pattern.sub(r"<\1div>", page["html"]) for page in source_pages.values()
    ]
    assert source_pages.keys().isdisjoint(
        extract_article_text(parse(markup), {}) for markup in plain_html
    )

    pages_df = spark.createDataFrame(
        [(f"//{host}/", markup) for markup in plain_html], ["url", "html"]
    )
    templates_df = find_templates(pages_df, min_pages=2, recurring_pages=2)
    counts = Counter(
        tree
        for markup in plain_html
        for tree in {e.subtree for e in parse(markup).elements if e.block is e}
    )
    assert dict(templates_df.select("subtree", "count").collect()) == {
        tree: n for tree, n in counts.items() if n > 1
    }
    assert (
        sum(
            row.text in source_pages
            for row in extract_main_text(pages_df, templates_df).collect()
        )
        > 0.98 * len(source_pages)
        > 290
    )
