import html
import random
from html.parser import HTMLParser

from tests.functions.applying import apply
from waxtally.functions import markup

# Synthetic HTML fragments, many of them deliberately adversarial.
HTML_FRAGMENTS = [
    '<a class="tag">plain</a>',
    "<A HREF='/x' CLASS='pill tag small'>upper</A>",
    "<a class=tag>bare</a >",
    '<a\nclass = "tag"\n><b>nes</b>ted &amp; <i title="a>b">more</i></a>',
    '<a class="tag"> padded\n</a>',
    '<a class="tag"></a>',
    '<a class="tag">a<!-- </a> -->b 1 < 2 &lt;b&gt;</a>',
    '<a class="tag-more">no</a><a class="tags">no</a><a class="TAG">no</a>',
    '<a data-class="tag" title=" class=tag ">no</a><abbr class="tag">no</abbr>',
    "<p title='<a class=\"tag\">no</a><!-- no -->'>text</p>",
    '<!-- <a class="tag">no</a> <meta name="description" content="no"> -->',
    "<script>if (a<b) x = '<a class=\"tag\">no</a><!-- no -->';</script>",
    '<STYLE>/* <a class="tag">no</a> */</STYLE>',
    "<!-- over\ntwo - lines <script> -->",
    '<meta name="description" content="first &quot;one&quot;">',
    "<META content=\"a > b, it's\" NAME='description'/>",
    "<meta name=description content=bare>",
    '<meta name="description">',
    '<meta name="Description" content="no"><meta property="og:description" content="no">',
    "it's 3 < 4 & so on",
]


class ReferenceParser(HTMLParser):
    """Extracts a page's expected tags, comments and descriptions using the standard library parser."""

    def __init__(self, text):
        super().__init__()
        self.tags = []
        self.comments = []
        self.descriptions = []
        self.in_tag = False
        self.feed(text)
        self.close()

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "a" and "tag" in attrs.get("class", "").split():
            self.tags.append("")
            self.in_tag = True
        if tag == "meta" and attrs.get("name") == "description":
            self.descriptions.append(attrs.get("content", ""))

    def handle_endtag(self, tag):
        self.in_tag &= tag != "a"

    def handle_data(self, data):
        if self.in_tag:
            self.tags[-1] += data

    def handle_comment(self, data):
        self.comments.append(data)


def tags(page):
    return markup.extract_visible_texts(markup.extract_tag_anchors(page))


def description(page):
    return markup.decode_entities(markup.extract_meta_description(page))


def test_extraction_matches_reference_parser(spark):
    rng = random.Random(1)
    pages = HTML_FRAGMENTS + [
        "".join(rng.choices(HTML_FRAGMENTS, k=8)) for _ in range(200)
    ]
    parsed_pages = [ReferenceParser(page) for page in pages]
    assert apply(spark, tags, pages) == [parsed.tags for parsed in parsed_pages]
    assert apply(spark, markup.comments, pages) == [
        parsed.comments for parsed in parsed_pages
    ]
    assert apply(spark, description, pages) == [
        (parsed.descriptions or [""])[0] for parsed in parsed_pages
    ]


def test_named_and_numeric_entities_are_decoded_once(spark):
    texts = [
        "r&amp;b &amp;amp; &#x27;&#39;&#X41 &#128512; &eacute;&Eacute;&apos;&NotEqualTilde;",
        "&copy 2020 &notit; &ampere &nosuch; & &; &# &#x;",
        "&#0; &#xD800; &#x110000; &#99999999999999999999; &#150; &#129; &#0000000065;",
        "",
    ]
    assert apply(spark, markup.decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_escape_and_decode_round_trip(spark):
    texts = ['<b> & "quotes" &amp;']
    assert apply(spark, markup.escape, texts) == [
        "&lt;b&gt; &amp; &quot;quotes&quot; &amp;amp;"
    ]
    assert (
        apply(spark, lambda text: markup.decode_entities(markup.escape(text)), texts)
        == texts
    )


def test_extracts_tag_at_end_of_large_page(spark):
    page = (
        "<p class='x'>word</p>" * 100_000
        + "<!--"
        + "- " * 100_000
        + '--><a class="tag">last</a>'
    )
    assert apply(spark, tags, [page]) == [["last"]]


def test_handles_unclosed_markup(spark):
    pages = [
        '<a class="tag">open',
        '<!-- <a class="tag">no</a>',
        '<script><a class="tag">no</a>',
        "<a " * 50_000,
        None,
    ]
    assert apply(spark, tags, pages) == [["open"], [], [], [], None]
