"""Main-text extraction by removing each site's template.

The first pass hashes the subtree of every block element and counts, per host, the pages that contain each hash.
The second pass removes the recurring subtrees. Counts are partially aggregated in each task, so a large host does not
become a hot key, and pages are shuffled only when the combined templates are too large to broadcast. Hosts with too
many recurring subtrees for one list are scanned again, so that each page gets only the subtrees it contains.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    least,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from waxtally.llm.expressions import empty_if_null
from waxtally.llm.html_tree import ParsedPage, parse
from waxtally.llm.page_content import extract_article_text
from waxtally.llm.side_tables import SHORT_ROWS, SideTable
from waxtally.operators.joins import lookup_join, sample_for_skew
from waxtally.scratch import stage, stage_with_metrics

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
MIN_PAGES = 3
RECURRING_SHARE = 0.05
# A subtree found on this many pages counts as recurring, regardless of their share of the host's pages.
RECURRING_PAGES = 50
SITE_WIDE_SHARE = 0.8
# Maximum size of a template list that is joined to every page of a host. Does not affect results.
HOST_ENTRIES = 1000
# Sentinel hash representing the page itself. Real subtree hashes are never negative.
ANY_PAGE = -1


def find_templates(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    recurring_share: float = RECURRING_SHARE,
    site_wide_share: float = SITE_WIDE_SHARE,
    recurring_pages: int = RECURRING_PAGES,
) -> DataFrame:
    """Return each recurring `subtree` per `host`, with a `site_wide` flag.

    A subtree recurs if it appears on at least `min_pages` pages, and on either `recurring_share` of the host's pages
    or `recurring_pages` pages. Pages are deduplicated by article, so mirrors and duplicate rows do not turn an article
    into a template. The `site_wide` share uses the page count plus one, so that tiny sites do not reach it by chance.
    """
    outline = arrow_udf(
        _extract_outlines, "struct<article: bigint, subtrees: array<bigint>>"
    )(empty_if_null("html"))
    outlines = pages.where(_host() != "").select(
        _host().alias("host"), outline.alias("page")
    )
    deduplicated = outlines.groupBy("host", "page.article").agg(
        F.min("page.subtrees").alias("subtrees")
    )
    counts = (
        deduplicated.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    candidates = stage(counts.where(col("count") >= min_pages))

    is_total = col("subtree") == ANY_PAGE
    host_totals = candidates.where(is_total).select("host", col("count").alias("pages"))
    is_recurring = col("count") >= least(
        recurring_share * col("pages"), lit(recurring_pages)
    )
    recurring = lookup_join(candidates.where(~is_total), host_totals, "host").where(
        is_recurring
    )
    site_wide = col("count") >= site_wide_share * (col("pages") + 1)
    return recurring.select("host", "subtree", "count", site_wide.alias("site_wide"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the article `text` to each page (`url`, `html`), with one block per line.

    `templates` is the output of `find_templates` and is computed from `pages` by default. Null or empty HTML yields an
    empty string, and malformed HTML is parsed on a best-effort basis. A page without a host has no template and is
    cleaned using only its markup. Duplicate rows are preserved, and empty input yields empty output. An existing
    `text` column is replaced; other columns are preserved.
    """
    templates = stage(find_templates(pages) if templates is None else templates)
    oversized = templates.groupBy("host").count().where(col("count") > HOST_ENTRIES)
    oversized_hosts = SideTable.of(
        oversized.select("host", lit(True).alias("is_varied"))
    )

    def with_join_keys(df: DataFrame) -> DataFrame:
        """Return each `row` with its template join keys: `host`, plus a `page` hash if the template is oversized."""
        row = struct(*(df[f"`{name}`"] for name in df.drop("text").columns))
        flagged = oversized_hosts.joined_to(
            df.select(row.alias("row"), _host().alias("host")), "host", "left"
        )
        return flagged.withColumn(
            "page", when(col("is_varied"), xxhash64("row.html")).otherwise(0)
        )

    def explode_subtrees(df: DataFrame) -> DataFrame:
        subtrees = arrow_udf(_subtree_lists, "array<bigint>")(empty_if_null("row.html"))
        return (
            with_join_keys(df)
            .where("is_varied")
            .select("host", "page", explode(subtrees).alias("subtree"))
        )

    entries = oversized_hosts.joined_to(templates, "host", "left_anti").withColumn(
        "page", lit(0).cast("bigint")
    )
    if oversized_hosts.length:
        entries = entries.unionByName(
            lookup_join(
                explode_subtrees(pages),
                templates,
                ["host", "subtree"],
                probe=explode_subtrees(sample_for_skew(pages)),
            )
        )
    join_keys = ["host", "page"]
    template_agg = collect_list(struct("subtree", "site_wide")).alias("template")
    lookup = (
        entries.select(*join_keys, "subtree", "site_wide")
        .distinct()
        .groupBy(*join_keys)
        .agg(template_agg)
    )
    lookup, metrics = stage_with_metrics(lookup, entries=F.sum(size("template")))

    if (metrics["entries"] or 0) <= SHORT_ROWS:
        joined = with_join_keys(pages).join(broadcast(lookup), join_keys, "left")
    else:
        joined = lookup_join(
            with_join_keys(pages),
            lookup,
            join_keys,
            "left",
            probe=with_join_keys(sample_for_skew(pages)),
        )
    text = arrow_udf(_extract_articles, "string")(
        empty_if_null("row.html"), "template.subtree", "template.site_wide"
    )
    return joined.select("row.*", text.alias("text"))


def _host() -> Column:
    """Return the lowercase host of `url` without user info or port, or an empty string if there is none."""
    return lower(regexp_extract(empty_if_null("url"), HOST_PATTERN, 1))


def _subtree_hashes(page: ParsedPage) -> list[int]:
    return sorted(
        {
            ANY_PAGE,
            *(element.subtree for element in page.elements if element.block is element),
        }
    )


def _subtree_lists(pages: pa.Array) -> pa.Array:
    return pa.array(
        (_subtree_hashes(parse(html.as_py())) for html in pages), pa.list_(pa.int64())
    )


def _extract_outlines(pages: pa.Array) -> pa.Array:
    article_hashes, subtrees = [], []
    for html in pages:
        page = parse(html.as_py())
        article_hashes.append(
            xxhash.xxh3_64_intdigest(extract_article_text(page, {}).encode()) >> 1
        )
        subtrees.append(_subtree_hashes(page))
    columns = [
        pa.array(article_hashes, pa.int64()),
        pa.array(subtrees, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(columns, ["article", "subtrees"])


def _extract_articles(
    pages: pa.Array, subtrees: pa.Array, site_wide: pa.Array
) -> pa.Array:
    def build_template(*fields: pa.ListScalar) -> dict[int, bool]:
        return dict(
            zip(
                *(
                    field.values.to_numpy(False).tolist()
                    for field in fields
                    if field.is_valid
                ),
                strict=True,
            )
        )

    rows = zip(pages, subtrees, site_wide, strict=True)
    return pa.array(
        (
            extract_article_text(parse(html.as_py()), build_template(*fields))
            for html, *fields in rows
        ),
        pa.string(),
    )
