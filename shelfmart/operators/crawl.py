"""Offline crawl replay from the page archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import urls
from shelfmart.operators.extraction import (
    PRODUCT_FIELDS,
    fetched_urls,
    with_links,
    with_product_fields,
)
from shelfmart.operators.graphs import follow_chains
from shelfmart.operators.rows import get_latest_by_key
from shelfmart.parallel import run_in_parallel
from shelfmart.schemas import DEFAULT_CURRENCY, SKU_DATE_KEY, URL_DATE_KEY
from shelfmart.sources.scratch import materialize

CRAWL_KEY = ["collection_date", "start_id"]
CRAWL_ORDER = ["start_id", "page_no", "link_no"]
NOT_ARCHIVED = "not_archived"
CORRECTED_COLUMNS = ["list_price", "current_price", "available_count"]


def follow_pagination(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Follow next-page links from each start URL, for every date on which it was archived.

    Returns one row per ``collection_date``, ``start_id`` and ``page_no``, with the page's ``url``,
    ``product_hrefs`` and ``next_url``. A crawl visits each page at most once.
    """
    listings = _parse_reachable_pages(pages)
    first_pages = _build_start_urls(starts).join(
        listings.selectExpr("url", "node AS head"), "url"
    )
    targets = listings.selectExpr(
        "collection_date", "url AS next_url", "node AS next_node"
    )
    visits = follow_chains(
        first_pages.select("head").distinct(),
        listings.join(targets, ["collection_date", "next_url"]),
    )
    return (
        visits.join(listings, "node")
        .join(first_pages.drop("url"), "head")
        .selectExpr(
            *CRAWL_KEY,
            "CAST(position AS int) AS page_no",
            "url",
            "product_hrefs",
            "next_url",
        )
    )


def discover_products(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each crawl's product URLs, numbered by page and link, including duplicates."""
    return _extract_product_links(follow_pagination(starts, pages))


def pagination_audit(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Report the page count, stop reason and product link counts per date and start URL."""
    visits = follow_pagination(starts, pages)
    archived_urls = materialize(fetched_urls(pages)).withColumn("archived", F.lit(True))
    stop_urls = (
        _get_next_urls(starts, pages, visits)
        .groupBy(*CRAWL_KEY)
        .agg(
            F.max("page_no").alias("last_page"), F.max_by("url", "page_no").alias("url")
        )
        .join(archived_urls, URL_DATE_KEY, "left")
    )
    link_counts = (
        _extract_product_links(visits)
        .groupBy(*CRAWL_KEY, F.col("product_url").alias("url"))
        .agg(F.count("*").alias("links"))
        .join(archived_urls, URL_DATE_KEY, "left")
        .groupBy(*CRAWL_KEY)
        .agg(
            F.sum("links").alias("product_links"),
            F.count("*").alias("distinct_products"),
            F.count("archived").alias("archived_products"),
        )
    )
    count_columns = ["product_links", "distinct_products", "archived_products"]
    outcome = (
        F.when(F.col("last_page") == 0, "not_started")
        .when(F.isnull("url"), "complete")
        .when(F.isnull("archived"), "broken")
        .otherwise("loop")
    )
    return (
        stop_urls.join(link_counts, CRAWL_KEY, "left")
        .fillna(0, count_columns)
        .select(
            *CRAWL_KEY,
            outcome.alias("outcome"),
            F.col("url").alias("stop_url"),
            F.col("last_page").cast("bigint").alias("listing_pages"),
            *count_columns,
        )
    )


def find_pending_urls(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the listing and product URLs that each date's crawls need but are not yet archived."""
    visits = follow_pagination(starts, pages)
    listing_urls = _get_next_urls(starts, pages, visits).where("url IS NOT NULL")
    required_urls = listing_urls.selectExpr(
        *CRAWL_KEY, "url", "true AS is_listing"
    ).unionByName(
        _extract_product_links(visits).selectExpr(
            *CRAWL_KEY, "product_url AS url", "false AS is_listing"
        )
    )
    return (
        required_urls.groupBy(*URL_DATE_KEY)
        .agg(
            F.expr("if(bool_or(is_listing), 'listing', 'product') AS kind"),
            F.min("start_id").alias("first_start_id"),
        )
        .join(fetched_urls(pages), URL_DATE_KEY, "left_anti")
    )


def replay_links(starts: DataFrame, pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per discovered product link, with a priced item or a rejection ``reason``.

    The list price is the page's price including tax. The selling price is the latest feed price
    for the SKU and date, falling back to the list price.
    """
    parsed = with_product_fields(pages).select(
        *URL_DATE_KEY, "page_seq", *PRODUCT_FIELDS, "reason"
    )
    product_urls, latest_pages, feed_prices = run_in_parallel(
        pages.sparkSession,
        lambda: discover_products(starts, pages),
        lambda: materialize(get_latest_by_key(parsed, URL_DATE_KEY, "page_seq")),
        lambda: materialize(
            get_latest_by_key(filter_valid_feed_prices(feed), SKU_DATE_KEY, "feed_seq")
        ),
    )
    links = (
        product_urls.withColumnRenamed("product_url", "url")
        .join(latest_pages, URL_DATE_KEY, "left")
        .select(
            "collection_date",
            *CRAWL_ORDER,
            F.col("url").alias("source_url"),
            *PRODUCT_FIELDS,
            F.col("price_incl_tax").alias("list_price"),
            F.when(F.isnull("page_seq"), NOT_ARCHIVED)
            .otherwise(F.col("reason"))
            .alias("reason"),
        )
    )
    return links.join(feed_prices, SKU_DATE_KEY, "left").select(
        *links.columns,
        F.coalesce("feed_price", "list_price").alias("current_price"),
        F.lit(DEFAULT_CURRENCY).alias("currency"),
    )


def get_latest_items(links: DataFrame) -> DataFrame:
    """Drop rejected links and deduplicate by SKU and date, keeping the last in crawl order."""
    return get_latest_by_key(
        links.where("reason IS NULL").drop("reason"), SKU_DATE_KEY, *CRAWL_ORDER
    )


def filter_valid_feed_prices(feed: DataFrame) -> DataFrame:
    """Return feed rows with a non-null SKU, date and price, renaming the price to ``feed_price``."""
    valid_rows = feed.dropna(subset=[*SKU_DATE_KEY, "current_price"])
    return valid_rows.selectExpr(
        *SKU_DATE_KEY, "feed_seq", "current_price AS feed_price"
    )


def find_corrections(
    items: DataFrame, facts: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return the items that have no stored fact (``insert``) or differ from it (``update``)."""
    existing = facts.selectExpr(
        *SKU_DATE_KEY, *(f"{c} AS old_{c}" for c in CORRECTED_COLUMNS)
    )
    # The epsilon absorbs floating-point error so a difference equal to the tolerance still counts.
    price_diff = F.greatest(
        *(F.expr(f"abs({p} - old_{p})") for p in ("list_price", "current_price"))
    )
    has_changed = (price_diff >= tolerance - 1e-9) | F.expr(
        "NOT available_count <=> old_available_count"
    )
    action = F.when(F.isnull("old_list_price"), "insert").when(has_changed, "update")
    return (
        items.join(existing, SKU_DATE_KEY, "left")
        .withColumn("action", action)
        .dropna(subset="action")
    )


def _build_start_urls(starts: DataFrame) -> DataFrame:
    return starts.select(
        "start_id", urls.build_start_url("base_url", "slug").alias("url")
    )


def _parse_reachable_pages(pages: DataFrame) -> DataFrame:
    """Extract links from every page a crawl can reach, parsing as few other pages as possible.

    Pagination starts on listing pages and normally stays on them. If a next link points to a
    non-listing page, that page is parsed too. If it also links to a non-listing page, the rest of
    the archive is parsed.
    """
    is_listing = urls.is_listing("url")
    parsed_listings = _parse_listings(pages.where(is_listing))
    other_pages = pages.where(~is_listing)
    linked_pages = _find_linked_pages(parsed_listings, other_pages)
    if linked_pages.isEmpty():
        return parsed_listings
    parsed_linked_pages = _parse_listings(linked_pages)
    if _find_linked_pages(parsed_linked_pages, other_pages).isEmpty():
        return parsed_listings.unionByName(parsed_linked_pages)
    return parsed_listings.unionByName(_parse_listings(other_pages))


def _parse_listings(pages: DataFrame) -> DataFrame:
    parsed = with_links(pages).selectExpr(
        *URL_DATE_KEY, "page_seq AS node", "product_hrefs", "next_href"
    )
    latest = get_latest_by_key(parsed, URL_DATE_KEY, "node")
    return materialize(
        latest.withColumn("next_url", urls.resolve_url("url", "next_href"))
    )


def _find_linked_pages(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    targets = parsed.selectExpr("collection_date", "next_url AS url").where(
        ~urls.is_listing("url")
    )
    return pages.join(targets.distinct(), URL_DATE_KEY, "left_semi")


def _extract_product_links(visits: DataFrame) -> DataFrame:
    hrefs = visits.selectExpr("*", "posexplode(product_hrefs) AS (position, href)")
    return hrefs.select(
        *CRAWL_KEY,
        "page_no",
        F.expr("position + 1 AS link_no"),
        urls.resolve_url("url", "href").alias("product_url"),
    )


def _get_next_urls(starts: DataFrame, pages: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the ``url`` each crawl requests after ``page_no`` pages (the start URL for page 0)."""
    dates = pages.select(F.collect_set("collection_date")).scalar()
    start_urls = _build_start_urls(starts).select(
        "*", F.explode(dates).alias("collection_date"), F.lit(0).alias("page_no")
    )
    return start_urls.unionByName(
        visits.selectExpr(*CRAWL_KEY, "page_no", "next_url AS url")
    )
