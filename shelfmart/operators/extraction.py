"""Deduplicate archived pages and extract their links, attributes and product records.

Pages are parsed in the scan stage to keep HTML bodies out of joins and aggregations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import fields, markup, urls
from shelfmart.schemas import URL_DATE_KEY
from shelfmart.sources.tables import repartition_small_input

# Row labels in a product page's information table.
SKU_LABEL = "UPC"
AMOUNT_LABELS = {
    "price_excl_tax": "Price (excl. tax)",
    "price_incl_tax": "Price (incl. tax)",
    "tax": "Tax",
}
AVAILABILITY_LABEL = "Availability"
REVIEWS_LABEL = "Number of reviews"

PRODUCT_FIELDS = [
    "sku",
    "title",
    "category",
    *AMOUNT_LABELS,
    "availability_text",
    "available_count",
    "rating",
    "num_reviews",
]


def latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest archived page per date and URL, with copy and distinct body counts."""
    page_struct = "struct(page_seq, status_code, fetched_at, CAST(length(html) AS bigint) AS html_chars)"
    # Compare bodies by SHA-256 digest to avoid shuffling the HTML.
    return (
        pages.selectExpr(
            *URL_DATE_KEY, "sha2(html, 256) AS digest", f"{page_struct} AS copy"
        )
        .groupBy(*URL_DATE_KEY, "digest")
        .agg(F.max("copy").alias("copy"), F.count("*").alias("copies"))
        .groupBy(*URL_DATE_KEY)
        .agg(
            F.max("copy").alias("copy"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("distinct_bodies"),
        )
        .select(*URL_DATE_KEY, "copy.*", "copies", "distinct_bodies")
    )


def fetched_urls(pages: DataFrame) -> DataFrame:
    """Return the distinct URLs archived on each date."""
    return pages.select(*URL_DATE_KEY).distinct()


def with_links(pages: DataFrame) -> DataFrame:
    """Add each page's raw, unresolved ``product_hrefs`` and ``next_href``."""
    links_df = repartition_small_input(pages).withColumn(
        "links", markup.extract_links("html")
    )
    return links_df.select(*pages.columns, "links.*")


def listing_links(pages: DataFrame) -> DataFrame:
    """Return one row per product or next-page link on each page, resolved to an absolute URL."""
    stack_expr = (
        "stack(2, 'product', product_hrefs, 'next', array(next_href)) AS (kind, hrefs)"
    )
    return (
        with_links(pages)
        .selectExpr("page_seq", "url", stack_expr)
        .selectExpr("page_seq", "url", "kind", "posexplode(hrefs) AS (position, href)")
        .where("href IS NOT NULL")
        .select(
            "page_seq",
            "kind",
            F.expr("position + 1 AS link_no"),
            "href",
            urls.resolve_url("url", "href").alias("link_url"),
        )
    )


def page_attributes(pages: DataFrame) -> DataFrame:
    """Return one row per page and information table label, keeping each label's last value."""
    return _with_product_texts(pages).selectExpr(
        "page_seq", "explode(texts.labels) AS (label, value)"
    )


def with_product_fields(pages: DataFrame) -> DataFrame:
    """Add the typed product fields and a rejection ``reason``, which is null if the page parses."""
    availability = F.coalesce(_get_label_value(AVAILABILITY_LABEL), F.lit(""))
    reviews = F.coalesce(_get_label_value(REVIEWS_LABEL), F.lit("0"))
    parsed_df = _with_product_texts(pages).withColumns(
        {
            "sku": _get_label_value(SKU_LABEL),
            "title": F.col("texts.title"),
            "category": fields.leaf_category(F.col("texts.breadcrumb")),
            **{
                name: fields.parse_price(_get_label_value(label))
                for name, label in AMOUNT_LABELS.items()
            },
            "availability_text": availability,
            "available_count": fields.parse_stock(availability),
            "rating": fields.parse_rating(F.col("texts.rating_classes")),
            "num_reviews": reviews.try_cast("int"),
        }
    )
    reason = (
        F.when(F.isnull("title"), "no_title")
        .when(F.isnull("texts.rating_classes"), "no_rating")
        .when(F.isnull("sku"), "no_sku")
        .when(
            F.expr(" OR ".join(f"{amount} IS NULL" for amount in AMOUNT_LABELS)),
            "bad_price",
        )
        .when(~reviews.rlike(fields.INTEGER_PATTERN), "bad_reviews")
    )
    return parsed_df.withColumn("reason", reason).drop("texts")


def product_records(pages: DataFrame) -> DataFrame:
    """Return one typed record per successfully parsed product page."""
    valid_df = with_product_fields(pages).where("reason IS NULL")
    return valid_df.selectExpr("page_seq", *PRODUCT_FIELDS, "url AS source_url")


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Return non-listing pages that fail to parse, with their body and rejection ``reason``."""
    parsed_df = with_product_fields(pages.where(~urls.is_listing("url")))
    return parsed_df.where("reason IS NOT NULL").select(*pages.columns, "reason")


def _with_product_texts(pages: DataFrame) -> DataFrame:
    return repartition_small_input(pages).withColumn(
        "texts", markup.extract_product_texts("html")
    )


def _get_label_value(label: str) -> Column:
    return F.try_element_at("texts.labels", F.lit(label))
