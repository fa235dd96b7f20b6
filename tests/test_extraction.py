"""Tests for page parsing and URL resolution. The malformed HTML is synthetic."""

from random import Random
from time import perf_counter

from shelfmart.functions import urls
from shelfmart.operators import extraction
from shelfmart.queries.archive import rejected_pages
from shelfmart.schemas import PAGE_ARCHIVE
from tests.support.brute_force import Document
from tests.support.compare import collect_rows, tuples
from tests.support.rows import SHOP_URL, make_df, make_page, product_html, write_tables

# Examples from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q, plus cases that a
# normalising resolver would change.
RESOLVED_URLS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/../g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "g//h?": "http://a/b/c/g//h?",
    "HTTPS://B/x/../%7e y": "HTTPS://B/%7e y",
}


def parse_pages(spark, transform, *bodies):
    pages_df = make_df(
        spark,
        PAGE_ARCHIVE,
        [make_page(n, SHOP_URL, html) for n, html in enumerate(bodies)],
    )
    return collect_rows(transform(pages_df).orderBy("page_seq"))


def field(spark, column, *bodies):
    return [
        row[column]
        for row in parse_pages(spark, extraction.with_product_fields, *bodies)
    ]


def test_resolve_url_follows_rfc_3986(spark):
    links = [("http://a/b/c/d;p?q", href) for href in RESOLVED_URLS] + [
        ("http://a", "x"),
        ("a", None),
    ]
    resolved_df = spark.createDataFrame(links, "url string, href string").select(
        "href", urls.resolve_url("url", "href")
    )
    assert dict(resolved_df.collect()) == RESOLVED_URLS | {
        "x": "http://a/x",
        None: None,
    }


def test_parses_prices(spark):
    texts = ["£45.17", "£1,234.50", "-3.5", "12.", ".75", "<b>£32.34</b> was £99.00"]
    pages = (product_html(price=text) for text in texts)
    assert field(spark, "price_incl_tax", *pages) == [45.17, 1, 3.5, 12, 75, 32.34]


def test_parses_stock_counts(spark):
    texts = [
        "In stock (19 available)",
        "(7&nbsp;\n available)",
        "(3 Available)",
        "Sold out",
        None,
    ]
    pages = (product_html(labels={"Availability": text}) for text in texts)
    assert field(spark, "available_count", *pages) == [19, 7, None, None, None]


def test_parses_ratings(spark):
    css_classes = [
        "star-rating Five",
        "Two\tstar-rating",
        "star-rating Six",
        "star-rating small One",
    ]
    pages = (
        product_html(rating=class_names)
        for class_names in [*css_classes, "star-rating"]
    )
    assert field(spark, "rating", *pages) == [5, 2, 0, 0, 0]


def test_parses_titles_and_categories(spark):
    titles = [
        "&nbsp;It&#39;s &amp; is\n",
        "A <em> B </em> <!-- c --> D",
        "1 < 2  3",
        "",
    ]
    pages = (product_html(title=title) for title in titles)
    assert field(spark, "title", *pages) == ["It's & is", "ABD", "1 < 2  3", ""]
    pages = product_html(category="Travel"), product_html(category=None)
    assert field(spark, "category", *pages) == ["Travel", "Unknown"]


def test_reports_first_rejection_reason(spark):
    expected_reasons = {
        "": "no_title",
        product_html().replace("product_main", "product_main_old"): "no_title",
        product_html(sku=None, rating="Star-Rating"): "no_rating",
        product_html(sku=None, price="free"): "no_sku",
        product_html(labels={"Tax": None, "Number of reviews": "many"}): "bad_price",
        product_html(labels={"Number of reviews": ""}): "bad_reviews",
        product_html(sku="", labels={"Number of reviews": "+3"}): None,
        product_html().partition("</td></tr></table>")[0]: None,
    }
    assert field(spark, "reason", *expected_reasons) == list(expected_reasons.values())


def test_parses_malformed_tables(spark):
    html = """<TABLE CLASS='table-striped x table'><TR><TH>a<TD>1<TD>2<TR><TD>3<TH>b
              <tr><th>alone</th></tr><tr><th>a</th><td><p>last</div></td></tr></TABLE>
              <table class=table><tr><th>c</th><td>other table</td></tr></table>"""
    attributes = parse_pages(spark, extraction.page_attributes, html)
    assert {row["label"]: row["value"] for row in attributes} == {"a": "last", "b": "3"}


def test_extracts_only_product_and_pagination_links(spark):
    html = """<script>x = '<li class="next"><a href="script">'</SCRIPT >
              <!-- <li class="next"><a href="comment"></a></li> -->
              <article title='a > b' class=product_pod><a href="cover"></a><h3><a>none</a>
                <a data-href="no" HREF = "x?a=1&amp;b=2&copy=3" href="second"><a href=y/></h3>
              </article><h3><a href="outside"></a></h3>
              <ul><li class="next"><li><a href="sibling"></a><li class="next"><a href="real">
              <article class="product_pod"><h3><a href="cut"""
    [row] = parse_pages(spark, extraction.with_links, html)
    assert (row["product_hrefs"], row["next_href"]) == (
        ["x?a=1&b=2&copy=3", "y/"],
        "real",
    )


def test_parses_large_pages_without_truncation(spark):
    padding = "<div><p>" + "words &amp; " * 100_000 + "</p>" + "<div>" * 5_000
    assert field(spark, "sku", padding + product_html()) == ["sku-1"]


def test_extraction_matches_reference_parser_on_random_markup(spark):
    rng = Random(3)
    templates = [
        '<article class="a product_pod">{}</article>',
        '<article class="product_pods">{}</article>',
        "<h3>{}</h3>",
        '<UL><LI CLASS="next">{}</LI></UL>',
        '<table class="table table-striped"><tr><th>{}</th><td>{}</td></tr></table>',
        "<table><tr><td>{}</td><th>{}</th></tr></table>",
        "<div>{}</div><span> {} </span>",
    ]

    def generate_markup(depth):
        if not depth:
            n = rng.randrange(99)
            return rng.choice([f'<a href="{n}">&lt;</a>', f" {n} ", "<br>", "<!--x-->"])
        return rng.choice(templates).format(
            generate_markup(depth - 1) + generate_markup(0), generate_markup(depth - 1)
        )

    pages = [generate_markup(5) for _ in range(300)]
    link_rows = parse_pages(spark, extraction.with_links, *pages)
    attributes = parse_pages(spark, extraction.page_attributes, *pages)
    for page_seq, (document, row) in enumerate(zip(map(Document, pages), link_rows)):
        assert row["product_hrefs"] == document.product_hrefs()
        assert row["next_href"] == next(iter(document.next_hrefs()), None)
        page_labels = {
            attr["label"]: attr["value"]
            for attr in attributes
            if attr["page_seq"] == page_seq
        }
        assert page_labels == document.labels()


def test_deeply_nested_unmatched_end_tags_parse_within_time_limit(spark):
    html = "<div>" * 100_000 + "</p>" * 100_000 + product_html()
    records_df = extraction.product_records(
        make_df(spark, PAGE_ARCHIVE, [make_page(1, SHOP_URL, html)])
    )
    assert tuples(records_df, "sku") == [("sku-1",)]
    # Time the second run to exclude worker startup.
    start_time = perf_counter()
    assert tuples(records_df, "title") == [("Harbour Tales",)]
    assert perf_counter() - start_time < 10


def test_rejected_page_is_quarantined_with_its_html(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, page_archive=[make_page(1, SHOP_URL, "<p>Back soon</p>")]
    )
    rejected_pages(spark, data_dir, str(tmp_path / "quarantine"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert tuples(quarantined_df, "html", "reason") == [
        ("<p>Back soon</p>", "no_title")
    ]
