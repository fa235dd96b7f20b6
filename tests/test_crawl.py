"""Tests for listing pagination, relisted product grouping, and crawl replay jobs."""

from random import Random

import pytest

from shelfmart.operators import crawl
from shelfmart.operators.graphs import follow_chains
from shelfmart.operators.history import relisted_product_groups
from shelfmart.plans import collection
from shelfmart.schemas import CRAWL_STARTS, DIM_PRODUCT, PAGE_ARCHIVE, PRICE_FEED
from shelfmart.sources.store import TableStore
from tests.support import rows
from tests.support.compare import tuples
from tests.support.rows import (
    SHOP_URL,
    day,
    make_df,
    listing_html,
    listing_url,
    make_page,
    product_html,
)


def make_crawl(spark, *pages):
    return collection.Crawl(
        make_df(
            spark, CRAWL_STARTS, [{"start_id": 1, "base_url": SHOP_URL, "slug": "maps"}]
        ),
        make_df(
            spark,
            PAGE_ARCHIVE,
            [make_page(seq, *fields) for seq, fields in enumerate(pages)],
        ),
        make_df(spark, PRICE_FEED, []),
    )


def test_follow_chains_handles_long_chains_merges_and_cycles(spark):
    edges = {node: node + 1 for node in range(300)} | {300: 120, 500: 7, 600: 600}
    edges |= {node: node + 1 for node in range(1000, 1063)}
    heads = [0, 250, 500, 600, 700, 1000]
    expected = []
    for head in heads:
        path = [head]
        while path[-1] in edges and edges[path[-1]] not in path:
            path.append(edges[path[-1]])
        expected += [(head, position, node) for position, node in enumerate(path, 1)]
    paths_df = follow_chains(
        spark.createDataFrame(zip(heads), "head bigint"),
        spark.createDataFrame(edges.items(), "node bigint, next_node bigint"),
    )
    assert tuples(paths_df, "head", "position", "node") == expected


def test_relisted_product_groups_handle_long_chain_and_skewed_url(spark):
    chain = [f"chain-{number}" for number in Random(2).sample(range(1000), 60)]
    sku_urls = [
        (sku, f"url-{index + offset}")
        for index, sku in enumerate(chain)
        for offset in (0, 1)
    ]
    sku_urls += [(f"crowd-{number}", "shared") for number in range(100, 300)]
    sku_urls += [("a", ""), ("b", ""), ("c", None)]
    versions = [
        rows.version(key, sku, source_url=url)
        for key, (sku, url) in enumerate(sku_urls)
    ]
    groups_df = relisted_product_groups(make_df(spark, DIM_PRODUCT, versions))
    assert tuples(groups_df.groupBy("root_sku", "group_size").count()) == [
        ("a", 1, 1),
        ("b", 1, 1),
        ("c", 1, 1),
        (min(chain), 60, 60),
        ("crowd-100", 200, 200),
    ]


@pytest.mark.parametrize("detour", [1, 3])
def test_pagination_follows_next_links_through_non_listing_urls(spark, detour):
    offer_urls = [f"{SHOP_URL}/offers/{number}" for number in range(detour)]
    page_urls = [listing_url("maps"), *offer_urls, listing_url("maps", "page-2.html")]
    bodies = [listing_html(["/p"], next_url) for next_url in [*page_urls[1:], ""]]
    source = make_crawl(spark, *zip(page_urls, bodies))
    discovered_df = crawl.discover_products(source.starts, source.pages)
    assert tuples(discovered_df, "page_no") == [
        (number + 1,) for number in range(len(page_urls))
    ]


def test_collect_items_quarantines_bad_links_idempotently(spark, tmp_path):
    source = make_crawl(
        spark,
        (listing_url("maps"), listing_html(["/good", "/spoilt", "/missing"])),
        (f"{SHOP_URL}/good", product_html("good")),
        (f"{SHOP_URL}/spoilt", product_html("spoilt")),
        (f"{SHOP_URL}/spoilt", ""),
        (listing_url("maps"), listing_html(["/missing"]), 2),
        (f"{SHOP_URL}/missing", product_html("other day"), 2),
    )
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(collection.UnparsablePage, match="spoilt.*no_title"):
        collection.collect_items(source, store, day(1), strict=True)
    assert store.version == 0

    for _ in range(2):
        items_df = collection.collect_items(source, store, day(1))
    assert tuples(items_df, "sku", "list_price", "current_price") == [("good", 10, 10)]
    assert store.written_dates(collection.COLLECTED_ITEMS) == [day(1)]
    quarantined_df = spark.read.parquet(
        store.quarantine_folder(collection.LINK_QUARANTINE)
    )
    assert tuples(quarantined_df, "link_no", "reason") == [
        (2, "no_title"),
        (3, "not_archived"),
    ]
