"""A small synthetic dataset covering all tables, with a high proportion of edge cases.

Includes tied, zero, negative and boundary prices, orphaned foreign keys just above the stored key
range, overlapping validity intervals, multiple current versions, strings that are empty or need
quoting, and link cycles.
"""

from datetime import timedelta
from itertools import count
from json import dumps
from random import Random

from tests.support import rows
from tests.support.rows import NOON, day

SKUS = ["", "A", "a", "é", *(f"sku-{number}" for number in range(20))]
TITLES = [
    "",
    "Tides",
    "tides",
    " Tides ",
    'Say "when", then',
    "Two\nlines\r\nor\rmore\\",
    "Café 😀",
]
CATEGORIES = ["Fiction", "fiction", "", "Unknown", "Maps, old"]
PRICES = [10, 10, 11.5, 1, 1.01, 8, 32, 250, 287.51, 0.01, 500, 500.01, 0, -4, 1e5]
STORED_DAYS = [
    day_number for day_number in range(1, 45) if day_number not in (6, 20, 21)
]


def generate_edge_case_tables(seed=7):
    rng = Random(seed)
    products = _generate_product_versions(rng)
    pages = _generate_pages(rng)
    return {
        "dim_category": rows.categories(*CATEGORIES),
        "dim_date": [
            rows.calendar_row(day(day_number))
            for day_number in STORED_DAYS
            if day_number != 9
        ],
        "dim_product": products,
        "fact_price_daily": _generate_facts(rng, products),
        "fact_staging": _generate_staged_facts(rng, products),
        "observations": _generate_observations(rng),
        "run_log": [
            _generate_run_log_row(rng, run_id)
            for run_id in rng.sample(range(1, 90), 40)
        ],
        "crawl_starts": [
            {"start_id": 9 - index, "base_url": rows.SHOP_URL, "slug": slug}
            for index, slug in enumerate(["one", "two", "one", "three", "never"])
        ],
        "page_archive": pages,
        "archive_lines": _generate_archive_lines(pages),
        "price_feed": _generate_price_feed(rng),
    }


def _generate_product_versions(rng):
    surrogate_keys = count(1)
    return [
        rows.version(
            next(surrogate_keys),
            sku,
            start_day,
            rng.choice([None, None, start_day - 2, start_day, start_day + 9]),
            title=rng.choice(TITLES),
            category_key=rng.choice([1, 1, 2, 3, 4, 6]),
            rating=rng.choice([None, 0, 2, 5]),
            source_url=rng.choice([None, "", f"{rows.SHOP_URL}/{rng.randrange(14)}"]),
            is_current=rng.random() < 0.6,
        )
        for sku in SKUS[:-3]
        for start_day in rng.sample(range(1, 45), rng.randint(1, 4))
    ]


def _generate_facts(rng, products):
    facts = []
    for sku in SKUS[:-3]:
        product_keys = [
            product["product_key"] for product in products if product["sku"] == sku
        ]
        price = rng.choice(PRICES)
        category_key = rng.choice([1, 1, 2])
        for day_number in STORED_DAYS[
            rng.choice([0, 0, 12]) : rng.choice([30, None, None])
        ]:
            if rng.random() < 0.15:
                price = rng.choice(PRICES)
            if rng.random() < 0.05:
                category_key = rng.choice([1, 1, 2, 3, 5, 6])
            if rng.random() < 0.9:
                overrides = {
                    "product_key": rng.choice(
                        product_keys * 9 + [1, len(products) + 1]
                    ),
                    "category_key": category_key,
                    "list_price": rng.choice([price, 16.0, 16.0, 16.0, 320.0, 0.0]),
                    "available_count": rng.choice([None, 0, -1, 3, 3, 8]),
                }
                facts.append(rows.make_fact(sku, day_number, price, **overrides))
    return facts


def _generate_staged_facts(rng, products):
    staged_facts = [
        rows.make_fact(
            rng.choice(SKUS),
            rng.choice([6, 8, 9, 12, 40]),
            rng.choice(PRICES),
            stage_seq=seq,
            product_key=rng.randint(1, len(products) + 4),
            category_key=rng.choice([1, 1, 2, 4, 6]),
            loaded_at=NOON - timedelta(minutes=seq),
        )
        for seq in range(120)
    ]
    return _with_nulls_and_copies(rng, staged_facts, list(rows.make_fact()))


def _generate_observations(rng):
    observations = [
        rows.item(
            seq,
            rng.choice(SKUS[:4] + SKUS[8:]),
            rng.choice([-3, 6, 15, 44, 45, 45, 45, 47, 47, 47]),
            rng.choice(PRICES),
            title=rng.choice(TITLES[:2] * 3 + TITLES),
            category=rng.choice(["Fiction"] * 9 + CATEGORIES + ["Fiction ", "New"]),
            rating=rng.randrange(6),
            received_at=NOON + timedelta(days=43, minutes=30 * rng.randrange(150)),
        )
        for seq in range(220)
    ]
    nullable_columns = set(rows.item(0)) - {
        "ingest_seq",
        "collection_date",
        "received_at",
    }
    return _with_nulls_and_copies(rng, observations, sorted(nullable_columns)) + [
        rows.item(220, None, 46)
    ]


def _generate_price_feed(rng):
    prices = [
        {
            "feed_seq": seq,
            "sku": rng.choice(SKUS[:12]),
            "collection_date": day(rng.choice([44, 45])),
            "current_price": rng.choice(PRICES),
            "received_at": NOON,
        }
        for seq in range(30)
    ]
    return _with_nulls_and_copies(
        rng, prices, ["sku", "collection_date", "current_price"]
    )


def _generate_run_log_row(rng, run_id):
    failed_checks = rng.choice(
        [None, [], ["freshness"], ["b", "b", None], ["B", "freshness"]]
    )
    return {
        "run_id": run_id,
        "run_date": day(rng.choice([1, 2, 3, 5, 8, 13, 45, 47])),
        "started_at": NOON,
        "finished_at": rng.choice([None, NOON]),
        **dict.fromkeys(
            ("rows_in", "rows_loaded", "rows_rejected", "checks_passed"), 0
        ),
        "checks_failed": len(failed_checks or []),
        "failed_check_names": failed_checks,
        "status": rng.choice(["success", "failed", "running", "Success"]),
        "duration_seconds": rng.choice([None, 0.5, 7.0]),
    }


def _generate_pages(rng):
    product_urls = [
        f"{rows.SHOP_URL}/catalogue/item-{number}/index.html" for number in range(18)
    ]
    listing_urls = [rows.listing_url(slug) for slug in ("one", "two", "three")]
    listing_urls += [
        rows.listing_url("one", f"page-{number}.html") for number in range(2, 7)
    ]
    listing_urls += [f"{rows.SHOP_URL}/offers/{number}" for number in range(2)]

    def generate_listing_html():
        hrefs = [
            url.removeprefix(rows.SHOP_URL) for url in rng.choices(product_urls, k=5)
        ]
        return rows.listing_html(
            hrefs, rng.choice([None, "", *listing_urls, *listing_urls])
        )

    def generate_product_html():
        sku, title, category = map(
            rng.choice, (SKUS[:12], TITLES, [None, "Fiction", "Fiction"])
        )
        html = rows.product_html(sku, title, f"£{rng.choice(PRICES)}", category)
        return rng.choice([html] * 8 + ["", html.partition("<table")[0]])

    fetches = [
        (
            url,
            generate_listing_html() if url in listing_urls else generate_product_html(),
            day_number,
        )
        for day_number in (44, 45)
        for url in [*listing_urls, *product_urls, "HTTP://Other.Example", "no address"]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2, 3]))
    ]
    rng.shuffle(fetches)
    pages = []
    fetched_at = NOON + timedelta(hours=11, microseconds=600_000)
    for seq, fetch in zip(rng.sample(range(1000), len(fetches)), fetches):
        fetched_at += timedelta(
            seconds=rng.choice([0, 0.5, 0.999999, 1, 2, 300, 300.000001])
        )
        pages.append(rows.make_page(seq, *fetch, fetched_at=fetched_at))
    return pages


def _generate_archive_lines(pages):
    lines = [
        (
            f"{page['collection_date']}.jsonl.gz",
            dumps(page, default=lambda value: value.isoformat()),
        )
        for page in pages
    ]
    valid_line = lines[0][1]
    lines += [
        ("notes.jsonl.gz", line)
        for line in (
            valid_line,
            valid_line,
            f"\t{valid_line} ",
            valid_line[:-9],
            "",
            "{}",
        )
    ]
    return [
        {"line_seq": seq, "file_name": name, "line": line}
        for seq, (name, line) in enumerate(lines)
    ]


def _with_nulls_and_copies(rng, records, nullable_columns):
    for record in records:
        if rng.random() < 0.25:
            record[rng.choice(nullable_columns)] = None
    records += rng.choices(records, k=len(records) // 8)
    rng.shuffle(records)
    return records
