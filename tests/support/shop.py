"""A synthetic warehouse large enough for fact rows to dominate shuffle volume."""

from tests.support import rows

SKUS, DAYS = 500, 40
FACT_COUNT = SKUS * DAYS


def write_shop(folder):
    """Write a warehouse with one fact per SKU per day.

    The day 1 fact for ``sku-0`` has an orphaned product key.
    """
    facts = [
        rows.make_fact(
            f"sku-{n}",
            day_number,
            1 + n * day_number % 97 / 10,
            product_key=n,
            category_key=1 + n % 2,
        )
        for day_number in range(1, DAYS + 1)
        for n in range(SKUS)
    ]
    facts[0]["product_key"] = SKUS
    return rows.write_tables(
        folder,
        dim_category=rows.categories("Fiction", "Travel"),
        dim_date=[
            rows.calendar_row(rows.day(day_number)) for day_number in range(1, DAYS + 1)
        ],
        dim_product=[
            rows.version(n, f"sku-{n}", title=f"Volume {n}", category_key=1 + n % 2)
            for n in range(SKUS)
        ],
        fact_price_daily=facts,
    )
