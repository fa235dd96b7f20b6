"""Tests for price metrics on small series with hand-calculated expected values."""

from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfmart.functions.money import relative_change
from shelfmart.operators import detail, overview, peers, ranking, series, shortlist
from tests.support.compare import collect_rows, tuples
from tests.support.rows import day, make_fact, star

FIVE_DAY_FACTS = [
    make_fact(sku, day_num, price, category_key=category)
    for sku, category, prices in [
        ("A", 1, [10, 12, 11, 9, 15]),
        ("B", 1, [20, 20, 20, 20, 25]),
        ("C", 2, [5, 5, 6, 7, 8]),
    ]
    for day_num, price in enumerate(prices, 1)
]


def make_single_day_facts(*prices):
    return [make_fact(f"sku-{i}", 1, price) for i, price in enumerate(prices)]


def make_single_sku_facts(*prices):
    return [
        make_fact(on=day_num, price=price) for day_num, price in enumerate(prices, 1)
    ]


def test_sku_daily_metrics_over_five_days(spark, either_ranking):
    metrics = collect_rows(detail.sku_daily_metrics(*star(spark, FIVE_DAY_FACTS)))
    by_key = {(row["sku"], row["collection_date"].day): row for row in metrics}
    assert len(metrics) == len(by_key) == 15
    expected = {
        "avg_price_7d": 11.4,
        "avg_price_30d": 11.4,
        "day_over_day_change": 6.0,
        "day_over_day_change_pct": 66.67,
        "week_over_week_change": None,
        "category_price_rank": 2,
        "category_price_percentile": 0.0,
        "category_sku_count": 2,
        "discount_depth": 0.25,
        "category_median_price": 20.0,
        "premium_to_category_median": -0.25,
        "price_volatility_30d": 2.3022,
    }
    assert {column: by_key["A", 5][column] for column in expected} == expected
    assert by_key["A", 1]["price_volatility_30d"] is None
    assert by_key["B", 5]["discount_depth"] == -0.25
    assert by_key["C", 5]["premium_to_category_median"] == 0.0


def test_overview_and_shortlist_over_five_days(spark):
    tables = star(spark, FIVE_DAY_FACTS)
    snapshot = overview.latest_category_snapshot(tables.facts, tables.categories)
    assert tuples(snapshot) == [
        ("Fiction", day(5), 2, 20.0, 10.0, 133.33),
        ("Nonfiction", day(5), 1, 8.0, 0.0, 160.0),
    ]
    assert tuples(shortlist.repricing_shortlist(*tables), "sku", peers.PREMIUM) == [
        ("B", 0.25)
    ]
    assert tuples(shortlist.repricing_shortlist(*tables, threshold=0.25)) == []


def test_rolling_windows_count_rows_not_days(spark):
    every_other_day = [make_fact(on=2 * n, price=n) for n in range(1, 36)]
    latest = series.with_series_metrics(star(spark, every_other_day).facts).where(
        "fact_no = 35"
    )
    columns = [
        "avg_price_7d",
        "avg_price_30d",
        "week_over_week_change_pct",
        "price_volatility_30d",
    ]
    assert tuples(latest, *columns) == [(32.0, 20.5, 25.0, 8.8034)]


def test_volatility_is_zero_after_outlier_leaves_window(spark):
    volatility = series.price_volatility(
        star(spark, make_single_sku_facts(1e15, *[19.99] * 30)).facts
    )
    assert tuples(volatility, "collection_date", "price_volatility_30d")[-1] == (
        day(31),
        0.0,
    )


def test_ties_share_a_rank(spark, either_ranking):
    ranked = peers.with_peer_metrics(
        star(spark, make_single_day_facts(10, 20, 20, 30)).facts
    )
    columns = [
        "category_price_rank",
        "category_price_percentile",
        "category_median_price",
    ]
    assert tuples(ranked, *columns) == [
        (1, 1, 20),
        (2, 0.3333, 20),
        (2, 0.3333, 20),
        (4, 0, 20),
    ]


def test_ranks_of_arbitrary_doubles(spark, either_ranking):
    rng = Random(1)
    prices = [rng.gauss(0, 10 ** rng.randint(-3, 9)) for _ in range(300)]
    prices += [0.0, -0.0, 1e300, -1e300, *prices[:40]]
    ranked = peers.with_ranks(star(spark, make_single_day_facts(*prices)).facts)
    expected = sorted(
        (price, 1 + sum(other > price for other in prices)) for price in prices
    )
    assert tuples(ranked, "current_price", "category_price_rank") == expected


def test_shortlist_filters_on_rounded_premium_and_is_sorted(spark, either_ranking):
    facts = make_single_day_facts(287.50, 287.51, 287.52, 300, 300, *[250] * 6)
    shortlisted = collect_rows(shortlist.repricing_shortlist(*star(spark, facts)))
    assert [(row["sku"], row[peers.PREMIUM]) for row in shortlisted] == [
        ("sku-3", 0.2),
        ("sku-4", 0.2),
        ("sku-2", 0.1501),
    ]


def test_shortlist_is_empty_when_median_is_zero(spark):
    assert shortlist.repricing_shortlist(
        *star(spark, make_single_day_facts(0, 0, 5))
    ).isEmpty()


def test_index_is_null_when_base_prices_sum_to_zero_as_decimals(spark):
    tables = star(
        spark,
        [
            *make_single_day_facts(0.1, 0.2, -0.3),
            make_fact("a", 2, 1.00),
            make_fact("b", 2, 1.01),
        ],
    )
    result = overview.category_overview(tables.facts, tables.categories)
    assert tuples(result, "avg_price", "price_index") == [(0.0, None), (1.01, None)]


def test_relative_change_matches_decimal_half_up_rounding(spark):
    # These base prices (in cents) put many ratios exactly on a rounding tie.
    bases = [32, 160, -800, 4_000, 20_000, 1_999]
    pairs = spark.range(-500, 6_000).select(
        F.explode(F.lit(bases)).alias("base"),
        F.expr("if(id > 5000, id * 199, id) AS cents"),
    )
    prices = pairs.selectExpr("*", "cents / 100D AS price", "base / 100D AS base_price")
    changes = prices.select("cents", "base", relative_change("price", "base_price"))
    for cents, base, change in changes.collect():
        expected = (Decimal(cents - base) / base).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        assert repr(change) == repr(float(expected) + 0.0)


def test_price_history_filters_by_sku_or_title(spark):
    tables = star(spark, FIVE_DAY_FACTS)
    history = collect_rows(detail.price_history(*tables, sku="A"))
    assert [(row["recency"], row["current_price"]) for row in history] == list(
        enumerate([15, 9, 11, 12, 10], 1)
    )
    assert detail.price_history(*tables, title="No Such Book").isEmpty()
    with pytest.raises(ValueError):
        detail.price_history(*tables, title="Harbour Tales", sku="A")


def test_nulls_rank_lowest_and_are_excluded_from_median(spark, either_ranking):
    prices = [
        ("a", None),
        ("a", -10.0),
        ("a", 20.0),
        ("a", 30.0),
        ("b", None),
        (None, 5.0),
    ]
    df = spark.createDataFrame(prices, "shelf string, price double")
    ranked = ranking.with_order_statistics(df, ["shelf"], "price", {"median": "price"})
    assert tuples(ranked, "shelf", "price", "rows_below", "rows_above", "median") == [
        ("a", -10, 1, 2, 20),
        ("a", 20, 2, 1, 20),
        ("a", 30, 3, 0, 20),
        ("a", None, 0, 3, 20),
        ("b", None, 0, 0, None),
        (None, 5, 0, 0, 5),
    ]
    quartiles = ranking.group_quantiles(df, ["shelf"], {"price": {"upper": 0.75}})
    assert tuples(quartiles) == [("a", 4, 25), ("b", 1, None), (None, 1, 5)]
