"""Tests for estimates and models, using exact results where available or held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfmart.models import forecast, price_gate, price_levels, segments, titles
from shelfmart.queries import metrics, models, repricing
from shelfmart.schemas import DIM_CATEGORY, DIM_PRODUCT, OBSERVATIONS
from shelfmart.sources.tables import read_facts
from tests.support.compare import collect_rows, run_sql, tuples
from tests.support.rows import categories, day, make_fact, make_df, item, star, version


def read_denormalized_facts(folder, condition="true"):
    query = f"FROM fact_price_daily JOIN dim_category USING (category_key) WHERE {condition}"
    return pd.DataFrame(run_sql(folder, query))


def within_rank_error(prices, estimate, quantile):
    return (
        (prices < estimate).mean() - 0.01
        <= quantile
        <= (prices <= estimate).mean() + 0.01
    )


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, folder):
    facts = read_denormalized_facts(folder)
    monthly = facts.assign(period=[f"{dt:%Y-%m}" for dt in facts.collection_date])
    groups = pd.concat([monthly, facts.assign(period="all")]).groupby(
        ["category_name", "period"]
    )
    quantile_rows = tuples(metrics.approx_category_quantiles(spark, folder))
    assert len(quantile_rows) == len(groups)
    for name, period, count, *estimates in quantile_rows:
        prices = groups.get_group((name, period)).current_price
        assert count == len(prices) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.05, 0.25, 0.5, 0.75, 0.95)):
            assert within_rank_error(prices, estimate, quantile)


def test_approx_shortlist_uses_median_within_rank_error(spark, folder):
    is_latest = "collection_date = (SELECT max(collection_date) FROM fact_price_daily)"
    latest = read_denormalized_facts(folder, is_latest)
    shortlist = pd.DataFrame(
        collect_rows(repricing.get_approx_shortlist(spark, folder))
    )
    product_keys = {row["product_key"] for row in run_sql(folder, "FROM dim_product")}
    assert sorted(shortlist.sku) == sorted(
        latest[latest.product_key.isin(product_keys)].sku
    )
    assert (shortlist.flagged == (shortlist.premium > 0.15)).all()
    for name, group in shortlist.groupby("category_name"):
        [median] = set(group.approx_median)
        assert within_rank_error(
            latest[latest.category_name == name].current_price, median, 0.5
        )
        expected = group.current_price / (median or np.nan) - 1
        assert np.allclose(group.premium, expected, atol=0.000051, equal_nan=True)


def test_approx_assortment_size_is_within_tolerance(spark, folder):
    exact_counts = run_sql(
        folder,
        """SELECT DISTINCT category_name, collection_date,
                  count(*) OVER (days RANGE CURRENT ROW) AS today,
                  count(DISTINCT sku) OVER (days RANGE INTERVAL 29 DAYS PRECEDING) AS recent,
                  count(DISTINCT sku) OVER days AS ever
           FROM fact_price_daily JOIN dim_category USING (category_key)
           WINDOW days AS (PARTITION BY category_name ORDER BY collection_date) ORDER BY ALL""",
    )
    estimates = tuples(metrics.approx_assortment_size(spark, folder))
    for (*key, daily, rolling, total), expected in zip(
        estimates, exact_counts, strict=True
    ):
        assert [*key, daily] == list(expected.values())[:3]
        assert (rolling, total) == pytest.approx(
            (expected["recent"], expected["ever"]), rel=0.03
        )


def test_adjusted_index_matches_dense_regression(spark, folder):
    index = pd.DataFrame(collect_rows(models.mix_adjusted_index(spark, folder)))
    facts = read_denormalized_facts(folder, "current_price BETWEEN 0.01 AND 500")
    assert set(index.category_name) == set(facts.category_name)
    for name, group in facts.groupby("category_name"):
        dates, skus = (
            pd.get_dummies(group[c], dtype=float) for c in ("collection_date", "sku")
        )
        design = np.hstack([dates.iloc[:, 1:], skus])
        inverse = np.linalg.pinv(design.T @ design, 1e-10, hermitian=True)
        effects = inverse @ design.T @ np.log(group.current_price)
        # An effect is estimable only if the design matrix uniquely determines its coefficient.
        estimable = np.isclose(np.diag(inverse @ design.T @ design), 1)
        expected = 100 * np.exp(
            np.r_[0, np.where(estimable, effects, np.nan)][: dates.shape[1]]
        )
        actual = index[index.category_name == name].sort_values("collection_date")
        assert list(actual.sku_count) == list(dates.sum())
        assert np.allclose(actual.adjusted_index, expected, rtol=1e-7, equal_nan=True)


def test_adjusted_index_is_null_for_dates_disconnected_from_base_date(spark):
    prices = [
        ("a", 1, 10),
        ("a", 4, 20),
        ("b", 2, 3),
        ("b", 4, 4),
        ("c", 3, 7),
        ("once", 4, 400),
    ]
    tables = star(spark, [make_fact(*price) for price in prices])
    index = price_levels.mix_adjusted_index(tables.facts, tables.categories)
    actual = [value for _, value in tuples(index, "collection_date", "adjusted_index")]
    assert actual == pytest.approx([100, 150, None, 200])


def test_forecast_beats_last_price_baseline_on_held_out_week(spark, medium_dir):
    forecasts = models.price_forecast(spark, medium_dir)
    errors = forecast.forecast_errors(forecasts).first()
    assert errors.tested >= 2_000
    assert errors.model_error < 0.95 * errors.last_price_error


def test_forecast_returns_expected_rows_without_data_leakage(spark, awkward_dir):
    facts = read_facts(spark, awkward_dir)
    cutoff = day(37)
    query = "FROM fact_price_daily WHERE least(list_price, current_price) >= 0.01"
    query += " AND greatest(list_price, current_price) <= 500 ORDER BY collection_date"
    valid_rows = run_sql(awkward_dir, query)
    prices = {
        (row["sku"], row["collection_date"]): row["current_price"] for row in valid_rows
    }
    latest = {sku: price for (sku, dt), price in prices.items() if dt <= cutoff}
    week = [cutoff + timedelta(days=n) for n in range(1, 8)]

    actual = tuples(forecast.price_forecast(facts))
    expected = sorted(
        (sku, d, latest[sku], prices.get((sku, d))) for sku in latest for d in week
    )
    assert [row[:4] for row in actual] == expected
    assert all(0 < row[4] < np.inf for row in actual)
    perturbed = F.when(F.col("collection_date") > cutoff, 77.0).otherwise(
        F.col("current_price")
    )
    perturbed_result = tuples(
        forecast.price_forecast(facts.withColumn("current_price", perturbed))
    )
    assert [row[4] for row in perturbed_result] == [row[4] for row in actual]


def test_title_classifier_predicts_held_out_categories(spark, medium_dir):
    predictions = models.category_from_title(spark, medium_dir)
    assert predictions.where("predicted_category IS NULL").isEmpty()
    assert titles.accuracy(predictions).first().accuracy > 0.6


def test_title_classifier_fits_only_training_split_and_predicts_all_splits(spark):
    products = [
        version(1, "a5", title="Old Name", category_key=3),
        version(2, "a5", since=2, title="Coast Road Atlas", category_key=2),
        version(3, "b5", title="Murder at Sea"),
        version(4, "c5", title="A Quiet Murder"),
        version(5, "d0", title="ROAD atlas", category_key=3),
        version(6, "e0", title="", category_key=4),
        version(7, "f5", title="never seen", category_key=4),
        version(8, "g5", category_key=99),
    ]
    predictions = titles.category_from_title(
        make_df(spark, DIM_PRODUCT, products),
        make_df(spark, DIM_CATEGORY, categories("Crime", "Maps", "Poetry", "Unknown")),
    )
    assert tuples(predictions, "sku", "role", "predicted_category") == [
        ("a5", "train", "Maps"),
        ("b5", "train", "Crime"),
        ("c5", "train", "Crime"),
        ("d0", "test", "Maps"),
        ("e0", "unknown", "Crime"),
        ("f5", "unknown", "Crime"),
    ]


def test_segments_converge_with_low_within_cluster_variance(spark, folder):
    actual = pd.DataFrame(
        collect_rows(models.price_behaviour_segments(spark, folder))
    ).sort_values("sku")
    expected = run_sql(
        folder,
        """SELECT median(ratio) AS a, min(ratio) AS b, avg(CAST(changed AS INT)) AS c
           FROM (SELECT sku, current_price / list_price AS ratio,
                        current_price <> lag(current_price)
                            OVER (PARTITION BY sku ORDER BY collection_date) AS changed
                 FROM fact_price_daily
                 WHERE current_price BETWEEN 0.01 AND 500 AND list_price BETWEEN 0.01 AND 500)
           GROUP BY sku HAVING count(*) >= 14 ORDER BY sku""",
    )
    features = actual[segments.FEATURES]
    assert np.allclose(features, pd.DataFrame(expected))

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(actual.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    sq_errors = sq_distances[
        np.arange(len(actual)), centroids.index.get_indexer(actual.segment)
    ]
    assert set(actual.segment) <= set(range(5))
    assert (sq_errors == sq_distances.min(axis=1)).mean() >= 0.97
    assert sq_errors.sum() <= 0.4 * (scaled**2).sum().sum()


@pytest.mark.parametrize("skus", ["a", "abc"])
def test_identical_features_yield_one_segment(spark, skus):
    facts = star(
        spark, [make_fact(sku, day_num) for sku in skus for day_num in range(14)]
    ).facts
    assert tuples(segments.price_behaviour_segments(facts), "segment") == [(0,)] * len(
        skus
    )


@pytest.mark.parametrize(
    "sku", ["sku", "concat('new-', sku) AS sku"], ids=["known", "new"]
)
def test_price_gate_flags_decimal_shifts_with_few_false_positives(
    spark, medium_dir, sku
):
    facts = read_facts(spark, medium_dir)
    is_held_out = (
        F.col("collection_date") == facts.select(F.max("collection_date")).first()[0]
    )
    # Score each held-out price unchanged and with a synthetic decimal shift in each direction.
    items = facts.where(is_held_out).selectExpr(
        sku,
        "collection_date",
        "list_price",
        """stack(3, 0L, current_price, 1L, current_price * 10, 2L, current_price / 10)
           AS (ingest_seq, current_price)""",
    )
    scored = price_gate.learned_price_gate(facts.where(~is_held_out), items)
    suspect_rates = dict(
        scored.groupBy("ingest_seq").agg(F.expr("avg(int(suspect))")).collect()
    )
    assert suspect_rates[0] < 0.03 and min(suspect_rates[1], suspect_rates[2]) > 0.97


def test_price_gate_handles_new_products_and_invalid_prices(spark):
    facts = star(
        spark, [make_fact(on=day_num, price=20) for day_num in range(20)]
    ).facts
    items = [
        item(1, price=20.2),
        item(1, price=20.2),
        item(2, price=60),
        item(3, "new", price=10),
        item(4, "new", price=2),
        item(5, price=0),
        item(6, price=None),
        item(7, None, list_price=None),
        item(8, "new", price=99_999, list_price=99_999),
        item(9, "new", price=99_999, list_price=None),
        item(10, price=20, list_price=2_000),
    ]
    scored = price_gate.learned_price_gate(facts, make_df(spark, OBSERVATIONS, items))
    assert tuples(scored, "ingest_seq", "basis", "suspect") == [
        (1, "history", False),
        (2, "history", True),
        (3, "list_price", False),
        (4, "list_price", True),
        (5, "history", True),
        (6, "history", True),
        (7, None, False),
        (8, "market", True),
        (9, "market", True),
        (10, "history", True),
    ]


def test_price_gate_flags_all_prices_outside_fixed_range(spark, medium_dir):
    out_of_range = (
        "NOT (current_price BETWEEN 0.01 AND 500 AND list_price BETWEEN 0.01 AND 500)"
    )
    scored = models.learned_price_gate(spark, medium_dir).where(out_of_range)
    assert set(tuples(scored, "suspect")) == {(True,)}


def test_price_gate_accepts_promotional_price_seen_over_a_month_ago(spark):
    history = [make_fact("steady", day_num, 20) for day_num in range(80)]
    history += [
        make_fact("promoted", day_num, 10 if day_num < 50 else 20)
        for day_num in range(80)
    ]
    items = make_df(
        spark,
        OBSERVATIONS,
        [item(1, sku, 81, 10, list_price=20) for sku in ("promoted", "steady")],
    )
    scored = price_gate.learned_price_gate(star(spark, history).facts, items)
    assert tuples(scored, "sku", "suspect") == [("promoted", False), ("steady", True)]


def test_forecast_beats_baseline_when_cutoff_weekday_has_no_facts(spark):
    seasonal_facts = [
        make_fact(on=n, price=8 if day(n).weekday() >= 5 else 10) for n in range(80)
    ]
    cutoff = day(74)
    facts = star(
        spark, [f for f in seasonal_facts if (f["collection_date"] - cutoff).days % 7]
    ).facts
    errors = forecast.forecast_errors(forecast.price_forecast(facts, cutoff)).first()
    assert errors.model_error < errors.last_price_error / 2


@pytest.mark.parametrize(
    ("query", "figure"),
    [
        (models.price_forecast, "last_price_error"),
        (models.category_from_title, "held-out titles: {"),
        (models.price_behaviour_segments, "'segment': "),
    ],
)
def test_models_report_evaluation_metrics(spark, small_dir, capsys, query, figure):
    query(spark, small_dir)
    assert figure in capsys.readouterr().err
