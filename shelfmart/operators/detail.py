"""Tables for the product detail page."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.money import discount_depth, percent_change, round_half_away
from shelfmart.operators.lanes import Lanes
from shelfmart.operators.peers import (
    PREMIUM,
    premium,
    with_derived_peer_metrics,
    with_peer_metrics,
    with_ranks,
)
from shelfmart.operators.rows import latest_date_subquery
from shelfmart.operators.series import (
    MONTH_WINDOW_ROWS,
    with_price_lookbacks,
    with_derived_series_metrics,
    with_series_metrics,
)
from shelfmart.operators.star import star_join, with_category_name
from shelfmart.operators.tiling import TILE, Tiling
from shelfmart.schemas import CATEGORY_DATE_KEY, SKU_DATE_KEY, Table
from shelfmart.sources.keys import KeyFilter
from shelfmart.sources.scratch import materialize

SKU_DAILY_METRICS = Table(
    "sku_daily_metrics",
    {
        "sku": "string",
        "collection_date": "date",
        "title": "string",
        "category_name": "string",
        "list_price": "double",
        "current_price": "double",
        "available_count": "int",
        "avg_price_7d": "double",
        "avg_price_30d": "double",
        "day_over_day_change": "double",
        "day_over_day_change_pct": "double",
        "week_over_week_change": "double",
        "week_over_week_change_pct": "double",
        "category_price_rank": "int",
        "category_price_percentile": "double",
        "category_sku_count": "bigint",
        "discount_depth": "double",
        "category_median_price": "double",
        PREMIUM: "double",
        "price_volatility_30d": "double",
    },
    date_column="collection_date",
    patch_key=SKU_DATE_KEY,
    lookup_keys=["sku", "title"],
    # Parquet disables dictionary encoding for a column unless values repeat within its first page.
    page_rows=16_384,
    derived=lambda: {"discount_depth": discount_depth()} | premium(),
)


def sku_daily_metrics(
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    tiling: Tiling | None = None,
    lanes: Lanes | None = None,
) -> DataFrame:
    """Compute all metrics per SKU and date, with the product title as of that date.

    Facts with an orphaned foreign key are omitted from the output but still contribute to other
    rows' time series and category metrics. Passing ``lanes`` or ``tiling`` returns the same rows
    partitioned by lane or tile, without shuffling output rows regardless of product dimension size.
    """
    if lanes:
        metrics = with_derived_series_metrics(
            with_derived_peer_metrics(lanes.measured(products, categories))
        )
    elif tiling:
        series = with_price_lookbacks(tiling.by_sku(facts))
        metrics = with_derived_series_metrics(
            rank_by_tile(series, facts, products, categories, tiling)
        )
    else:
        metrics = star_join(
            with_series_metrics(with_peer_metrics(facts)), products, categories
        )
    return metrics.withColumn("discount_depth", discount_depth()).select(
        *SKU_DAILY_METRICS.columns
    )


def rank_by_tile(
    series: DataFrame,
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    tiling: Tiling,
) -> DataFrame:
    """Add peer metrics, title and category name to ``series``, the facts partitioned by SKU.

    Titles are co-partitioned by SKU, so the facts need only one more shuffle, by tile. Facts with
    an orphaned foreign key are dropped after ranking.
    """
    titles = F.collect_list(F.struct("title"))["title"].alias("titles")
    title_map = F.map_from_entries(F.collect_list(F.struct("product_key", "titles")))
    sku_titles = (
        facts.select("sku", "product_key")
        .distinct()
        .join(products.groupBy("product_key").agg(titles), "product_key")
        .repartition(tiling.tasks, "sku")
        .groupBy("sku")
        .agg(title_map.alias("titles"))
    )
    enriched = series.join(sku_titles, "sku", "left").withColumn(
        "titles", F.expr("titles[product_key]")
    )
    ranked = with_peer_metrics(tiling.by_tile(enriched), [TILE, *CATEGORY_DATE_KEY])
    return with_category_name(
        ranked.withColumn("title", F.explode("titles")), categories
    )


def latest_sku_metrics(
    facts: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each SKU's key metrics for the latest date on which it matches both dimensions."""
    latest_keys = materialize(
        star_join(facts, products, categories)
        .groupBy("sku")
        .agg(
            F.max("collection_date").alias("collection_date"),
            F.max_by("category_key", "collection_date").alias("category_key"),
        )
    )
    # Aggregate once per SKU instead of using the per-fact sliding window the wide table needs.
    sku_stats = (
        facts.join(
            latest_keys.selectExpr("sku", "collection_date AS newest_date"), "sku"
        )
        .where("collection_date <= newest_date")
        .withColumn("recency", _recency_rank())
        .groupBy("sku")
        .agg(
            F.expr("max(current_price) FILTER (WHERE recency = 2) AS prior_day_price"),
            F.expr(
                f"stddev_samp(current_price) FILTER (WHERE recency <= {MONTH_WINDOW_ROWS}) AS spread"
            ),
        )
        .withColumn("price_volatility_30d", round_half_away(F.col("spread"), 4))
    )
    latest_metrics = _rank_selected_facts(facts, latest_keys).join(sku_stats, "sku")
    return star_join(latest_metrics, products, categories).select(
        *SKU_DATE_KEY,
        "title",
        "category_name",
        "current_price",
        "price_volatility_30d",
        "category_price_rank",
        "category_price_percentile",
        percent_change("current_price", "prior_day_price").alias(
            "day_over_day_change_pct"
        ),
        F.datediff(latest_date_subquery(facts), "collection_date").alias("days_stale"),
    )


def price_history(
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    title: str | None = None,
    sku: str | None = None,
) -> DataFrame:
    """Return the prices, moving averages, discount and rank for one title or SKU, newest first.

    If neither is given, defaults to the title shared by the most SKUs. Each scan of the facts is
    filtered by product key, SKU or category to enable Parquet data skipping.
    """
    if title is not None and sku is not None:
        raise ValueError("pick a product by title or by sku, not both")
    if sku is not None:
        key_filter = KeyFilter.listed("sku", [sku])
    else:
        matches_title = F.col("title") == (
            _most_common_title(products) if title is None else title
        )
        key_filter = KeyFilter.of(products.where(matches_title), "product_key")

    selected = materialize(
        star_join(key_filter.narrow(facts), products, categories).select(
            "sku", *CATEGORY_DATE_KEY, "title"
        )
    )
    averages = with_series_metrics(KeyFilter.of(selected).narrow(facts))
    return format_price_history(
        _rank_selected_facts(
            KeyFilter.of(selected, "category_key").narrow(facts), selected
        )
        .join(selected.select(*SKU_DATE_KEY, "title"), SKU_DATE_KEY)
        .join(
            averages.select(*SKU_DATE_KEY, "avg_price_7d", "avg_price_30d"),
            SKU_DATE_KEY,
        )
        .withColumn("discount_depth", discount_depth())
    )


def format_price_history(metrics: DataFrame) -> DataFrame:
    """Select the price history columns from a product's daily metrics, newest first."""
    return metrics.select(
        *SKU_DATE_KEY,
        _recency_rank().alias("recency"),
        "title",
        "current_price",
        "avg_price_7d",
        "avg_price_30d",
        "discount_depth",
        "category_price_rank",
    ).orderBy(F.desc("collection_date"), "sku")


def _rank_selected_facts(facts: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the selected facts with ranks, computed only for their (category, date) groups."""
    peers = facts.join(
        selected.select(*CATEGORY_DATE_KEY).distinct(), CATEGORY_DATE_KEY, "left_semi"
    )
    return with_ranks(peers).join(selected, SKU_DATE_KEY, "left_semi")


def _recency_rank() -> Column:
    return F.row_number().over(
        Window.partitionBy("sku").orderBy(F.desc("collection_date"))
    )


def _most_common_title(products: DataFrame) -> Column:
    sku_counts = products.groupBy("title").agg(F.count_distinct("sku").alias("skus"))
    return sku_counts.orderBy(F.desc("skus"), "title").limit(1).select("title").scalar()
