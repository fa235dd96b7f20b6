"""The repricing shortlist: products priced well above their category's median."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.money import percentage, relative_change
from shelfmart.operators.peers import PREMIUM, with_peer_metrics, with_premium
from shelfmart.operators.ranking import with_order_statistics
from shelfmart.operators.rows import collection_calendar, filter_to_date
from shelfmart.operators.series import lead_by_sku, lag_by_sku
from shelfmart.operators.star import star_join
from shelfmart.schemas import CATEGORY_DATE_KEY, SKU_DATE_KEY
from shelfmart.sources.scratch import materialize

# A product is overpriced if its rounded premium over the median is strictly above this.
PREMIUM_THRESHOLD = 0.15

SHORTLIST_TYPES = {
    "sku": "string",
    "collection_date": "date",
    "title": "string",
    "category_name": "string",
    "current_price": "double",
    "category_median_price": "double",
    PREMIUM: "double",
    "category_price_rank": "int",
    "category_sku_count": "bigint",
}


def repricing_shortlist(
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    threshold: float = PREMIUM_THRESHOLD,
) -> DataFrame:
    """Return the overpriced products for the latest date, largest premium first.

    Facts with an orphaned foreign key are excluded, but still count toward the peer metrics.
    """
    overpriced = with_peer_metrics(filter_to_date(facts)).where(
        F.col(PREMIUM) > threshold
    )
    return format_shortlist(star_join(overpriced, products, categories))


def build_shortlist_from_items(
    items: DataFrame, threshold: float = PREMIUM_THRESHOLD
) -> DataFrame:
    """Build the shortlist from collected items (one per SKU and date), grouped by category name."""
    renamed = items.withColumnRenamed("category", "category_name")
    peer_metrics = with_peer_metrics(renamed, ["category_name", "collection_date"])
    return peer_metrics.where(F.col(PREMIUM) > threshold).select(*SHORTLIST_TYPES)


def format_shortlist(shortlist: DataFrame) -> DataFrame:
    """Select the shortlist columns and sort by descending premium, breaking ties by SKU."""
    return shortlist.select(*SHORTLIST_TYPES).orderBy(F.desc(PREMIUM), "sku")


def top_overpriced(
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    top_n: int = 20,
    threshold: float = PREMIUM_THRESHOLD,
) -> DataFrame:
    """Return the top N shortlist rows overall (scope ``all``) and per category (``category``)."""
    order_by = [F.desc(PREMIUM), F.asc("sku")]
    per_category = materialize(
        _select_overpriced(
            filter_to_date(facts), products, categories, threshold
        ).select(
            F.lit("category").alias("scope"),
            "sku",
            F.row_number()
            .over(Window.partitionBy("category_key").orderBy(*order_by))
            .alias("place"),
            "title",
            "category_name",
            "current_price",
            PREMIUM,
        )
        # Spark applies this limit in each task before the shuffle, which mitigates category skew.
        .where(F.col("place") <= top_n)
    )
    overall = (
        per_category.orderBy(*order_by)
        .limit(top_n)
        .withColumns(
            {
                "scope": F.lit("all"),
                "place": F.row_number().over(Window.orderBy(*order_by)),
            }
        )
    )
    return overall.unionByName(per_category)


def shortlist_summary(
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    threshold: float = PREMIUM_THRESHOLD,
) -> DataFrame:
    """Return one row with the shortlist's size and its share of the latest date's SKUs."""
    latest_facts = filter_to_date(facts)
    overpriced = _select_overpriced(latest_facts, products, categories, threshold)
    return (
        latest_facts.select("collection_date")
        .unionByName(overpriced.select("category_key"), allowMissingColumns=True)
        .selectExpr(
            "max(collection_date) AS collection_date",
            "count(collection_date) AS latest_day_skus",
            "count(category_key) AS shortlist_size",
            "count(DISTINCT category_key) AS shortlist_categories",
        )
        .withColumn(
            "share_pct",
            percentage(F.col("shortlist_size"), F.col("latest_day_skus"), 1),
        )
    )


def shortlist_causes(
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    threshold: float = PREMIUM_THRESHOLD,
) -> DataFrame:
    """Classify each shortlisted product by whether it would qualify on list prices alone."""
    medians = {"median_price": "current_price", "median_list_price": "list_price"}
    premiums = with_order_statistics(
        filter_to_date(facts), CATEGORY_DATE_KEY, medians=medians
    ).withColumns(
        {
            PREMIUM: relative_change("current_price", "median_price"),
            "list_premium": relative_change("list_price", "median_list_price"),
        }
    )
    cause = F.when(F.col("list_premium") > threshold, "list_price").otherwise(
        "selling_price"
    )
    return star_join(
        premiums.where(F.col(PREMIUM) > threshold), products, categories
    ).select(
        "sku",
        "category_name",
        PREMIUM,
        "list_price",
        "median_list_price",
        "list_premium",
        cause.alias("cause"),
    )


def shortlist_turnover(
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    threshold: float = PREMIUM_THRESHOLD,
) -> DataFrame:
    """Return products that ``entered`` or ``left`` the shortlist, or went ``absent``, by date."""
    seen_on_previous_date = lag_by_sku("collection_date") == F.col("previous_date")
    premium_history = (
        star_join(with_premium(facts), products, categories)
        .join(collection_calendar(facts), "collection_date")
        .withColumns(
            {
                "premium": F.col(PREMIUM),
                "previous_premium": F.when(seen_on_previous_date, lag_by_sku(PREMIUM)),
                "stays": lead_by_sku("collection_date").eqNullSafe(F.col("next_date")),
            }
        )
    )
    # Each fact yields a transition for its own date, plus one for the next if the SKU is absent.
    transitions = premium_history.selectExpr(
        "sku",
        """stack(
            2,
            previous_date IS NOT NULL, collection_date, previous_premium, premium, 'left',
            NOT stays, next_date, premium, NULL, 'absent'
        ) AS (happened, collection_date, previous_premium, premium, way_out)""",
    )
    was_listed, is_listed = (
        (F.col(column) > threshold).eqNullSafe(True)
        for column in ("previous_premium", "premium")
    )
    return transitions.where(F.col("happened") & (was_listed != is_listed)).select(
        *SKU_DATE_KEY,
        F.when(is_listed, "entered").otherwise(F.col("way_out")).alias("movement"),
        "previous_premium",
        "premium",
    )


def _select_overpriced(
    facts: DataFrame, products: DataFrame, categories: DataFrame, threshold: float
) -> DataFrame:
    return star_join(
        with_premium(facts).where(F.col(PREMIUM) > threshold), products, categories
    )
