"""Shared DuckDB SQL fragments. Rounding uses integer arithmetic, so it is exact."""


def to_micros(amount: str) -> str:
    """Build SQL that converts an amount to integer micros (millionths)."""
    return f"CAST(round(({amount}) * 1000000) AS HUGEINT)"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero; null if the divisor is 0."""
    num = f"({numerator})"
    denom = f"({denominator})"
    scale = 10**decimals
    scaled_abs = (
        f"(2 * {scale} * abs({num}) + abs({denom})) // nullif(2 * abs({denom}), 0)"
    )
    return f"CAST(sign({num}) * sign({denom}) * ({scaled_abs}) AS DOUBLE) / {scale}"


def fraction(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of amounts, rounded to 4 decimal places."""
    return rounded_ratio(to_micros(numerator), to_micros(denominator), 4)


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of amounts as a percentage, rounded to 2 decimal places."""
    return rounded_ratio(f"100 * {to_micros(numerator)}", to_micros(denominator), 2)


def with_peer_metrics(relation: str, category_col: str = "category_key") -> str:
    """Build a query that adds median price, premium, rank and percentile per category and date."""
    return f"""
        SELECT *,
               {fraction("current_price - category_median_price", "category_median_price")}
                   AS premium_to_category_median,
               coalesce({rounded_ratio("cheaper", "category_sku_count - 1", 4)}, 0)
                   AS category_price_percentile
        FROM (
            SELECT *,
                   median(current_price) OVER peers AS category_median_price,
                   count(*) OVER peers AS category_sku_count,
                   rank() OVER (peers ORDER BY current_price) - 1 AS cheaper,
                   CAST(rank() OVER (peers ORDER BY current_price DESC) AS INT)
                       AS category_price_rank
            FROM {relation}
            WINDOW peers AS (PARTITION BY {category_col}, collection_date))"""


def with_series_metrics(relation: str) -> str:
    """Build a query that adds rolling averages, price changes and volatility per SKU."""
    return f"""
        SELECT *,
               current_price - prior_day_price AS day_over_day_change,
               {percent("day_over_day_change", "prior_day_price")} AS day_over_day_change_pct,
               current_price - prior_week_price AS week_over_week_change,
               {percent("week_over_week_change", "prior_week_price")} AS week_over_week_change_pct
        FROM (
            SELECT *,
                   avg(current_price) OVER (series ROWS 6 PRECEDING) AS avg_price_7d,
                   avg(current_price) OVER (series ROWS 29 PRECEDING) AS avg_price_30d,
                   count(*) OVER (series ROWS 29 PRECEDING) AS days_in_30d_window,
                   round(stddev_samp(current_price) OVER (series ROWS 29 PRECEDING), 4)
                       AS price_volatility_30d,
                   lag(current_price) OVER series AS prior_day_price,
                   lag(current_price, 7) OVER series AS prior_week_price
            FROM {relation}
            {SERIES_WINDOW})"""


def build_wide_metrics_query(relation: str) -> str:
    """Build the wide metrics query for the product detail page from the facts in ``relation``."""
    return f"""
        SELECT f.sku, {WIDE_COLUMNS}
        FROM ({with_series_metrics(f"({with_peer_metrics(relation)})")}) f
        {DIMENSION_JOINS}"""


def build_overview_query(relation: str, category_col: str) -> str:
    """Build a query for SKU count, price statistics and price index per category and date."""
    return f"""
        SELECT {category_col}, collection_date, sku_count,
               {rounded_ratio("total", "sku_count * 1000000", 2)} AS avg_price,
               {rounded_ratio("lowest", "1000000", 2)} AS min_price,
               {rounded_ratio("highest", "1000000", 2)} AS max_price,
               {rounded_ratio("highest - lowest", "1000000", 2)} AS price_spread,
               {rounded_ratio("100 * total * base_count", "sku_count * base_total", 2)} AS price_index
        FROM (
            SELECT {category_col}, collection_date, count(*) AS sku_count, sum(price) AS total,
                   min(price) AS lowest, max(price) AS highest,
                   first_value(count(*)) OVER history AS base_count,
                   first_value(sum(price)) OVER history AS base_total
            FROM (SELECT *, {to_micros("current_price")} AS price FROM {relation})
            GROUP BY {category_col}, collection_date
            WINDOW history AS (PARTITION BY {category_col} ORDER BY collection_date))"""


def with_streak_ids(relation: str, condition: str) -> str:
    """Build a gaps-and-islands query for the rows matching ``condition``.

    Consecutive matching rows of a SKU share a streak ID in the ``run`` column.
    """
    return f"""
        SELECT *, fact_no - row_number() OVER (PARTITION BY sku ORDER BY collection_date) AS run
        FROM (
            SELECT *, row_number() OVER (PARTITION BY sku ORDER BY collection_date) AS fact_no
            FROM {relation})
        WHERE {condition}"""


SERIES_WINDOW = "WINDOW series AS (PARTITION BY sku ORDER BY collection_date)"
LATEST_OBSERVATION_DATE = "(SELECT max(collection_date) FROM observations)"
DEPTH = fraction("list_price - current_price", "list_price")
PRICES_IN_RANGE = (
    "(list_price BETWEEN 0.01 AND 500 AND current_price BETWEEN 0.01 AND 500)"
)

WIDE_COLUMNS = f"""
    collection_date, title, category_name, list_price, current_price, available_count,
    avg_price_7d, avg_price_30d, day_over_day_change, day_over_day_change_pct,
    week_over_week_change, week_over_week_change_pct, category_price_rank,
    category_price_percentile, category_sku_count, {DEPTH} AS discount_depth,
    category_median_price, premium_to_category_median, price_volatility_30d"""

DIMENSION_JOINS = """
    JOIN dim_product p ON p.product_key = f.product_key
    JOIN dim_category c ON c.category_key = f.category_key"""

HAS_REQUIRED_FIELDS = """(
    sku IS NOT NULL AND title IS NOT NULL AND category IS NOT NULL
    AND list_price IS NOT NULL AND current_price IS NOT NULL)"""

DEDUPLICATED_OBSERVATIONS = f"""
    SELECT * REPLACE (coalesce(currency, 'GBP') AS currency)
    FROM observations
    WHERE {HAS_REQUIRED_FIELDS}
    QUALIFY row_number() OVER (PARTITION BY sku, collection_date ORDER BY ingest_seq DESC) = 1"""

CURRENT_VERSIONS = """
    SELECT product_key, sku, title, category_name, valid_from
    FROM dim_product LEFT JOIN dim_category USING (category_key)
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY valid_from DESC) = 1"""
