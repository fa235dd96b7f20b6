"""DuckDB SQL equivalents of the ``shelfmart.queries.metrics`` queries."""

from shelfmart.queries import sql_parts as sql

_SERIES_METRICS = sql.with_series_metrics("fact_price_daily")
_PEER_METRICS = sql.with_peer_metrics("fact_price_daily")

PRICE_MOVING_AVG = f"""
    SELECT sku, collection_date, current_price, avg_price_7d, avg_price_30d, days_in_30d_window
    FROM ({_SERIES_METRICS})"""

PRICE_CHANGE = f"""
    SELECT sku, collection_date, current_price,
           prior_day_price, day_over_day_change, day_over_day_change_pct,
           prior_week_price, week_over_week_change, week_over_week_change_pct
    FROM ({_SERIES_METRICS})"""

PRICE_VOLATILITY = f"""
    SELECT sku, collection_date, days_in_30d_window AS n_days, price_volatility_30d
    FROM ({_SERIES_METRICS})"""

CALENDAR_PRICE_METRICS = """
    WITH days AS (
        SELECT sku,
               CAST(unnest(generate_series(
                   min(collection_date), max(collection_date), INTERVAL 1 DAY)) AS DATE)
                   AS calendar_date
        FROM fact_price_daily GROUP BY sku)
    SELECT d.sku, calendar_date, current_price AS price,
           CAST(calendar_date - collection_date AS INT) AS price_age_days,
           avg(current_price) OVER (filled ROWS 6 PRECEDING) AS avg_price_7_days,
           lag(current_price, 7) OVER filled AS price_week_ago,
           current_price - lag(current_price, 7) OVER filled AS week_change
    FROM days d
    ASOF JOIN fact_price_daily f ON f.sku = d.sku AND calendar_date >= collection_date
    WINDOW filled AS (PARTITION BY d.sku ORDER BY calendar_date)"""

MARKDOWN_EPISODES = f"""
    WITH facts AS (
        SELECT *, {sql.DEPTH} AS depth, lead(collection_date) OVER series AS next_date
        FROM fact_price_daily {sql.SERIES_WINDOW})
    SELECT sku, min(collection_date) AS first_date, max(collection_date) AS last_date,
           count(*) AS collected_days, first(depth ORDER BY collection_date) AS opening_depth,
           max(depth) AS max_depth, min(current_price) AS lowest_price,
           last(next_date ORDER BY collection_date) AS ended_on
    FROM ({sql.with_streak_ids("facts", f"{sql.PRICES_IN_RANGE} AND depth >= 0.1")})
    GROUP BY sku, run"""

STOCKOUT_SPELLS = f"""
    WITH facts AS (
        SELECT *, lag(current_price) OVER series AS last_price,
               lead(collection_date) OVER series AS next_date,
               lead(available_count) OVER series AS next_count,
               lead(current_price) OVER series AS next_price
        FROM fact_price_daily {sql.SERIES_WINDOW})
    SELECT sku, min(collection_date) AS first_date, max(collection_date) AS last_date,
           count(*) AS collected_days,
           first(last_price ORDER BY collection_date) AS price_before,
           last(next_date ORDER BY collection_date) AS restock_date,
           last(next_count ORDER BY collection_date) AS restock_count,
           last(next_price ORDER BY collection_date) AS restock_price
    FROM ({sql.with_streak_ids("facts", "available_count IS NULL OR available_count <= 0")})
    GROUP BY sku, run"""

CATEGORY_RANK = f"""
    SELECT sku, collection_date, category_name, current_price,
           category_price_rank, category_price_percentile, category_sku_count
    FROM ({_PEER_METRICS}) JOIN dim_category USING (category_key)"""

DISCOUNT_DEPTH = f"""
    SELECT sku, collection_date, category_name, list_price, current_price,
           {sql.DEPTH} AS discount_depth, category_median_price, premium_to_category_median
    FROM ({_PEER_METRICS}) JOIN dim_category USING (category_key)"""

DESCRIBED_FACTS = """
    SELECT f.sku, collection_date, title, category_name, valid_from, valid_to, rating,
           list_price, current_price, currency, available_count
    FROM fact_price_daily f
    LEFT JOIN dim_product p ON p.product_key = f.product_key
    LEFT JOIN dim_category c ON c.category_key = f.category_key"""

SKU_DAILY_METRICS = sql.build_wide_metrics_query("fact_price_daily")

LATEST_SKU_METRICS = f"""
    SELECT sku, collection_date, title, category_name, current_price, price_volatility_30d,
           category_price_rank, category_price_percentile, day_over_day_change_pct,
           CAST((SELECT max(collection_date) FROM fact_price_daily) - collection_date AS INT)
               AS days_stale
    FROM ({SKU_DAILY_METRICS})
    QUALIFY collection_date = max(collection_date) OVER (PARTITION BY sku)"""

TITLE_PRICE_HISTORY = f"""
    SELECT sku, collection_date,
           CAST(row_number() OVER (PARTITION BY sku ORDER BY collection_date DESC) AS INT)
               AS recency,
           title, current_price, avg_price_7d, avg_price_30d, discount_depth, category_price_rank
    FROM ({SKU_DAILY_METRICS})
    WHERE title = (
        SELECT title FROM dim_product
        GROUP BY title ORDER BY count(DISTINCT sku) DESC, title LIMIT 1)"""

CATEGORY_OVERVIEW = sql.build_overview_query(
    "fact_price_daily JOIN dim_category USING (category_key)",
    "category_key, category_name",
)

LATEST_CATEGORY_SNAPSHOT = f"""
    SELECT category_name, collection_date, sku_count, avg_price, price_spread, price_index
    FROM ({CATEGORY_OVERVIEW})
    QUALIFY collection_date = max(collection_date) OVER ()"""

CATEGORY_PRICE_DISTRIBUTION = """
    SELECT category_name, collection_date, count(*) AS sku_count,
           quantile_cont(current_price, 0.25) AS lower_quartile,
           median(current_price) AS median_price,
           quantile_cont(current_price, 0.75) AS upper_quartile,
           median(list_price) AS median_list_price
    FROM fact_price_daily JOIN dim_category USING (category_key)
    GROUP BY ALL"""

LIKE_FOR_LIKE_INDEX = """
    WITH facts AS (
        SELECT *, dense_rank() OVER (PARTITION BY category_name ORDER BY collection_date) AS date_no
        FROM fact_price_daily JOIN dim_category USING (category_key)
        WHERE current_price BETWEEN 0.01 AND 500),
    links AS (
        SELECT now.category_name, now.collection_date, count(*) AS sku_count,
               count(was.sku) AS matched_skus,
               coalesce(exp(avg(ln(now.current_price / was.current_price))), 1) AS daily_link
        FROM facts now
        LEFT JOIN facts was ON was.sku = now.sku AND was.category_name = now.category_name
                           AND was.date_no = now.date_no - 1
        GROUP BY ALL)
    SELECT *, 100 * product(daily_link) OVER (PARTITION BY category_name ORDER BY collection_date)
                  AS chained_index
    FROM links"""

WEEKLY_CATEGORY_ROLLUP = f"""
    SELECT CASE grouping(c.category_name) WHEN 1 THEN 'all' ELSE 'category' END AS scope,
           coalesce(c.category_name, '') AS category_name, year, week_of_year,
           count(*) AS fact_count, count(DISTINCT f.sku) AS sku_count,
           avg(current_price) AS avg_price,
           avg(current_price) FILTER (is_weekend) AS weekend_avg_price,
           avg(CAST(current_price < list_price AS INT)) AS discounted_share,
           avg(rating) AS avg_rating
    FROM fact_price_daily f {sql.DIMENSION_JOINS} JOIN dim_date ON date_key = collection_date
    GROUP BY year, week_of_year, ROLLUP (c.category_name)"""

ASSORTMENT_CHURN = """
    WITH facts AS (
        SELECT sku, collection_date, category_name,
               dense_rank() OVER (ORDER BY collection_date) AS date_no,
               collection_date = min(collection_date) OVER (PARTITION BY sku) AS is_first
        FROM fact_price_daily JOIN dim_category USING (category_key)),
    steps AS (
        SELECT coalesce(now.date_no, was.date_no + 1) AS date_no, now.is_first,
               was.category_name AS source, now.category_name AS target,
               unnest(list_distinct([was.category_name, now.category_name])) AS category_name
        FROM facts now FULL JOIN facts was ON was.sku = now.sku AND was.date_no + 1 = now.date_no)
    SELECT category_name, collection_date,
           count(*) FILTER (target = category_name) AS sku_count,
           count(*) FILTER (source = category_name) AS previous_count,
           count(*) FILTER (is_first) AS new_skus,
           count(*) FILTER (source IS NULL AND NOT is_first) AS returned_skus,
           count(*) FILTER (source <> category_name) AS moved_in,
           count(*) FILTER (target <> category_name) AS moved_out,
           count(*) FILTER (target IS NULL) AS dropped_skus
    FROM steps JOIN (SELECT DISTINCT date_no, collection_date FROM facts) USING (date_no)
    WHERE date_no > 1
    GROUP BY ALL"""
