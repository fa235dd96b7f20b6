"""DuckDB SQL equivalents of the queries in ``shelfmart.queries.repricing``."""

from shelfmart.queries import sql_parts as sql

_LATEST_DATE = "(SELECT max(collection_date) FROM fact_price_daily)"
_LATEST_FACTS = (
    f"(SELECT * FROM fact_price_daily WHERE collection_date = {_LATEST_DATE})"
)
_PEER_METRICS = sql.with_peer_metrics("fact_price_daily")

REPRICING_SHORTLIST = f"""
    SELECT f.sku, collection_date, title, category_name, current_price, category_median_price,
           premium_to_category_median, category_price_rank, category_sku_count
    FROM ({sql.with_peer_metrics(_LATEST_FACTS)}) f {sql.DIMENSION_JOINS}
    WHERE premium_to_category_median > 0.15
    ORDER BY premium_to_category_median DESC, f.sku"""

TOP_OVERPRICED = f"""
    SELECT scope, sku,
           CAST(row_number() OVER (
               PARTITION BY scope, CASE scope WHEN 'category' THEN category_name END
               ORDER BY premium_to_category_median DESC, sku) AS INT) AS place,
           title, category_name, current_price, premium_to_category_median
    FROM (SELECT unnest(['all', 'category']) AS scope, * FROM ({REPRICING_SHORTLIST}))
    QUALIFY place <= 20"""

SHORTLIST_SUMMARY = f"""
    SELECT *, {sql.rounded_ratio("100 * shortlist_size", "latest_day_skus", 1)} AS share_pct
    FROM (
        SELECT {_LATEST_DATE} AS collection_date,
               (SELECT count(*) FROM {_LATEST_FACTS}) AS latest_day_skus,
               count(*) AS shortlist_size, count(DISTINCT category_name) AS shortlist_categories
        FROM ({REPRICING_SHORTLIST}))"""

SHORTLIST_CAUSES = f"""
    SELECT sku, category_name, premium_to_category_median, list_price, median_list_price,
           {sql.fraction("list_price - median_list_price", "median_list_price")} AS list_premium,
           CASE WHEN list_premium > 0.15 THEN 'list_price' ELSE 'selling_price' END AS cause
    FROM ({REPRICING_SHORTLIST})
    JOIN (
        SELECT sku, list_price,
               median(list_price) OVER (PARTITION BY category_key) AS median_list_price
        FROM {_LATEST_FACTS}) USING (sku)"""

SHORTLIST_TURNOVER = f"""
    WITH dates AS (
        SELECT collection_date, row_number() OVER (ORDER BY collection_date) AS date_no
        FROM fact_price_daily GROUP BY collection_date),
    present AS (
        SELECT f.sku, date_no, premium_to_category_median AS premium
        FROM ({_PEER_METRICS}) f {sql.DIMENSION_JOINS} JOIN dates USING (collection_date))
    SELECT coalesce(now.sku, was.sku) AS sku, collection_date,
           CASE WHEN now.premium > 0.15 THEN 'entered'
                WHEN now.sku IS NOT NULL THEN 'left'
                ELSE 'absent' END AS movement,
           was.premium AS previous_premium, now.premium
    FROM present now
    FULL JOIN present was ON was.sku = now.sku AND was.date_no + 1 = now.date_no
    JOIN dates ON dates.date_no = coalesce(now.date_no, was.date_no + 1)
    WHERE dates.date_no > 1
      AND coalesce(now.premium > 0.15, false) <> coalesce(was.premium > 0.15, false)"""

_OVERPRICED_CONDITION = "premium_to_category_median > 0.15 AND category_key IN (SELECT category_key FROM dim_category)"

PERSISTENT_OVERPRICING = f"""
    SELECT sku, min(collection_date) AS first_date, max(collection_date) AS last_date,
           count(*) AS collected_days, min(premium_to_category_median) AS min_premium,
           max(premium_to_category_median) AS max_premium,
           avg(premium_to_category_median) AS avg_premium,
           max(collection_date) = {_LATEST_DATE} AS ongoing
    FROM ({sql.with_streak_ids(f"({_PEER_METRICS})", _OVERPRICED_CONDITION)})
    GROUP BY sku, run
    HAVING count(*) >= 14"""
