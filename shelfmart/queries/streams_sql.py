"""DuckDB SQL batch queries that reproduce the final output of ``shelfmart.queries.streams``."""

from shelfmart.queries import sql_parts as sql
from shelfmart.queries.loads_sql import BOOTSTRAP_WAREHOUSE

_DEDUPLICATED_OBSERVATIONS = (
    f"(SELECT *, category AS category_name FROM ({sql.DEDUPLICATED_OBSERVATIONS}))"
)

STREAM_WAREHOUSE_INGEST = BOOTSTRAP_WAREHOUSE

STREAM_CATEGORY_OVERVIEW = sql.build_overview_query(
    _DEDUPLICATED_OBSERVATIONS, "category_name"
)

STREAM_PRICE_MOVES = f"""
    SELECT *, {sql.percent("current_price - prior_price", "prior_price")} AS change_pct
    FROM (
        SELECT sku, collection_date, current_price, lag(collection_date) OVER series AS prior_date,
               lag(current_price) OVER series AS prior_price
        FROM {_DEDUPLICATED_OBSERVATIONS} {sql.SERIES_WINDOW})
    WHERE abs(change_pct) >= 10"""

STREAM_SHORTLIST = f"""
    WITH latest AS (FROM {_DEDUPLICATED_OBSERVATIONS} QUALIFY collection_date = max(collection_date) OVER ())
    SELECT sku, collection_date, title, category_name, current_price, category_median_price,
           premium_to_category_median, category_price_rank, category_sku_count
    FROM ({sql.with_peer_metrics("latest", "category_name")})
    WHERE premium_to_category_median > 0.15"""

STREAM_QUALITY_MONITOR = f"""
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(*) AS delivered, count(DISTINCT ingest_seq) AS distinct_items,
           count(DISTINCT ingest_seq) FILTER (NOT {sql.HAS_REQUIRED_FIELDS}) AS incomplete_items,
           count(DISTINCT ingest_seq) FILTER (NOT {sql.PRICES_IN_RANGE}) AS out_of_range_items,
           count(DISTINCT ingest_seq) FILTER (category IS NOT NULL AND category_name IS NULL)
               AS unseen_category_items,
           count(DISTINCT ingest_seq)
               FILTER (CAST(received_at AT TIME ZONE 'UTC' AS DATE) > collection_date) AS late_items
    FROM observations LEFT JOIN dim_category ON category_name = category
    GROUP BY hour_start"""

STREAM_FETCH_MONITOR = """
    WITH fetches AS (
        SELECT page_seq, fetched_at, html, lower(regexp_extract(url, '://([^/]*)', 1)) AS host,
               epoch_us(fetched_at) - lag(epoch_us(fetched_at))
                   OVER (PARTITION BY host ORDER BY fetched_at, page_seq) AS pause
        FROM page_archive)
    SELECT host, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
           count(*) AS pages, count(*) FILTER (html = '') AS empty_pages,
           count(*) FILTER (pause < 1000000) AS too_fast
    FROM (
        SELECT *, count(*) FILTER (pause > 300000000)
                      OVER (PARTITION BY host ORDER BY fetched_at, page_seq) AS session_no
        FROM fetches)
    GROUP BY host, session_no"""
