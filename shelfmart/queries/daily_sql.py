"""DuckDB SQL equivalents of the ``shelfmart.queries.daily`` queries."""

from shelfmart.queries import sql_parts as sql
from shelfmart.queries.loads_sql import UPSERT_FACTS


def _build_post_load_ctes(condition: str) -> str:
    """Build CTEs that simulate loading the observation dates matching ``condition``, oldest first.

    ``facts`` is the fact table after the load, ``opened`` holds the new product versions and
    ``logged`` has one run log row per date.
    """
    return f"""
    WITH batches AS (
        SELECT collection_date AS run_date, count(*) AS rows_in,
               count(*) FILTER ({sql.HAS_REQUIRED_FIELDS}) AS rows_loaded
        FROM observations WHERE {condition} GROUP BY collection_date),
    winners AS (SELECT * FROM ({sql.DEDUPLICATED_OBSERVATIONS}) WHERE {condition}),
    facts AS (
        SELECT collection_date, list_price, current_price, category, false AS dangles FROM winners
        UNION ALL
        SELECT collection_date, list_price, current_price, category_name,
               category_name IS NULL OR product_key NOT IN (SELECT product_key FROM dim_product)
        FROM (FROM fact_price_daily ANTI JOIN winners USING (sku, collection_date))
        LEFT JOIN dim_category USING (category_key)),
    opened AS (
        SELECT sku, collection_date AS valid_from
        FROM winners w LEFT JOIN ({sql.CURRENT_VERSIONS}) v USING (sku)
        {sql.SERIES_WINDOW}
        QUALIFY w.title IS DISTINCT FROM lag(w.title, 1, v.title) OVER series
             OR category IS DISTINCT FROM lag(category, 1, category_name) OVER series),
    versions AS (SELECT sku, valid_from FROM dim_product UNION FROM opened),
    days AS (
        SELECT collection_date, count(*) AS size, bool_and({sql.PRICES_IN_RANGE}) AS in_range,
               bool_or(dangles) AS dangles
        FROM facts GROUP BY collection_date),
    judged AS (
        SELECT *, list_filter([
                      CASE WHEN NOT in_range THEN 'price_within_plausible_range' END,
                      CASE WHEN day_facts = 0 OR run_date < stored_until THEN 'freshness' END,
                      CASE WHEN 10 * abs(day_facts - usual) > 3 * usual THEN 'row_count_drift' END,
                      CASE WHEN dangles THEN 'referential_integrity' END],
                      lambda name: name IS NOT NULL) AS failed
        FROM (
            SELECT *, coalesce(size, 0) AS day_facts,
                   (SELECT max(collection_date) FROM fact_price_daily) AS stored_until,
                   (SELECT list(size ORDER BY size)[count(*) // 2 + 1]
                    FROM (FROM days earlier WHERE earlier.collection_date < run_date
                          ORDER BY earlier.collection_date DESC LIMIT 14)) AS usual
            FROM batches LEFT JOIN days ON collection_date = run_date)),
    logged AS (
        SELECT run_date,
               (SELECT coalesce(max(run_id), 0) FROM run_log)
                   + row_number() OVER (ORDER BY run_date) AS run_id,
               CASE len(failed) WHEN 0 THEN 'success' ELSE 'failed' END AS status,
               rows_in, rows_loaded, rows_in - rows_loaded AS rows_rejected,
               CAST(6 - len(failed) AS INT) AS checks_passed,
               CAST(len(failed) AS INT) AS checks_failed,
               coalesce(array_to_string(failed, ','), '') AS failed_check_names, day_facts
        FROM judged)"""


_LATEST_LOAD_CTES = _build_post_load_ctes(
    f"collection_date = {sql.LATEST_OBSERVATION_DATE}"
)

DAILY_RUN_FROM_OBSERVATIONS = f"""{_LATEST_LOAD_CTES},
    latest AS (FROM facts WHERE collection_date = (SELECT max(collection_date) FROM facts))
    SELECT *, (SELECT count(*) FROM ({sql.with_peer_metrics("latest", "category")})
               WHERE premium_to_category_median > 0.15 AND NOT dangles) AS shortlist_rows
    FROM logged"""

DAILY_RUN_RESTART = f"""{_LATEST_LOAD_CTES}
    SELECT 1 AS attempt, run_id, run_date, 'failed' AS status, 0 AS rows_in, 0 AS rows_loaded,
           0 AS checks_passed, 0 AS checks_failed,
           (SELECT count(*) FROM fact_price_daily) AS fact_rows, NULL AS product_versions,
           (SELECT count(*) + 1 FROM run_log) AS exported_runs
    FROM logged
    UNION ALL
    SELECT 2, run_id + 1, run_date, status, rows_in, rows_loaded, checks_passed, checks_failed,
           (SELECT count(*) FROM facts), (SELECT count(*) FROM versions),
           (SELECT count(*) + 2 FROM run_log)
    FROM logged"""

CATCH_UP_RUNS = f"""
    {_build_post_load_ctes("collection_date > ALL (SELECT DISTINCT collection_date FROM fact_price_daily)")}
    SELECT *, (SELECT count(*) FROM versions WHERE valid_from = run_date) AS versions_opened
    FROM logged"""

# Facts for new dates have no surrogate keys here, so their peer group uses the category name.
DAILY_DASHBOARD_REFRESH = f"""
    WITH merged AS ({UPSERT_FACTS}),
    facts AS (
        SELECT f.sku, collection_date, title, category_name, list_price, current_price,
               available_count, CAST(f.category_key AS VARCHAR) AS peer_group
        FROM merged f LEFT JOIN dim_product USING (product_key)
        LEFT JOIN dim_category c ON c.category_key = f.category_key
        UNION ALL
        SELECT sku, collection_date, title, category, list_price, current_price,
               available_count, category
        FROM ({sql.DEDUPLICATED_OBSERVATIONS})
        WHERE collection_date > ALL (SELECT DISTINCT collection_date FROM merged))
    SELECT sku, {sql.WIDE_COLUMNS},
           CAST(coalesce(premium_to_category_median > 0.15, false)
                AND collection_date = (SELECT max(collection_date) FROM facts) AS BIGINT)
               AS shortlist_copies
    FROM ({sql.with_series_metrics(f"({sql.with_peer_metrics('facts', 'peer_group')})")})
    WHERE title IS NOT NULL AND category_name IS NOT NULL"""
