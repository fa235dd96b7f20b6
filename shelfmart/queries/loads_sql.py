"""DuckDB SQL equivalents of the ``shelfmart.queries.loads`` queries, without new surrogate keys."""

from shelfmart.queries import sql_parts as sql
from shelfmart.schemas import MEASURES


def _with_version_no(relation: str) -> str:
    """Build SQL adding a per-SKU ``version_no`` that increments on a title or category change."""
    return f"""
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sku ORDER BY collection_date)
                      AS version_no
        FROM (
            SELECT *, (title, category) IS DISTINCT FROM lag((title, category)) OVER series AS opens
            FROM {relation} {sql.SERIES_WINDOW})"""


CATEGORY_NAMES_AFTER_UPSERT = f"""
    SELECT category_name, category_key AS stored_key
    FROM (SELECT DISTINCT category AS category_name FROM observations WHERE {sql.HAS_REQUIRED_FIELDS})
    FULL JOIN dim_category USING (category_name)"""

UPSERT_DATES = """
    SELECT *, false AS is_new FROM dim_date
    UNION ALL
    SELECT day, CAST(year(day) AS INT), CAST(month(day) AS INT), CAST(day(day) AS INT),
           CAST(strftime(day, '%w') AS INT), CAST(strftime(day, '%W') AS INT), isodow(day) > 5, true
    FROM (SELECT collection_date AS day FROM observations EXCEPT SELECT date_key FROM dim_date)"""

VERSIONS_AFTER_MERGE = f"""
    WITH current_versions AS ({sql.CURRENT_VERSIONS}),
    entries AS (
        SELECT sku, collection_date, title, category, rating, source_url, true AS observed
        FROM ({sql.DEDUPLICATED_OBSERVATIONS}) w
        WHERE NOT EXISTS (FROM dim_product p WHERE p.sku = w.sku AND valid_from >= collection_date)
        UNION ALL
        SELECT sku, valid_from, title, category_name, NULL, NULL, false FROM current_versions),
    opened AS (SELECT * FROM ({_with_version_no("entries")}) WHERE opens AND observed),
    closed AS (
        SELECT product_key, min(collection_date) AS closed_on
        FROM opened JOIN current_versions USING (sku) GROUP BY product_key)
    SELECT sku, valid_from, coalesce(closed_on, valid_to) AS valid_to,
           is_current AND closed_on IS NULL AS is_current, title, category_name, rating, source_url
    FROM dim_product LEFT JOIN closed USING (product_key)
    LEFT JOIN dim_category USING (category_key)
    UNION ALL
    SELECT sku, collection_date, lead(collection_date) OVER series,
           lead(collection_date) OVER series IS NULL, title, category, rating, source_url
    FROM opened {sql.SERIES_WINDOW}"""

RESOLVE_KEYS_ASOF = """
    SELECT ingest_seq, o.sku, collection_date, arg_max(product_key, valid_from) AS product_key,
           arg_max(p.title, valid_from) AS version_title, count(product_key) AS versions_in_force,
           c.category_key
    FROM (SELECT DISTINCT * FROM observations) o
    LEFT JOIN dim_product p ON p.sku = o.sku AND valid_from <= collection_date
                           AND collection_date < coalesce(valid_to, 'infinity')
    LEFT JOIN dim_category c ON category_name = category
    GROUP BY ingest_seq, o.sku, collection_date, c.category_key"""

_ACCEPTED_FACTS = """
    SELECT DISTINCT * REPLACE (coalesce(currency, 'GBP') AS currency)
    FROM fact_staging
    WHERE sku IS NOT NULL AND list_price IS NOT NULL AND current_price IS NOT NULL
      AND loaded_at IS NOT NULL
      AND product_key IN (SELECT product_key FROM dim_product)
      AND category_key IN (SELECT category_key FROM dim_category)
      AND collection_date IN (SELECT date_key FROM dim_date)"""

UPSERT_FACTS = f"""
    WITH winners AS (
        SELECT * EXCLUDE (stage_seq) FROM ({_ACCEPTED_FACTS})
        QUALIFY row_number() OVER (PARTITION BY sku, collection_date ORDER BY stage_seq DESC) = 1)
    SELECT *, 'kept' AS action FROM fact_price_daily ANTI JOIN winners USING (sku, collection_date)
    UNION ALL
    SELECT *, 'replaced' FROM winners SEMI JOIN fact_price_daily USING (sku, collection_date)
    UNION ALL
    SELECT *, 'inserted' FROM winners ANTI JOIN fact_price_daily USING (sku, collection_date)"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {column} IS DISTINCT FROM lag({column}) OVER writes THEN '{column}' END"
    for column in ("product_key", "category_key", *MEASURES)
)

CORRECT_FACTS_BY_KEY = f"""
    WITH states AS (FROM ({_ACCEPTED_FACTS}) UNION ALL BY NAME FROM fact_price_daily),
    compared AS (
        SELECT *, lag(current_price) OVER writes AS old_price,
               CASE WHEN old_price IS NULL THEN '' ELSE concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed
        FROM states
        WINDOW writes AS (PARTITION BY sku, collection_date ORDER BY stage_seq NULLS FIRST))
    SELECT w.stage_seq, w.sku, w.collection_date,
           CASE WHEN old_price IS NULL THEN 'inserted'
                WHEN changed = '' THEN 'unchanged' ELSE 'updated' END AS action,
           changed AS changed_columns, w.current_price, old_price,
           prior.collection_date AS prior_date, prior.current_price AS prior_price
    FROM (FROM compared WHERE stage_seq IS NOT NULL) w
    LEFT JOIN states prior ON prior.sku = w.sku AND prior.collection_date < w.collection_date
                          AND coalesce(prior.stage_seq < w.stage_seq, true)
    QUALIFY row_number() OVER (
        PARTITION BY w.stage_seq
        ORDER BY prior.collection_date DESC, prior.stage_seq DESC NULLS LAST) = 1"""

INCREMENTAL_METRICS_REFRESH = sql.build_wide_metrics_query(f"({UPSERT_FACTS})")

LOAD_DAY = f"""
    WITH winners AS (SELECT * FROM ({sql.DEDUPLICATED_OBSERVATIONS}) WHERE collection_date = {sql.LATEST_OBSERVATION_DATE})
    SELECT w.sku, collection_date, w.title, coalesce(valid_from, collection_date) AS valid_from,
           category AS category_name, list_price, current_price, currency, available_count
    FROM winners w
    LEFT JOIN ({sql.CURRENT_VERSIONS}) v
           ON v.sku = w.sku AND v.title = w.title AND v.category_name = category
    UNION ALL
    SELECT f.sku, collection_date, title, valid_from,
           category_name, list_price, current_price, currency, available_count
    FROM fact_price_daily f
    LEFT JOIN dim_product p ON p.product_key = f.product_key
    LEFT JOIN dim_category c ON c.category_key = f.category_key
    WHERE collection_date = {sql.LATEST_OBSERVATION_DATE} AND f.sku NOT IN (SELECT sku FROM winners)"""

BOOTSTRAP_WAREHOUSE = f"""
    WITH entries AS ({_with_version_no(f"({sql.DEDUPLICATED_OBSERVATIONS})")}),
    versions AS (
        SELECT sku, version_no, rating, collection_date AS valid_from,
               lead(collection_date) OVER series AS valid_to
        FROM entries WHERE opens {sql.SERIES_WINDOW})
    SELECT sku, collection_date, title, category AS category_name, valid_from, valid_to,
           versions.rating, list_price, current_price, currency, available_count
    FROM entries JOIN versions USING (sku, version_no)"""

BACKFILL_WAREHOUSE = f"""
    WITH winners AS ({sql.DEDUPLICATED_OBSERVATIONS}),
    entries AS (
        SELECT sku, collection_date, title, category, current_price FROM winners
        UNION ALL
        SELECT f.sku, collection_date, title, category_name, current_price
        FROM (FROM fact_price_daily ANTI JOIN winners USING (sku, collection_date)) f
        {sql.DIMENSION_JOINS}
        WHERE f.sku IN (SELECT sku FROM winners))
    SELECT sku, min(collection_date) AS valid_from,
           lead(min(collection_date)) OVER history AS valid_to,
           lead(version_no) OVER history IS NULL AS is_current,
           title, category AS category_name, count(*) AS fact_count,
           arg_max(current_price, collection_date) AS last_price
    FROM ({_with_version_no("entries")})
    GROUP BY sku, version_no, title, category
    WINDOW history AS (PARTITION BY sku ORDER BY version_no)"""

REPAIR_WAREHOUSE = f"""
    WITH sourced AS (
        SELECT f.sku, collection_date, title, rating, source_url, list_price, current_price,
               coalesce(own.category_key, lent.category_key) AS category
        FROM fact_price_daily f
        JOIN dim_product p ON p.sku = f.sku
        LEFT JOIN dim_category own ON own.category_key = f.category_key
        LEFT JOIN dim_category lent ON lent.category_key = p.category_key
        WHERE p.product_key = f.product_key
           OR valid_from <= collection_date AND collection_date < coalesce(valid_to, 'infinity')
        QUALIFY row_number() OVER (
            PARTITION BY f.sku, collection_date
            ORDER BY p.product_key = f.product_key DESC, valid_from DESC, p.product_key DESC) = 1),
    entries AS ({_with_version_no("(FROM sourced WHERE category IS NOT NULL)")}),
    versions AS (
        SELECT sku, version_no, rating, source_url, collection_date AS valid_from,
               lead(collection_date) OVER series AS valid_to
        FROM entries WHERE opens {sql.SERIES_WINDOW})
    SELECT sku, collection_date, title, category_name, valid_from, valid_to,
           valid_to IS NULL AS is_current, versions.rating, versions.source_url,
           list_price, current_price
    FROM entries
    JOIN versions USING (sku, version_no)
    JOIN dim_category ON category_key = category"""
