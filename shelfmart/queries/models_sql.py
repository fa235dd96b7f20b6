"""DuckDB SQL equivalents of the ``shelfmart.queries.models`` fits with closed-form solutions."""

from shelfmart.queries import sql_parts as sql

FAIR_PRICE_MODEL = f"""
    WITH offers AS (
        SELECT f.sku, category_name, current_price,
               coalesce(rating, avg(rating) OVER (PARTITION BY category_name), 0) AS rating_used
        FROM fact_price_daily f {sql.DIMENSION_JOINS}
        WHERE collection_date = (SELECT max(collection_date) FROM fact_price_daily)
          AND current_price BETWEEN 0.01 AND 500),
    centred AS (
        SELECT *, avg(ln(current_price)) OVER peers AS level,
               rating_used - avg(rating_used) OVER peers AS x
        FROM offers WINDOW peers AS (PARTITION BY category_name))
    SELECT sku, category_name, current_price, rating_used,
           exp(level + slope * x) AS expected_price, current_price / expected_price AS price_ratio
    FROM (
        SELECT *, CASE WHEN sum(x * x) OVER () < 1e-9 THEN 0
                       ELSE sum(x * (ln(current_price) - level)) OVER () / sum(x * x) OVER ()
                  END AS slope
        FROM centred)"""

MEAN_REVERSION_FIT = f"""
    WITH gaps AS (
        SELECT sku, category_key, collection_date, ln(current_price / list_price) AS gap
        FROM fact_price_daily WHERE {sql.PRICES_IN_RANGE})
    SELECT *, CASE WHEN slope > 0 AND slope < 1 THEN ln(0.5) / ln(slope) END AS half_life_days
    FROM (
        SELECT category_name, count(*) AS pairs,
               CASE WHEN var_pop(x.gap) >= 1e-12 THEN round(regr_intercept(y.gap, x.gap), 6) END
                   AS intercept,
               CASE WHEN var_pop(x.gap) >= 1e-12 THEN round(regr_slope(y.gap, x.gap), 6) END
                   AS slope
        FROM gaps x
        JOIN gaps y ON y.sku = x.sku AND y.category_key = x.category_key
                   AND y.collection_date = x.collection_date + 1
        JOIN dim_category c ON c.category_key = x.category_key
        GROUP BY category_name
        HAVING count(*) >= 30)"""
