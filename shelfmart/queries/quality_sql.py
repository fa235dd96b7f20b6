"""DuckDB SQL equivalents of the queries in ``shelfmart.queries.quality``."""

from shelfmart.queries import sql_parts as sql

_MISSING_PRODUCT = "NOT EXISTS (FROM dim_product p WHERE p.product_key = f.product_key)"
_MISSING_CATEGORY = (
    "NOT EXISTS (FROM dim_category c WHERE c.category_key = f.category_key)"
)
_MISSING_DATE = "NOT EXISTS (FROM dim_date WHERE date_key = f.collection_date)"

STAGED_FACT_GATES = f"""
    SELECT *, null_rows + out_of_range_rows + duplicate_skus + dangling_rows = 0 AS passed
    FROM (
        SELECT collection_date, count(*) AS row_count,
               count(*) FILTER (sku IS NULL OR product_key IS NULL OR category_key IS NULL
                                OR list_price IS NULL OR current_price IS NULL) AS null_rows,
               count(*) FILTER (NOT {sql.PRICES_IN_RANGE}) AS out_of_range_rows,
               count(*) FILTER (occurrence = 2) AS duplicate_skus,
               count(*) FILTER (dangles) AS dangling_rows
        FROM (
            SELECT *, {_MISSING_PRODUCT} OR {_MISSING_CATEGORY} AS dangles,
                   row_number() OVER (PARTITION BY sku, collection_date) AS occurrence
            FROM fact_staging f)
        WHERE collection_date IS NOT NULL
        GROUP BY collection_date)"""

ROW_COUNT_DRIFT_HISTORY = """
    SELECT collection_date, row_count, earlier[len(earlier) // 2 + 1] AS trailing_median,
           abs(row_count - trailing_median) / trailing_median AS drift,
           coalesce(10 * abs(row_count - trailing_median) <= 3 * trailing_median, true) AS passed,
           days_since_previous
    FROM (
        SELECT collection_date, count(*) AS row_count,
               list_sort(list(count(*)) OVER (dates ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
                   AS earlier,
               CAST(collection_date - lag(collection_date) OVER dates AS INT) AS days_since_previous
        FROM fact_price_daily
        GROUP BY collection_date
        WINDOW dates AS (ORDER BY collection_date))"""

GATE_OFFENDERS = f"""
    SELECT * FROM (
        SELECT sku, collection_date, list_price, current_price,
               list_price NOT BETWEEN 0.01 AND 500 AS bad_list_price,
               current_price NOT BETWEEN 0.01 AND 500 AS bad_current_price,
               {_MISSING_PRODUCT} AS missing_product, {_MISSING_CATEGORY} AS missing_category
        FROM fact_price_daily f)
    WHERE bad_list_price OR bad_current_price OR missing_product OR missing_category"""

PRICE_SPIKES = f"""
    SELECT *, {sql.fraction("current_price - baseline_price", "baseline_price")} AS deviation,
           current_price BETWEEN 0.01 AND 500 AS within_range
    FROM (
        SELECT sku, collection_date, current_price,
               CAST(count(*) OVER earlier AS INT) AS history_days,
               median(current_price) OVER earlier AS baseline_price
        FROM fact_price_daily
        WINDOW earlier AS (
            PARTITION BY sku ORDER BY collection_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
    WHERE history_days >= 5 AND baseline_price > 0 AND abs(deviation) > 0.3"""

COLLECTION_GAPS = f"""
    SELECT sku, last_seen, next_seen, CAST(next_seen - last_seen - 1 AS INT) AS missing_days,
           (SELECT CAST(count(*) AS INT)
            FROM (SELECT DISTINCT collection_date FROM fact_price_daily)
            WHERE collection_date > last_seen AND collection_date < next_seen)
               AS missed_collections,
           price_before, price_after
    FROM (
        SELECT sku, collection_date AS last_seen, lead(collection_date) OVER series AS next_seen,
               current_price AS price_before, lead(current_price) OVER series AS price_after
        FROM fact_price_daily {sql.SERIES_WINDOW})
    WHERE next_seen - last_seen > 1"""

CONSTRAINT_VIOLATIONS = f"""
    SELECT stage_seq, rule, sku, collection_date, count(*) AS copies
    FROM (
        UNPIVOT (
            SELECT stage_seq, sku, collection_date,
                   sku IS NULL AS null_sku,
                   collection_date IS NULL AS null_collection_date,
                   product_key IS NULL AS null_product_key,
                   category_key IS NULL AS null_category_key,
                   list_price IS NULL AS null_list_price,
                   current_price IS NULL AS null_current_price,
                   loaded_at IS NULL AS null_loaded_at,
                   (SELECT count(*) > 1 FROM fact_staging other
                    WHERE other.sku = f.sku AND other.collection_date = f.collection_date)
                       AS duplicate_key,
                   product_key IS NOT NULL AND {_MISSING_PRODUCT} AS unknown_product,
                   category_key IS NOT NULL AND {_MISSING_CATEGORY} AS unknown_category,
                   collection_date IS NOT NULL AND {_MISSING_DATE} AS unknown_date
            FROM fact_staging f)
        ON COLUMNS(* EXCLUDE (stage_seq, sku, collection_date))
        INTO NAME rule VALUE broken)
    WHERE broken
    GROUP BY ALL"""

PRODUCT_HISTORY_AUDIT = """
    SELECT * FROM (
        SELECT product_key,
               unnest([
                   CASE WHEN valid_to <= valid_from THEN 'reversed' END,
                   CASE WHEN coalesce(valid_to, 'infinity') > next_from THEN 'overlap' END,
                   CASE WHEN valid_to < next_from THEN 'gap' END,
                   CASE WHEN is_current AND (next_from IS NOT NULL OR valid_to IS NOT NULL)
                          OR NOT is_current AND next_from IS NULL THEN 'wrong_flag' END,
                   CASE WHEN stray_facts > 0 THEN 'stray_facts' END]) AS problem,
               sku, valid_from, valid_to, stray_facts
        FROM (
            SELECT *, lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) AS next_from,
                   (SELECT count(*) FROM fact_price_daily f
                    WHERE f.product_key = p.product_key
                      AND (f.sku <> p.sku OR collection_date < valid_from
                           OR collection_date >= valid_to)) AS stray_facts
            FROM dim_product p))
    WHERE problem IS NOT NULL"""

PRODUCT_CHANGE_LOG = """
    WITH versions AS (
        SELECT *, row_number() OVER (PARTITION BY sku ORDER BY valid_from) AS version_no
        FROM dim_product LEFT JOIN dim_category USING (category_key))
    SELECT now.sku, now.valid_from AS changed_on,
           CASE WHEN now.title <> was.title AND now.category_key <> was.category_key THEN 'both'
                WHEN now.title <> was.title THEN 'title'
                ELSE 'category' END AS change_kind,
           was.title AS old_title, now.title AS new_title,
           was.category_name AS old_category, now.category_name AS new_category,
           (SELECT arg_max(current_price, collection_date) FROM fact_price_daily f
            WHERE f.sku = now.sku AND collection_date < now.valid_from) AS price_before,
           (SELECT arg_min(current_price, collection_date) FROM fact_price_daily f
            WHERE f.sku = now.sku AND collection_date >= now.valid_from) AS price_after
    FROM versions now
    JOIN versions was ON was.sku = now.sku AND was.version_no + 1 = now.version_no
    WHERE now.title <> was.title OR now.category_key <> was.category_key"""

RELISTED_PRODUCT_GROUPS = """
    WITH RECURSIVE
    skus AS (SELECT sku, min(valid_from) AS first_listed FROM dim_product GROUP BY sku),
    links AS (
        SELECT DISTINCT a.sku AS source, b.sku AS target
        FROM dim_product a JOIN dim_product b USING (source_url)
        WHERE source_url <> ''),
    reached(origin, sku) AS (
        SELECT sku, sku FROM skus
        UNION
        SELECT origin, target FROM reached JOIN links ON source = sku)
    SELECT own.sku, own.first_listed,
           first(other.sku ORDER BY other.first_listed, other.sku) AS root_sku,
           count(*) AS group_size
    FROM reached JOIN skus own ON own.sku = origin JOIN skus other ON other.sku = reached.sku
    GROUP BY own.sku, own.first_listed"""

RUN_LOG_STATUS = f"""
    SELECT *, {sql.rounded_ratio("100 * successful_runs", "total_runs", 2)} AS reliability_pct
    FROM (
        SELECT last(run_date ORDER BY run_id) AS latest_run_date,
               last(status ORDER BY run_id) AS latest_run_status,
               last(finished_at ORDER BY run_id) AS latest_run_finished_at,
               count(*) AS total_runs, count(*) FILTER (status = 'success') AS successful_runs
        FROM run_log)"""

RUN_RELIABILITY_HISTORY = f"""
    SELECT * EXCLUDE (successes_to_date, runs_to_date),
           {sql.rounded_ratio("100 * successes_to_date", "runs_to_date", 2)} AS reliability_to_date_pct
    FROM (
        SELECT run_date, count(*) AS runs, count(*) FILTER (status = 'success') AS successful_runs,
               count(*) FILTER (status = 'running') AS unfinished_runs,
               count(*) FILTER (status = 'failed' AND checks_failed = 0) AS crashed_runs,
               last(status ORDER BY run_id) AS last_status,
               (SELECT gate
                FROM (SELECT run_id, run_date, unnest(failed_check_names) AS gate
                      FROM run_log) named
                WHERE named.run_date = log.run_date AND gate IS NOT NULL
                GROUP BY gate
                ORDER BY count(DISTINCT run_id) DESC, gate LIMIT 1) AS top_failed_gate,
               avg(duration_seconds) AS avg_duration_seconds,
               sum(successful_runs) OVER (ORDER BY run_date) AS successes_to_date,
               sum(runs) OVER (ORDER BY run_date) AS runs_to_date
        FROM run_log log
        GROUP BY run_date)"""
