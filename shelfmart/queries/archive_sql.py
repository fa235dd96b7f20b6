"""DuckDB SQL equivalents of the ``shelfmart.queries.archive`` queries that do not parse HTML."""

READ_ARCHIVE_FILES = r"""
    SELECT TRY_CAST(regexp_extract(file_name, '^\d{4}-\d\d-\d\d') AS DATE) AS collection_date,
           page ->> 'url' AS url, CAST(page ->> 'status_code' AS INT) AS status_code,
           CAST(page ->> 'fetched_at' AS TIMESTAMPTZ) AS fetched_at,
           length(page ->> 'html') AS html_chars
    FROM (SELECT file_name, TRY_CAST(line AS JSON) AS page FROM archive_lines)
    WHERE json_type(page, 'url') = 'VARCHAR'
      AND json_type(page, 'html') = 'VARCHAR'
      AND json_type(page, 'status_code') IN ('BIGINT', 'UBIGINT')
      AND regexp_matches(json_extract_string(page, 'fetched_at'), 'T.*(Z|[+-]\d\d(:?\d\d)?)$')
      AND TRY_CAST(json_extract_string(page, 'fetched_at') AS TIMESTAMPTZ) IS NOT NULL"""

APPEND_ARCHIVE = """
    SELECT collection_date, count(*) AS pages, count(DISTINCT url) AS distinct_urls,
           CAST(sum(length(html)) AS BIGINT) AS html_chars,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM page_archive
    GROUP BY collection_date"""

LATEST_PAGES = """
    SELECT collection_date, url, max(page_seq) AS page_seq,
           arg_max(status_code, page_seq) AS status_code,
           arg_max(fetched_at, page_seq) AS fetched_at,
           arg_max(length(html), page_seq) AS html_chars,
           count(*) AS copies, count(DISTINCT html) AS distinct_bodies
    FROM page_archive
    GROUP BY collection_date, url"""

FETCHED_URLS = "SELECT DISTINCT collection_date, url FROM page_archive"
