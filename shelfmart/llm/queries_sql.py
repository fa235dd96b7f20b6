"""DuckDB equivalents of the queries in ``shelfmart.llm.queries`` that can be expressed in SQL."""

SOURCE_DIVERGENCE = r"""
    WITH docs AS (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang,
               coalesce(source, '') AS source,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents),
    uses AS (
        SELECT doc, lang, source,
               unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM docs),
    kept AS (
        SELECT lang, term, count(*) OVER whole AS size,
               1 + 1000000000::HUGEINT * (count(*) + 2)
                   // (sum(count(*)) OVER whole + 2 * count(*) OVER whole) AS q
        FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
        WINDOW whole AS (PARTITION BY lang)),
    sources AS (SELECT DISTINCT lang, source FROM docs),
    counts AS (
        SELECT lang, source, term, size, q, coalesce(n, 0) AS n
        FROM sources JOIN kept USING (lang)
        LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL)
            USING (lang, source, term)),
    shares AS (
        SELECT *, 1 + 1000000000::HUGEINT * (n + 2)
                      // (sum(n) OVER (PARTITION BY lang, source) + 2 * size) AS p
        FROM counts),
    distances AS (
        SELECT lang, a.source, b.source AS item,
               sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
        FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
    items AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
        FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN distances USING (lang, source, item)
        WHERE source != item
        UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
        FROM shares WHERE n > 0 AND p > q)
    SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
           CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)
                AS INT) AS rank
    FROM items
    QUALIFY part = 'pair' OR rank <= 10"""
